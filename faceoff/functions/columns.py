"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A double with NaN turned into null, so means and counts skip it."""
    c = _c(c)
    return F.when(~F.isnan(c), c)


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as double; null when either is null or the divisor is 0."""
    return F.try_divide(_c(numerator).cast("double"), _c(denominator).cast("double"))


def share(part: str | Column, other: str | Column) -> Column:
    """part / (part + other), null on a null input or a zero sum."""
    part, other = _c(part), _c(other)
    return safe_divide(part, part + other)


def flag_as_int(c: str | Column) -> Column:
    """A boolean flag as 1 / 0, null kept."""
    return _c(c).cast("int")


def parse_game_date(c: str | Column) -> Column:
    """Year-month-day text with one- or two-digit month and day; null when impossible."""
    return F.try_to_date(_c(c), "yyyy-M-d")


def truncated_count(c: str | Column) -> Column:
    """Decimal text truncated toward zero to int ('81.7' -> 81); null when blank or not a number."""
    d = _c(c).try_cast("double")
    return F.when(~F.isnan(d), d).try_cast("int")


def text_to_double(c: str | Column) -> Column:
    """Decimal text as double; blank, non-numeric or NaN text gives null."""
    return nan_to_null(_c(c).try_cast("double"))


def moneyline_prob(c: str | Column) -> Column:
    """Implied win probability of an American moneyline.

    m <= -100 gives -m / (-m + 100); m >= 100 gives 100 / (m + 100); anything
    strictly between, or null, gives null.
    """
    m = _c(c).cast("double")
    return F.when(m <= -100, -m / (-m + 100)).when(m >= 100, 100 / (m + 100))


def null_safe_differs(a: str | Column, b: str | Column) -> Column:
    """True when a and b differ, where null equals null and differs from any value."""
    return ~_c(a).eqNullSafe(_c(b))


def source_path() -> Column:
    """The path of the file that a row was read from, as it is named in the file system.

    Spark gives it URL-encoded, where a plus sign stands for itself.
    """
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


_DAY_MICROS = 86_400_000_000


def utc_instant(c: str | Column) -> Column:
    """A zone-less UTC timestamp as the instant it names, independent of the session zone.

    Built from the value's calendar fields, so no step consults the session
    time zone (zone-aware arithmetic would shift times inside a DST gap).
    """
    c = _c(c)
    micros = (
        F.unix_date(F.to_date(c)).cast("long") * _DAY_MICROS
        + (F.hour(c) * 3600 + F.minute(c) * 60).cast("long") * 1_000_000
        + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")
    )
    return F.timestamp_micros(micros)


def utc_wall_clock(c: str | Column) -> Column:
    """An instant as a zone-less UTC timestamp, independent of the session zone."""
    micros = F.unix_micros(_c(c))
    days = F.floor(micros / _DAY_MICROS)
    rest = micros - days * _DAY_MICROS
    day = F.date_from_unix_date(days.cast("int"))
    return F.make_timestamp_ntz(
        F.year(day),
        F.month(day),
        F.dayofmonth(day),
        F.floor(rest / 3_600_000_000).cast("int"),
        F.floor(rest % 3_600_000_000 / 60_000_000).cast("int"),
        (rest % 60_000_000 / F.lit(1_000_000)).cast("decimal(16,6)"),
    )

"""Prediction-safe team form from strictly earlier dates, and schedule-rhythm views.

All of these run as window functions over each team's game log, sorted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faceoff.operators.games import team_game_log
from faceoff.schemas import DEFAULT_ROLLING_WINDOW

ROLLING_COLUMNS = [
    "rolling_win_pct",
    "rolling_gf_per_game",
    "rolling_ga_per_game",
    "rolling_games_available",
]

_LOG_ORDER = ["date", "game_id", "perspective"]


# Days per time bucket; each team's history is split across tasks by bucket.
DEFAULT_BUCKET_DAYS = 365


def _bucket(bucket_days: int):
    return F.floor(F.datediff(F.col("date"), F.lit("1970-01-01").cast("date")) / bucket_days).cast("long")


def _history_frame(keys: list[str], window: int):
    return Window.partitionBy(*keys).orderBy(*_LOG_ORDER).rowsBetween(-window, -1)


def _same_date(keys: list[str]):
    # Rows of one team on one date, first row first. Partitioned by a subset of
    # (keys, date), so it reuses the exchange and sort of the frame.
    return (
        Window.partitionBy(*keys, "date")
        .orderBy("game_id", "perspective")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def _form_over(rows: DataFrame, keys: list[str], window: int) -> DataFrame:
    w = _history_frame(keys, window)
    packed = F.struct(
        F.avg("team_win").over(w).alias("rolling_win_pct"),
        F.avg("goals_for").over(w).alias("rolling_gf_per_game"),
        F.avg("goals_against").over(w).alias("rolling_ga_per_game"),
        F.count(F.lit(1)).over(w).alias("rolling_games_available"),
    )
    return (
        rows.withColumn("_form", packed)
        .withColumn("_form", F.first("_form").over(_same_date(keys)))
        .select("*", *[F.col(f"_form.{c}").alias(c) for c in ROLLING_COLUMNS])
        .drop("_form")
    )


def carried_history(log: DataFrame, window: int, bucket_days: int) -> DataFrame:
    """Each team's rows split into date buckets, each bucket led by the team's last
    `window` rows from before it (flagged `_carry`).

    A bucket's last rows are copied to the buckets after it for as long as fewer
    than `window` newer rows lie between. With a year to a bucket that is mostly
    the next one only, and never more than `window` buckets.
    """
    rows = log.withColumn("_bucket", _bucket(bucket_days))
    own = Window.partitionBy("team", "_bucket")
    last_first = F.row_number().over(own.orderBy(*[F.col(c).desc() for c in _LOG_ORDER]))
    tails = rows.select("*", last_first.alias("_rn"), F.count(F.lit(1)).over(own).alias("_n")).where(F.col("_rn") <= window)
    # The first row of each bucket's tail stands for the bucket.
    in_order = Window.partitionBy("team").orderBy("_bucket", "_rn")
    size = F.when(F.col("_rn") == 1, F.col("_n"))
    tails = tails.withColumn("_through", F.sum(size).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    later = F.when(
        F.col("_rn") == 1, F.struct(F.col("_bucket").alias("bucket"), (F.col("_through") - F.col("_n")).alias("before"))
    )
    # The next `window` buckets start within this many tail rows.
    next_buckets = F.collect_list(later).over(in_order.rowsBetween(1, window * (window + 1)))
    needed = F.filter("_later", lambda b: b["before"] - F.col("_through") + F.col("_rn") <= window)
    carry = (
        tails.withColumn("_later", next_buckets)
        .select(*log.columns, F.explode(needed).alias("_to"))
        .select(*log.columns, F.col("_to.bucket").alias("_bucket"), F.lit(True).alias("_carry"))
    )
    return rows.withColumn("_carry", F.lit(False)).unionByName(carry)


def with_rolling_form(
    log: DataFrame, window: int = DEFAULT_ROLLING_WINDOW, bucket_days: int = DEFAULT_BUCKET_DAYS
) -> DataFrame:
    """Add the four rolling columns to team game log rows.

    A plain ROWS frame would let an earlier game of the same date leak into the
    second game of that date. The first row of each (team, date) group sees only
    earlier dates, so its values are computed with the frame and then given to
    every row of the group.

    Each team's history is split into buckets of `bucket_days` that run as
    separate tasks, each led by the rows carried in from before it, so a team
    with a very long history does not become one task. The rows are the same for
    any bucket length.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, got {window}")
    rows = carried_history(log, window, bucket_days)
    return _form_over(rows, ["team", "_bucket"], window).where(~F.col("_carry")).drop("_bucket", "_carry")


def rolling_team_form(
    games: DataFrame, window: int = DEFAULT_ROLLING_WINDOW, team: str | None = None
) -> DataFrame:
    """Per team game: means of team_win, goals for and against over its last `window`
    games on strictly earlier dates (across seasons), and how many games were counted.

    An optional `team` filter is applied to the games before the log is built.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, got {window}")
    if team is not None:
        t = F.lit(team)
        games = games.where((F.col("home_team") == t) | (F.col("away_team") == t))
    log = team_game_log(games)
    if team is not None:
        log = log.where(F.col("team") == F.lit(team))
    return with_rolling_form(log, window).select(
        "game_id", "team", "perspective", *ROLLING_COLUMNS
    )


def matchup_rolling_form(games: DataFrame, window: int = DEFAULT_ROLLING_WINDOW) -> DataFrame:
    """Per completed game, home and away rolling form side by side, with differences.

    The two rows of a game are brought together by one aggregation on game_id
    instead of two joins back to the games.
    """
    log = with_rolling_form(team_game_log(games), window)
    form = F.struct(*ROLLING_COLUMNS)

    def side(perspective: str):
        return F.max(F.when(F.col("perspective") == perspective, form))

    paired = log.groupBy("game_id").agg(
        F.any_value(F.struct("season", "date", "home_team", "away_team", "home_win")).alias("g"),
        side("home").alias("h"),
        side("away").alias("a"),
    )
    cols = [F.col(f"g.{c}").alias(c) for c in ["season", "date", "home_team", "away_team", "home_win"]]
    cols += [F.col(f"h.{c}").alias(f"home_{c}") for c in ROLLING_COLUMNS]
    cols += [F.col(f"a.{c}").alias(f"away_{c}") for c in ROLLING_COLUMNS]
    out = paired.select("game_id", *cols)
    return out.select(
        "*",
        (F.col("home_rolling_win_pct") - F.col("away_rolling_win_pct")).alias("win_pct_diff"),
        (F.col("home_rolling_gf_per_game") - F.col("away_rolling_gf_per_game")).alias("gf_per_game_diff"),
        (F.col("home_rolling_ga_per_game") - F.col("away_rolling_ga_per_game")).alias("ga_per_game_diff"),
    )


def days_since_last_game(games: DataFrame, bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """Per team game: days since the team's latest earlier game date, across seasons.

    Null for a team's first date; back_to_back is true only for one day of rest.
    Team histories are split into date buckets led by the row before each bucket,
    as for the rolling form.
    """
    rows, keys = carried_history(team_game_log(games), 1, bucket_days), ["team", "_bucket"]
    prev = F.lag("date").over(Window.partitionBy(*keys).orderBy(*_LOG_ORDER))
    return (
        rows.withColumn("_prev", prev)
        .withColumn("_prev", F.first("_prev").over(_same_date(keys)))
        .where(~F.col("_carry"))
        .select(
            "game_id",
            "team",
            "perspective",
            "date",
            F.datediff("date", "_prev").cast("int").alias("rest_days"),
        )
        .withColumn("back_to_back", F.coalesce(F.col("rest_days") == 1, F.lit(False)))
    )


def team_win_streaks(games: DataFrame, bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """Longest run of consecutive wins per (season, team), ordered by date, game_id, perspective.

    Gaps and islands: the running count of non-wins labels each run of wins, so
    a run's length is the number of wins sharing a label. Team-seasons are
    split into date buckets; each bucket is summarised by its length, leading
    and trailing win runs and longest inner run, and runs crossing buckets are
    rebuilt from those summaries, which hold one row per bucket.
    """
    log = team_game_log(games)
    won = F.coalesce(F.col("team_win") == 1, F.lit(False))
    rows = log.select("season", "team", *_LOG_ORDER, won.alias("won"), _bucket(bucket_days).alias("_bucket"))
    keys = ["season", "team", "_bucket"]
    w = Window.partitionBy(*keys).orderBy(*_LOG_ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = (
        rows.withColumn("_label", F.sum(F.when(~F.col("won"), 1).otherwise(0)).over(w))
        .groupBy(*keys, "_label")
        .agg(F.count(F.lit(1)).alias("_rows"), F.count_if("won").alias("_wins"))
    )
    buckets = runs.groupBy(*keys).agg(
        F.sum("_rows").alias("len"),
        F.sum("_wins").alias("wins"),
        F.max("_label").alias("losses"),
        F.max("_wins").alias("inner"),
        F.sum(F.when(F.col("_label") == 0, F.col("_wins")).otherwise(0)).alias("lead"),
        F.max_by("_wins", "_label").alias("trail"),
    )
    order = Window.partitionBy("season", "team").orderBy("_bucket")
    through = F.sum("len").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last_break = F.last(
        F.when(F.col("losses") > 0, F.struct(F.col("_through").alias("at"), F.col("trail").alias("trail"))),
        ignorenulls=True,
    ).over(order.rowsBetween(Window.unboundedPreceding, -1))
    before = F.col("_through") - F.col("len")
    incoming = F.when(F.col("_brk").isNull(), before).otherwise(
        F.col("_brk.trail") + before - F.col("_brk.at")
    )
    return (
        buckets.withColumn("_through", through)
        .withColumn("_brk", last_break)
        .withColumn("_best", F.greatest("inner", incoming + F.col("lead")))
        .groupBy("season", "team")
        .agg(
            F.sum("len").alias("games"),
            F.sum("wins").alias("wins"),
            F.max("_best").alias("longest_win_streak"),
        )
    )

"""Alerts while quotes arrive: bookmakers that fall silent, and prices that markets beat.

Both streams allow for rows that come late, by up to `lateness`, and give the
same alerts whatever the batches. Each micro-batch writes its alerts to a folder of
its own, so a replay after a stop replaces them instead of repeating them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faceoff.functions.columns import utc_instant, utc_wall_clock
from faceoff.streaming.common import non_null, start

SILENCE_ALERTS = "game_id string, bookmaker string, last_quote_at timestamp_ntz, alert_at timestamp_ntz"
VALUE_ALERTS = (
    "game_id string, side string, bookmaker string, source string, book_prob double, market_prob double, "
    "book_fetched_at timestamp_ntz, market_fetched_at timestamp_ntz"
)
MINUTE = 60_000_000  # microseconds


def batch_folders(folder: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that writes each micro-batch to `folder`, replacing what it wrote before."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    return write


def read_alerts(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All alerts written to `folder` so far."""
    return spark.read.schema(schema).parquet(folder).drop("batch")


def _on_time(quotes: DataFrame, lateness_hours: int) -> DataFrame:
    """Quotes with their time as `_event`, and a watermark that a row just as late as allowed still meets."""
    timed = quotes.where("fetched_at is not null").withColumn("_event", utc_instant("fetched_at"))
    return timed.withWatermark("_event", f"{lateness_hours * 60 + 1} minutes")


def silences(times: Iterable[int], known_until: int, silence: int, start_at: int) -> tuple[list[int], list[int]]:
    """Quote times after which nothing came for `silence` before the game's start, and those still open.

    This is the rule of the alerts for the quotes of one bookmaker and game. Everything up to `known_until` has arrived, so times that old are settled.
    """
    times, alerts = sorted(set(times)), []
    open_ = [t for t in times if t + silence > known_until]
    for t, following in zip(times, [*times[1:], None]):
        quiet = following is None or following > t + silence
        if t + silence <= known_until and quiet and t + silence < start_at:
            alerts.append(t)
    return alerts, open_


def start_silence_alerts_stream(
    quotes: DataFrame,
    starts: DataFrame,
    alerts_dir: str,
    checkpoint_dir: str,
    silence_hours: int = 24,
    lateness_hours: int = 24,
    available_now: bool = True,
) -> StreamingQuery:
    """Alert when a bookmaker has not quoted a game for `silence_hours`, and the game has not started.

    `starts` has game_id and start_at; games without a start raise no alerts. A
    bookmaker's quotes of a game form a session that ends once `silence_hours`
    pass without another; state holds the open sessions. Time is that of the
    newest quote of any game, also of a row with nothing but fetched_at, which a
    feed may send as a sign of life.
    """
    silence = F.expr(f"interval {silence_hours} hours")
    known = starts.where("start_at is not null").select("game_id", utc_instant("start_at").alias("start_at"))
    # A left join, so that rows without a game still move the time on.
    timed = _on_time(quotes, lateness_hours).select("game_id", "bookmaker", "_event").join(known, "game_id", "left")
    # A quote exactly `silence_hours` later still continues a session. Spark leaves out rows with no gap.
    awaited = F.col("bookmaker").isNotNull() & (F.col("_event") < F.col("start_at"))
    gap = F.when(awaited, f"{silence_hours} hours 1 microsecond").otherwise("0 seconds")
    sessions = timed.groupBy("game_id", "bookmaker", F.session_window("_event", gap)).agg(
        F.max("_event").alias("last"), F.max("start_at").alias("start_at")
    )
    alerts = sessions.where(F.col("last") + silence < F.col("start_at")).select(
        "game_id", "bookmaker", utc_wall_clock("last").alias("last_quote_at"), utc_wall_clock(F.col("last") + silence).alias("alert_at")
    )
    return start(alerts, batch_folders(alerts_dir), checkpoint_dir, "append", available_now, small_state=True)


def start_value_alerts_stream(
    quotes: DataFrame,
    market_quotes: DataFrame,
    alerts_dir: str,
    checkpoint_dir: str,
    within_minutes: int = 10,
    lateness_hours: int = 24,
    available_now: bool = True,
) -> StreamingQuery:
    """Alert when a market and a bookmaker quote a game within minutes and the market rates a side higher.

    Either may come first. Quotes are forgotten once no quote that can still
    arrive lies close enough to them.
    """
    width = 6 * within_minutes * MINUTE
    slot = lambda at: F.floor(at / width)
    near = within_minutes * MINUTE
    at = F.unix_micros("_event")
    book = _on_time(quotes.where(non_null("game_id", "bookmaker")), lateness_hours).select(
        "game_id", slot(at).alias("slot"), "bookmaker", "_event", "home_implied_prob", "away_implied_prob"
    ).alias("b")
    # A market quote waits in every slot of time that holds moments near to it, so that a long-quoted game is not one group.
    market = _on_time(market_quotes.where(non_null("game_id", "source")), lateness_hours).select(
        "game_id", F.explode(F.sequence(slot(at - near), slot(at + near))).alias("slot"), "source", "_event", "home_prob", "away_prob"
    ).alias("m")
    meet = F.expr(
        f"b.game_id = m.game_id and b.slot = m.slot and b._event >= m._event - interval {within_minutes} minutes"
        f" and b._event <= m._event + interval {within_minutes} minutes and (home_prob > home_implied_prob or away_prob > away_implied_prob)"
    )
    side = lambda name: F.struct(
        F.lit(name).alias("side"), F.col(f"{name}_implied_prob").alias("book_prob"), F.col(f"{name}_prob").alias("market_prob")
    )
    # Repeats are dropped among the few alerts; one event time is enough to forget them by.
    found = (
        book.join(market, meet)
        .select("b.game_id", "bookmaker", "source", "b._event", F.unix_micros("m._event").alias("market_at"), F.inline(F.array(side("home"), side("away"))))
        .where("market_prob > book_prob")
        .dropDuplicates()
    )
    alerts = found.select(
        "game_id", "side", "bookmaker", "source", "book_prob", "market_prob",
        utc_wall_clock("_event").alias("book_fetched_at"), utc_wall_clock(F.timestamp_micros("market_at")).alias("market_fetched_at"),
    )
    return start(alerts, batch_folders(alerts_dir), checkpoint_dir, "append", available_now, small_state=True)

"""Streams over the odds feed: running consensus, latest quotes and hourly volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from faceoff.functions.columns import utc_instant, utc_wall_clock
from faceoff.plans.store import TableStore
from faceoff.schemas import ODDS
from faceoff.streaming.common import non_null, start, upsert_sink

_PRICES = ["home_ml", "away_ml", "home_implied_prob", "away_implied_prob"]

# Running sums per (game, bookmaker): enough to rebuild the plain-mean consensus.
CONSENSUS_PARTIALS = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("bookmaker", T.StringType()),
        T.StructField("quotes", T.LongType()),
        T.StructField("home_sum", T.DoubleType()),
        T.StructField("home_n", T.LongType()),
        T.StructField("away_sum", T.DoubleType()),
        T.StructField("away_n", T.LongType()),
    ]
)
PARTIALS_TABLE = "consensus_partials"


def consensus_store(spark, root: str) -> TableStore:
    return TableStore(spark, root, schemas={PARTIALS_TABLE: CONSENSUS_PARTIALS}, keys={PARTIALS_TABLE: ["game_id", "bookmaker"]})


def start_consensus_odds_stream(
    quotes: DataFrame, store: TableStore, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Keep per-(game, bookmaker) running sums in state and upsert them after each micro-batch.

    Every delivered row is counted once, repeats included; a quote with a null
    bookmaker still counts toward the game's means.
    """
    partials = quotes.groupBy("game_id", "bookmaker").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.sum("home_implied_prob").alias("home_sum"),
        F.count("home_implied_prob").alias("home_n"),
        F.sum("away_implied_prob").alias("away_sum"),
        F.count("away_implied_prob").alias("away_n"),
    )
    sink = upsert_sink(store, PARTIALS_TABLE)
    return start(partials, sink, checkpoint_dir, "update", available_now)


def consensus_from_partials(partials: DataFrame) -> DataFrame:
    """Per game consensus from the maintained partial sums; equals the batch consensus."""
    return partials.groupBy("game_id").agg(
        F.try_divide(F.sum("home_sum"), F.sum("home_n")).alias("home_implied_prob"),
        F.try_divide(F.sum("away_sum"), F.sum("away_n")).alias("away_implied_prob"),
        F.count("bookmaker").alias("num_bookmakers"),
    )


def start_latest_odds_stream(
    quotes: DataFrame, store: TableStore, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain the odds table: the latest quote per (game_id, bookmaker).

    State holds the greatest (fetched_at, prices) per key, so an older quote
    arriving late never replaces a newer one and repeats change nothing.
    Rows without game_id, bookmaker or fetched_at are dropped.
    """
    latest = (
        quotes.where(non_null("game_id", "bookmaker", "fetched_at"))
        .groupBy("game_id", "bookmaker")
        .agg(F.max(F.struct("fetched_at", *_PRICES)).alias("q"))
        .select("game_id", "bookmaker", *[F.col(f"q.{c}").alias(c) for c in _PRICES], "q.fetched_at")
    )
    sink = upsert_sink(store, "odds")
    return start(latest, sink, checkpoint_dir, "update", available_now)


def start_quote_volume_windows_stream(
    quotes: DataFrame,
    store: TableStore,
    checkpoint_dir: str,
    watermark: str = "6 hours",
    available_now: bool = True,
) -> StreamingQuery:
    """Hourly quote counts per bookmaker, kept current while each hour window is open.

    Every micro-batch upserts the windows it changed, so windows still open when
    the stream stops are in the table too. The watermark on fetched_at bounds the
    state: a window is final once the watermark passes its end, and quotes
    arriving after that are dropped.
    Quotes without fetched_at have no window and are dropped too.
    """
    # Event time must be an instant; fetched_at is a UTC wall clock, converted
    # exactly both ways so windows are UTC hours whatever the session zone.
    counts = (
        quotes.where(F.col("fetched_at").isNotNull())
        .withColumn("_event", utc_instant("fetched_at"))
        .withWatermark("_event", watermark)
        .groupBy(F.window("_event", "1 hour").alias("w"), "bookmaker")
        .agg(F.count(F.lit(1)).alias("quotes"))
        .select(
            utc_wall_clock("w.start").alias("window_start"),
            utc_wall_clock("w.end").alias("window_end"),
            "bookmaker",
            "quotes",
        )
    )
    sink = upsert_sink(store, VOLUME_TABLE)
    return start(counts, sink, checkpoint_dir, "update", available_now)


VOLUME_TABLE = "quote_volume"
QUOTE_VOLUME = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("bookmaker", T.StringType()),
        T.StructField("quotes", T.LongType()),
    ]
)


def volume_store(spark, root: str) -> TableStore:
    return TableStore(spark, root, schemas={VOLUME_TABLE: QUOTE_VOLUME}, keys={VOLUME_TABLE: ["window_start", "bookmaker"]})


def odds_store(spark, root: str) -> TableStore:
    return TableStore(spark, root, schemas={"odds": ODDS})

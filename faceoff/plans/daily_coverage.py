"""Distinct games quoted over any span of days, from daily summaries that stay.

Each bookmaker and day has one summary: its number of quotes, and a sketch of the
games quoted, which can be merged with those of other days without counting a
game twice. New quotes are summarised on their own and merged in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faceoff.plans.store import TableStore

SUMMARIES = "quoted_games_by_day"
KEYS = ["bookmaker", "day"]
SUMMARY = T.StructType(
    [
        T.StructField("bookmaker", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("quotes", T.LongType()),
        T.StructField("games", T.BinaryType()),
    ]
)
# 2 ** SKETCH_BITS counters: a standard error of 0.8 percent; small numbers are nearly exact.
SKETCH_BITS = 14


def coverage_store(spark, root: str) -> TableStore:
    return TableStore(spark, root, schemas={SUMMARIES: SUMMARY}, keys={SUMMARIES: KEYS})


def add_quotes(store: TableStore, odds: DataFrame) -> None:
    """Merge new quotes into the daily summaries; quotes added before are not read again."""
    fresh = (
        odds.where("fetched_at is not null")
        .groupBy("bookmaker", F.to_date("fetched_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("quotes"), F.hll_sketch_agg("game_id", F.lit(SKETCH_BITS)).alias("games"))
    )
    merged = (
        store.read(SUMMARIES)
        .unionByName(fresh)
        .groupBy(*KEYS)
        .agg(F.sum("quotes").alias("quotes"), F.hll_union_agg("games").alias("games"))
    )
    store.write(SUMMARIES, merged)


def rolling_games_quoted(store: TableStore, days: int = 30) -> DataFrame:
    """Per bookmaker and day with quotes: its quotes that day, and about how many games it quoted in `days` days."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead")
    served = store.read(SUMMARIES).select("*", ahead)
    own = F.when(F.col("ahead") == 0, F.col("quotes"))
    return (
        served.groupBy("bookmaker", F.date_add("day", F.col("ahead")).alias("day"))
        .agg(F.sum(own).alias("quotes"), F.hll_sketch_estimate(F.hll_union_agg("games")).alias("approx_games"))
        .where("quotes is not null")
    )

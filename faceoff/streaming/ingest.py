"""Streaming loads: schedule documents and summary lines upserted as they land.

The winning copy of each key is chosen by carried order columns, never by
arrival: state keeps the best copy seen so far, and a later-arriving copy that
ranks higher replaces it. After everything has landed the stored table equals
the batch load's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faceoff.operators.normalize import SCHEDULE_ROW_COLUMNS, checked_games, final_regular_games, normalize_games
from faceoff.operators.normalize import normalize_team_stats
from faceoff.plans.store import TableStore
from faceoff.schemas import HISTORICAL_SEASONS, SCHEDULE_SEASONS, SUMMARY_MEASURES
from faceoff.sources.directory import directory_positions
from faceoff.sources.schedules import scan_schedule_json
from faceoff.streaming.common import start, upsert_sink


def best_schedule_copies(
    schedules: DataFrame, directory: DataFrame, seasons: list[str] | None = None
) -> DataFrame:
    """Per game id, the winning final regular-season copy among the listed request seasons.

    One ordering covers both rules of the batch load: the later listed season
    first, then the first team in directory order, then the array position.
    Works on a stream (stateful aggregation) and on a batch alike.
    """
    order = list(dict.fromkeys(seasons or SCHEDULE_SEASONS))
    rank = F.array_position(F.array(*[F.lit(s) for s in order]), F.col("request_season"))
    rows = final_regular_games(scan_schedule_json(schedules)).where(
        F.col("request_season").isin(*order)
    )
    rows = checked_games(rows)
    positions = directory_positions(directory).withColumnRenamed("abbr", "request_team")
    ranked = rows.join(positions, "request_team", "left")
    key = F.struct(
        (-rank).alias("season_rank"),
        F.col("team_pos").isNull().alias("unlisted"),
        F.col("team_pos"),
        F.col("request_team"),
        F.col("game_pos"),
    )
    cols = [c for c in SCHEDULE_ROW_COLUMNS if c != "id"]
    return (
        ranked.groupBy("id")
        .agg(F.min_by(F.struct(*cols), key).alias("r"))
        .select("id", *[F.col(f"r.{c}").alias(c) for c in cols])
    )


def start_schedule_stream_ingest(
    schedules: DataFrame,
    directory: DataFrame,
    store: TableStore,
    checkpoint_dir: str,
    seasons: list[str] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Upsert the current winning copy of each game into the games table after each micro-batch.

    A malformed winning game fails its micro-batch before the write commits.
    """
    best = best_schedule_copies(schedules, directory, seasons)
    sink = upsert_sink(store, "games", prepare=normalize_games)
    return start(best, sink, checkpoint_dir, "update", available_now)


def start_summary_stream_ingest(
    summaries: DataFrame,
    store: TableStore,
    checkpoint_dir: str,
    seasons: list[str] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Upsert the latest all-situation line per (season, team) into team_game_stats per micro-batch."""
    order = list(dict.fromkeys(seasons or HISTORICAL_SEASONS))
    cols = ["source_file", "file_row", *SUMMARY_MEASURES]
    latest = (
        summaries.where((F.col("situation") == "all") & F.col("request_season").isin(*order))
        .groupBy("request_season", "team")
        .agg(F.max_by(F.struct(*cols), F.struct("source_file", "file_row")).alias("r"))
        .select("request_season", "team", *[F.col(f"r.{c}").alias(c) for c in cols])
    )
    sink = upsert_sink(store, "team_game_stats", prepare=normalize_team_stats)
    return start(latest, sink, checkpoint_dir, "update", available_now)

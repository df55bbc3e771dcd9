"""Schedule documents: one JSON document per (request season, team).

Landed layout: `<landing>/schedules/request_season=<season>/request_team=<team>/*.json`,
each file one document `{"games": [...]}`. The season and team come from the
path as text, never inferred as numbers. An unreadable file (an error page)
keeps its raw text in `corrupt_record` with `games` null; an empty document
has neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faceoff.functions.columns import source_path
from faceoff.schemas import SCHEDULE_DOCUMENT

_CORRUPT = "_corrupt_record"


def read_schedule_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed schedule documents as rows of (request_season, request_team, corrupt_record, games).

    Reads with a declared schema, so extra fields are ignored. A document whose
    fields parse only in part (a mistyped value) sets both `games` and the
    corrupt text; that is a malformed input and fails the job when read.
    """
    schema = T.StructType(SCHEDULE_DOCUMENT.fields + [T.StructField(_CORRUPT, T.StringType())])
    raw = (
        spark.read.schema(schema)
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _CORRUPT)
        .option("recursiveFileLookup", True)
        .json(f"{landing_dir.rstrip('/')}/schedules")
    )
    path = source_path()
    half_parsed = F.col(_CORRUPT).isNotNull() & F.col("games").isNotNull()
    games = F.when(
        half_parsed, F.raise_error(F.concat(F.lit("malformed schedule document: "), path))
    ).otherwise(F.col("games"))
    return raw.select(
        F.regexp_extract(path, r"request_season=([^/]+)/", 1).alias("request_season"),
        F.regexp_extract(path, r"request_team=([^/]+)/", 1).alias("request_team"),
        F.col(_CORRUPT).alias("corrupt_record"),
        games.alias("games"),
    )


def scan_schedule_json(schedules: DataFrame, with_start_time: bool = False) -> DataFrame:
    """One row per game element of every schedule document, with its 0-based array position.

    Documents with null `games` give no rows. Values are copied unchanged; a
    null nested object gives nulls in its fields.
    """
    g = "g"
    cols = [
        "request_season",
        "request_team",
        "game_pos",
        F.col(f"{g}.id").alias("id"),
        F.col(f"{g}.season").alias("season"),
        F.col(f"{g}.gameDate").alias("gameDate"),
        F.col(f"{g}.gameType").alias("gameType"),
        F.col(f"{g}.gameState").alias("gameState"),
        F.col(f"{g}.homeTeam.abbrev").alias("home_abbrev"),
        F.col(f"{g}.homeTeam.score").alias("home_score"),
        F.col(f"{g}.awayTeam.abbrev").alias("away_abbrev"),
        F.col(f"{g}.awayTeam.score").alias("away_score"),
        F.col(f"{g}.gameOutcome.lastPeriodType").alias("last_period_type"),
    ]
    if with_start_time:
        cols.append(F.col(f"{g}.startTimeUTC").alias("start_time_utc"))
    return schedules.select(
        "request_season", "request_team", F.posexplode("games").alias("game_pos", g)
    ).select(*cols)

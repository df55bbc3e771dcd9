"""The league team directory, in directory order.

Directory order decides which copy of a game wins when both teams' schedules
carry it: the copy from the team listed first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faceoff.functions.ranking import with_order_index

# A landed directory document: {"teams": [{"abbr": ..., "league": ...}, ...]}.
DIRECTORY_DOCUMENT = T.StructType(
    [
        T.StructField(
            "teams",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("abbr", T.StringType()),
                        T.StructField("full_name", T.StringType()),
                        T.StructField("league", T.StringType()),
                        T.StructField("conference", T.StringType()),
                        T.StructField("founded", T.IntegerType()),
                    ]
                )
            ),
        )
    ]
)


def read_directory_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed directory documents as team_directory rows; team_pos is the list position.

    Positions of later files continue after those of earlier files (by path).
    """
    docs = (
        spark.read.schema(DIRECTORY_DOCUMENT)
        .option("multiLine", True)
        .json(path)
        .select(F.col("_metadata.file_path").alias("_file"), F.posexplode("teams").alias("_pos", "t"))
    )
    return with_order_index(docs, ["_file", "_pos"], "team_pos").select(
        "team_pos", "t.abbr", "t.full_name", "t.league", "t.conference", "t.founded"
    )


def scan_team_directory(directory: DataFrame) -> DataFrame:
    """Team codes in directory order: team_order is the 0-based rank of team_pos."""
    return with_order_index(directory.select("team_pos", "abbr"), ["team_pos"], "team_order").select(
        "team_order", F.col("abbr").alias("team")
    )


def directory_positions(directory: DataFrame) -> DataFrame:
    """One row per team code with its first position in the directory."""
    return directory.groupBy("abbr").agg(F.min("team_pos").alias("team_pos"))

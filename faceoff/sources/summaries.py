"""Team-summary CSV files: one header-named CSV per league and season.

Landed layout: `<landing>/summaries/request_season=<season>/<league>_teams.csv`.
All values are read as text and fields are picked by header name, never by
position. Each line keeps its file and its 0-based line order.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faceoff.functions.columns import source_path
from faceoff.schemas import SUMMARY_MEASURES

SUMMARY_TEXT_COLUMNS = ["team", "situation", *SUMMARY_MEASURES]
SCAN_COLUMNS = ["request_season", "source_file", "file_row", *SUMMARY_TEXT_COLUMNS]


def _by_header(columns: list[str], name: str) -> str | None:
    """The column for header `name`; a repeated header resolves to its first copy."""
    if name in columns:
        return name
    renamed = [(int(m.group(1)), c) for c in columns if (m := re.fullmatch(re.escape(name) + r"(\d+)", c))]
    return min(renamed)[1] if renamed else None


def _files_by_header(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The CSV files under `folder` for each distinct header line; empty files have none."""
    first = (
        spark.read.option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .text(folder)
        .select(
            source_path().alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("seq"),
            "value",
        )
        .where("block = 0")
        .groupBy("path")
        .agg(F.min_by("value", "seq").alias("header"))
    )
    found: dict[str, list[str]] = {}
    for r in first.orderBy("path").collect():
        found.setdefault(r.header, []).append(r.path)
    return found


def read_summary_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed summary lines as text with request_season, source_file and file_row.

    Files may order or choose their columns differently: those with equal header
    lines are read together, each group by its own header. A field that a file
    lacks is null. file_row is the line's position in its file, from the split
    offset and the row order inside the split.
    """
    path = source_path()
    lines = None
    for paths in _files_by_header(spark, f"{landing_dir.rstrip('/')}/summaries").values():
        raw = spark.read.option("header", True).option("inferSchema", False).csv(paths)
        picked = []
        for name in SUMMARY_TEXT_COLUMNS:
            src = _by_header(raw.columns, name)
            picked.append((F.col(f"`{src}`") if src else F.lit(None).cast("string")).alias(name))
        part = raw.select(
            F.regexp_extract(path, r"(summaries/request_season=[^/]+/[^/]+)$", 1).alias("source_file"),
            F.regexp_extract(path, r"request_season=([^/]+)/", 1).alias("request_season"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_seq"),
            *picked,
        )
        lines = part if lines is None else lines.unionByName(part)
    if lines is None:
        types = {"file_row": "bigint"}
        return spark.createDataFrame([], ", ".join(f"{c} {types.get(c, 'string')}" for c in SCAN_COLUMNS))
    return with_line_numbers(lines).select(*SCAN_COLUMNS)


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """file_row: each line's 0-based position in its file.

    Lines are numbered inside each file split (by read order), then shifted by
    the line counts of the file's earlier splits, so a large file is numbered
    by many tasks; only one count per split meets in one place.
    """
    split = ["source_file", "_block"]
    in_split = F.row_number().over(Window.partitionBy(*split).orderBy("_seq")) - 1
    counts = lines.groupBy(*split).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    return (
        lines.withColumn("_in_split", in_split)
        .join(offsets, split)
        .withColumn("file_row", (F.col("_offset") + F.col("_in_split")).cast("bigint"))
        .drop("_block", "_seq", "_in_split", "_offset")
    )


def scan_team_summary_csv(summaries: DataFrame) -> DataFrame:
    """Summary lines with the listed columns, all text, unchanged."""
    return summaries.select(*SCAN_COLUMNS)


def all_situation_rows(summaries: DataFrame) -> DataFrame:
    """Summary lines whose situation is exactly 'all' (case and spaces matter)."""
    return summaries.where(F.col("situation") == "all").select(
        "request_season", "source_file", "file_row", "team", *SUMMARY_MEASURES
    )

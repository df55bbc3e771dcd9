"""The entry load: landed files in one folder, into a store that stays.

A landing folder holds what the feeds delivered:

    directory/*.json                                        team directory documents
    schedules/request_season=<s>/request_team=<t>/*         one schedule document each
    summaries/request_season=<s>/<league>_teams.csv         one CSV with its own header each

Later runs update the same store, and other jobs and sessions read its tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faceoff.plans.ingest import games_after_load, team_stats_after_load
from faceoff.plans.store import TableStore
from faceoff.schemas import SCHEDULES, TABLE_KEYS, TEAM_DIRECTORY, TEAM_SUMMARIES
from faceoff.session import materialize
from faceoff.sources.coverage import source_coverage
from faceoff.sources.directory import read_directory_files
from faceoff.sources.schedules import read_schedule_files
from faceoff.sources.summaries import read_summary_files

LOADED = ["games", "team_game_stats"]
# What the last load expected and did not get, kept in the store beside the tables.
GAPS = "landing_gaps"
LANDING_GAPS = T.StructType([T.StructField(c, T.StringType()) for c in ("kind", "season", "item", "status")])


def _has_files(spark: SparkSession, folder: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path) and fs.listFiles(path, True).hasNext()


def load_landing_folder(store: TableStore, landing_dir: str) -> DataFrame:
    """Load all landed files of `landing_dir` into `store` and report what changed.

    Absent, empty and unreadable files add nothing. A malformed row that the load
    would keep fails the job before anything is written. Which expected files were
    missing or unreadable is written to the store as `landing_gaps`. Returns one row per
    table and season: rows now stored, those inserted and those updated. Loading
    the same files again inserts and updates nothing.
    """
    spark, landing = store.spark, landing_dir.rstrip("/")
    directory = spark.createDataFrame([], TEAM_DIRECTORY)
    if _has_files(spark, f"{landing}/directory"):
        directory = read_directory_files(spark, f"{landing}/directory")
    schedules = spark.createDataFrame([], SCHEDULES)
    if _has_files(spark, f"{landing}/schedules"):
        # Documents are parsed once, for the load and for the report on what is missing.
        schedules = materialize(read_schedule_files(spark, landing), "landed-schedules")
    store.create_tables()
    # Versions are never changed, so these still read the old rows after the write.
    before = {name: store.read(name) for name in LOADED}
    after = {"games": games_after_load(store, schedules, directory)}
    summaries = spark.createDataFrame([], TEAM_SUMMARIES)
    if _has_files(spark, f"{landing}/summaries"):
        summaries = read_summary_files(spark, landing)
        after["team_game_stats"] = team_stats_after_load(store, summaries)
    store.schemas[GAPS] = LANDING_GAPS
    after[GAPS] = source_coverage(directory, schedules, summaries)
    store.write_all(after)
    reports = [changes_by_season(name, before[name], store.read(name)) for name in LOADED]
    return reports[0].unionByName(reports[1])


def changes_by_season(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Per season of `after`: its rows, those with a new key, and those that differ from `before`."""
    keys = TABLE_KEYS[name]
    rest = F.struct(*[c for c in after.columns if c not in keys])
    old = before.select(*[F.col(k).alias(f"_{k}") for k in keys], rest.alias("_old"), F.lit(True).alias("_was"))
    same_key = [after[k].eqNullSafe(old[f"_{k}"]) for k in keys]
    compared = after.withColumn("_new", rest).join(old, same_key, "left")
    changed = F.col("_was") & ~F.col("_new").eqNullSafe(F.col("_old"))
    return compared.groupBy("season").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_was").isNull()).alias("inserted"),
        F.count_if(changed).alias("updated"),
    ).select(F.lit(name).alias("table_name"), "season", "rows", "inserted", "updated")

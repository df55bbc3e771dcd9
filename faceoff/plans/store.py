"""Keyed Parquet tables kept as immutable versions under one root folder.

Layout: `<root>/<table>/v000001/`, `v000002/`, ... A version is current once a
`_COMMITTED` marker is written into it, after Spark has finished writing its
files; a failed or interrupted write leaves no marker, so readers keep seeing
the previous version. Publishing several tables together writes all new
versions first and the markers last, so a failure in any of them changes none.

A version is ordinary Parquet. Streams change it in place: the first micro-batch
writes a version partitioned by a hash of the key (`bucket_16=3/`), and later ones
rewrite only the partitions that hold their keys.

Plain Parquet has no MERGE, DELETE or constraints: every change is a pure
function from DataFrames to a DataFrame, written as the next version.
A table may start from an existing Parquet path (its initial state), which
is read but never written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faceoff.schemas import REQUIRED_COLUMNS, STORED_TABLES, TABLE_KEYS, TABLE_SCHEMAS
from faceoff.session import materialize
from faceoff.sources.tables import read_parquet

COMMIT_MARKER = "_COMMITTED"
BUCKET = "bucket_"


class TableStore:
    """Versioned keyed tables under `root`; `initial` maps a table to a starting Parquet path.

    `buckets` is the number of partitions of a table that streams change; a
    micro-batch rewrites at least one of them, so large tables need many.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        initial: dict[str, str] | None = None,
        schemas: dict | None = None,
        keys: dict[str, list[str]] | None = None,
        buckets: int = 16,
    ):
        self.spark = spark
        self.buckets = buckets
        self.root = root.rstrip("/")
        self.initial = dict(initial or {})
        self.schemas = {**TABLE_SCHEMAS, **(schemas or {})}
        self.keys = {**TABLE_KEYS, **(keys or {})}

    # ------------------------------------------------------------ file system

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _children(self, path: str) -> list[str]:
        fs, hpath = self._fs(path)
        if not fs.exists(hpath):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())

    # ------------------------------------------------------------ versions

    def versions(self, name: str) -> list[str]:
        """Committed version folders of table `name`, oldest first (one listing call)."""
        base = f"{self.root}/{name}"
        fs, pattern = self._fs(f"{base}/v*/{COMMIT_MARKER}")
        found = fs.globStatus(pattern) or []
        names = sorted(st.getPath().getParent().getName() for st in found)
        return [f"{base}/{v}" for v in names if v[1:].isdigit()]

    def current_path(self, name: str) -> str | None:
        """Where the current rows of `name` are, or None when the table does not exist."""
        committed = self.versions(name)
        if committed:
            return committed[-1]
        return self.initial.get(name)

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame:
        """Current rows of `name` with its declared schema; an absent table reads as empty."""
        schema, path = self.schemas[name], self.current_path(name)
        return read_parquet(self.spark, path, schema) if path else self.spark.createDataFrame([], schema)

    def upsert(self, name: str, rows: DataFrame, gone: DataFrame | None = None) -> None:
        """Add or replace `rows` by key in the current version, and drop the rows whose keys are in `gone`.

        Doing it again with the same rows changes nothing, so a micro-batch may be
        replayed after a stop.
        """
        keys = self.keys[name]
        changed = rows.select(*keys) if gone is None else rows.select(*keys).unionByName(gone.select(*keys))

        def merged(stored: DataFrame) -> DataFrame:
            return upsert_rows(stored if gone is None else without_keys(stored, gone, keys), rows, keys)

        committed = self.versions(name)
        folders = [c for c in self._children(committed[-1]) if c.startswith(BUCKET)] if committed else []
        if not folders:
            first = merged(self.read(name)) if self.exists(name) else rows
            self.commit(self.stage(name, first, self.buckets))
            return
        column = folders[0].partition("=")[0]
        bucket = key_bucket(keys, int(column.removeprefix(BUCKET)))
        touched = {r.bucket for r in changed.select(bucket.alias("bucket")).distinct().collect()}
        if not touched:
            return
        stored = self.read(name)
        # Written apart first: a table can't be read while its own partitions are replaced.
        part = materialize(merged(stored.where(bucket.isin(*touched))).withColumn(column, bucket), "changed-partitions")
        if gone is not None and part.select(column).distinct().count() < len(touched):
            # A partition that loses all its rows can't be overwritten by none.
            self.commit(self.stage(name, merged(stored), self.buckets))
            return
        part.repartition(column).write.partitionBy(column).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(committed[-1])

    def stage(self, name: str, df: DataFrame, buckets: int | None = None) -> str:
        """Write `df` as the next, not yet committed, version of `name`; return its folder.

        With `buckets`, the version is partitioned by that many hashes of the key.
        """
        base = f"{self.root}/{name}"
        taken = [int(v[1:]) for v in self._children(base) if v[1:].isdigit()]
        path = f"{base}/v{max(taken, default=0) + 1:06d}"
        rows = df.select(*[f.name for f in self.schemas[name].fields])
        if buckets:
            column = f"{BUCKET}{buckets}"
            rows = rows.withColumn(column, key_bucket(self.keys[name], buckets)).repartition(column)
            rows.write.mode("errorifexists").partitionBy(column).parquet(path)
        else:
            rows.write.mode("errorifexists").parquet(path)
        return path

    def commit(self, path: str) -> None:
        """Make a staged version current."""
        fs, hpath = self._fs(f"{path}/{COMMIT_MARKER}")
        fs.create(hpath, False).close()

    def write(self, name: str, df: DataFrame) -> str:
        """Write `df` as the new current version of `name`."""
        path = self.stage(name, df)
        self.commit(path)
        return path

    def write_all(self, frames: dict[str, DataFrame]) -> dict[str, str]:
        """Write several tables; all staged versions are committed only after every write succeeds."""
        staged = {name: self.stage(name, df) for name, df in frames.items()}
        for path in staged.values():
            self.commit(path)
        return staged

    # ------------------------------------------------------------ tables

    def create_tables(self, names: list[str] | None = None) -> DataFrame:
        """Create absent tables empty with their declared schemas; existing ones stay untouched.

        Returns one row per table: table_name and rows, its row count afterwards.
        """
        names = list(names or STORED_TABLES)
        for name in names:
            if not self.exists(name):
                self._create_empty(name)
        return self.row_counts(names)

    def _create_empty(self, name: str) -> str:
        """Commit an empty version: a folder with no data files, read with the declared schema."""
        base = f"{self.root}/{name}"
        taken = [int(v[1:]) for v in self._children(base) if v[1:].isdigit()]
        path = f"{base}/v{max(taken, default=0) + 1:06d}"
        fs, hpath = self._fs(path)
        fs.mkdirs(hpath)
        self.commit(path)
        return path

    def row_counts(self, names: list[str]) -> DataFrame:
        """(table_name, rows) for the current versions, as one lazy union of counts."""
        parts = [
            self.read(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
            for n in names
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


# ---------------------------------------------------------------- keyed changes


def key_bucket(keys: list[str], buckets: int) -> Column:
    """The partition, from 0, that a row with these key columns belongs to."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def without_keys(target: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows whose key is not in `other`; keys match exactly, null equal to null."""
    listed = other.select(*[F.col(k).alias(f"_key_{k}") for k in keys])
    return target.join(listed, [target[k].eqNullSafe(listed[f"_key_{k}"]) for k in keys], "left_anti")


def upsert_rows(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows whose key is not in the batch, unchanged, plus every batch row.

    A batch row replaces the stored row whole. Re-applying a batch never
    duplicates a row; the batch is expected to hold one row per key.
    """
    return without_keys(target, batch, keys).unionByName(batch.select(*target.columns))


def delete_games(store: TableStore, table: str, game_ids: DataFrame) -> None:
    """Write `table` without the rows whose game_id equals one of `game_ids`; null ids match nothing."""
    store.write(table, store.read(table).join(game_ids.select("game_id"), "game_id", "left_anti"))


def _any_null(columns: list[str]):
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def key_violations(target: DataFrame, batch: DataFrame, table: str) -> DataFrame:
    """Batch rows that break the table's key or required columns, one row per row and reason.

    'null_required': a key or required column is null. 'duplicate_key': the
    non-null key occurs on more than one batch row or is already stored.
    """
    keys = TABLE_KEYS[table]
    required = keys + REQUIRED_COLUMNS[table]
    shown = keys + [c for c in REQUIRED_COLUMNS[table] if c not in keys]
    nulls = batch.where(_any_null(required)).select(*shown, F.lit("null_required").alias("reason"))
    keyed = batch.where(~_any_null(keys))
    repeated = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*keys)
    stored = target.select(*keys).where(~_any_null(keys))
    clashing = repeated.unionByName(stored).distinct()
    dups = keyed.join(clashing, keys, "left_semi").select(*shown, F.lit("duplicate_key").alias("reason"))
    return nulls.unionByName(dups)


def insert_checked(store: TableStore, table: str, batch: DataFrame) -> DataFrame:
    """Append `batch` to `table` only when no row breaks its key or required columns.

    Returns the violations; when there are any, nothing is written.
    """
    target = store.read(table)
    batch = with_insert_defaults(batch, table)
    # Written once: the check, the caller and a second look all read the same result.
    violations = materialize(key_violations(target, batch, table), "violations")
    if violations.isEmpty():
        store.write(table, target.unionByName(batch.select(*target.columns)))
    return violations


def with_insert_defaults(batch: DataFrame, table: str) -> DataFrame:
    """Column defaults applied on insert: a game's went_to_ot is false when not given."""
    if table == "games":
        return batch.withColumn("went_to_ot", F.coalesce("went_to_ot", F.lit(False)))
    return batch

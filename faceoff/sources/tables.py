"""Reading stored and landed tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from faceoff.functions.columns import nan_to_null
from faceoff.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of table `name` in a folder of `<name>.parquet` datasets."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet file or folder with a declared schema; NaN doubles become null.

    Declaring the schema keeps types stable for empty or partly written tables
    and lets a file carry extra columns or nested fields that are then ignored.
    """
    df = spark.read.schema(schema).parquet(path)
    cols = [
        nan_to_null(f.name).alias(f.name) if isinstance(f.dataType, T.DoubleType) else f.name
        for f in schema.fields
    ]
    return df.select(*cols)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table `name` from `tables_dir`, which holds one `<name>.parquet` per table."""
    return read_parquet(spark, table_path(tables_dir, name), TABLE_SCHEMAS[name])


class Tables:
    """Lazy accessor for the tables in one folder: `Tables(spark, dir).games`."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._read: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        # One scan per table and accessor: later uses share the same relation.
        if name not in self._read:
            self._read[name] = read_table(self.spark, self.tables_dir, name)
        return self._read[name]

    def register_views(self, names: list[str] | None = None) -> None:
        """Register each table as a temporary view under its own name."""
        for name in names or list(TABLE_SCHEMAS):
            read_table(self.spark, self.tables_dir, name).createOrReplaceTempView(name)

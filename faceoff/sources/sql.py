"""SQL over DataFrames with named bind parameters.

Parameter values travel as typed literals (`:name` markers), never as text
spliced into the query, so quotes or SQL in a value are only characters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def parameterized_scan(
    spark: SparkSession, sql: str, params: dict | None = None, **tables: DataFrame
) -> DataFrame:
    """Run `sql` with `:name` parameters bound from `params`.

    Tables are passed as keyword DataFrames and referenced in the text as
    `{name}`, so no temporary view is left behind in the session.
    """
    return spark.sql(sql, args=params or {}, **tables)

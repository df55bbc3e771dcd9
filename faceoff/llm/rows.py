"""Numbers for rows, where ids may be missing or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faceoff.session import materialize


def numbered(df: DataFrame) -> tuple[DataFrame, str]:
    """`df` with a distinct number for every row, and that column's name.

    The rows are written once, so that every later look at them, a retried task's
    too, sees the same numbers.
    """
    name = "_row"
    while name in df.columns:
        name = f"_{name}"
    return materialize(df.withColumn(name, F.monotonically_increasing_id()), "numbered-rows"), name

"""A global 0-based order index computed without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faceoff.session import materialize


def with_order_index(df: DataFrame, order_cols: list[str], name: str) -> DataFrame:
    """Add `name`, the 0-based position of each row in ascending `order_cols` order.

    The rows are range-partitioned on the order, numbered inside each partition,
    and shifted by the row counts of the partitions before them. Only the
    per-partition counts (one row per partition) meet in one place. Range
    boundaries are sampled anew whenever a plan runs, so the partitioned rows are
    written once, and both the numbers and the counts come from what was written.
    """
    ranged = df.repartitionByRange(*order_cols).withColumn("_part", F.spark_partition_id())
    ranged = materialize(ranged, "ordered-rows")
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order_cols)) - 1
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    )
    return local.join(F.broadcast(offsets.select("_part", "_offset")), "_part").select(
        *df.columns, (F.col("_offset") + F.col("_local")).cast("bigint").alias(name)
    )

"""Looking up what stood at a moment: the last change at or before each row's time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_last_change(
    rows: DataFrame,
    changes: DataFrame,
    keys: list[str],
    at: str,
    value: Column,
    name: str,
    slot: Callable[[Column], Column],
    at_once: bool = True,
) -> DataFrame:
    """`rows` with `value` of the last of `changes` with the same `keys` and an earlier `at`, as `name`.

    `at_once` lets a change from the same moment count. `changes` has one row
    per keys and moment. Rows without such a change, or with a null `at`, get null.

    A key with a long history does not become one task: time is cut into slots,
    and `slot` gives the slot of a moment. Every slot is led by the last change
    from before it, which comes from a table of one row per key and slot.
    """
    time = F.col(at)
    asked = rows.select(*keys, time.alias("_at"), F.struct(*rows.columns).alias("_row"), F.lit(1 if at_once else -1).alias("_turn"))
    told = changes.where(time.isNotNull()).select(*keys, time.alias("_at"), value.alias("_value"), F.lit(0).alias("_turn"))
    events = asked.unionByName(told, allowMissingColumns=True).withColumn("_slot", slot(F.col("_at")))
    told_at = F.when(F.col("_value").isNotNull(), F.col("_at"))
    slots = events.groupBy(*keys, "_slot").agg(F.max_by("_value", told_at).alias("_last"), F.min("_at").alias("_at"))
    before = Window.partitionBy(*keys).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = slots.select(*keys, "_slot", "_at", F.last("_last", ignorenulls=True).over(before).alias("_value"))
    carried = carried.where("_value is not null").withColumn("_turn", F.lit(-2))
    so_far = Window.partitionBy(*keys, "_slot").orderBy("_at", "_turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = events.unionByName(carried, allowMissingColumns=True).withColumn("_value", F.last("_value", ignorenulls=True).over(so_far))
    return found.where("_row is not null").select("_row.*", F.when(F.col("_at").isNotNull(), F.col("_value")).alias(name))

"""Deterministic range partitioning: the same rows always land in the same shard."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys looked at per shard when the boundaries are placed.
KEYS_PER_SHARD = 200


def sorted_shards(
    df: DataFrame,
    key: str,
    rows_per_shard: int,
    then: list[str] | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """`df` with a `shard` column, one partition per shard, rows sorted by `key` inside.

    Shards hold ascending key ranges of about `rows_per_shard` rows. The
    boundaries come from the keys whose hash falls in a fixed residue class, so
    a rerun over the same rows, or a retried task, rebuilds identical shards.
    Only those keys reach the driver, about KEYS_PER_SHARD per shard. Null keys
    form a shard of their own, after all others. `then` lists further sort columns;
    `keys_from` is a cheaper table with the same keys to place the boundaries by.
    """
    keys = (keys_from or df).select(F.col(key).alias("k")).where("k is not null")
    n = keys.count()
    shards = max(1, math.ceil(n / rows_per_shard))
    every = max(1, n // (shards * KEYS_PER_SHARD))
    seen = sorted(
        r.k for r in keys.where(F.pmod(F.xxhash64("k"), F.lit(every)) == 0).distinct().collect()
    ) if shards > 1 else []
    cuts = sorted({float(seen[len(seen) * i // shards]) for i in range(1, shards)}) if seen else []
    if cuts:
        number = Bucketizer(
            splits=[-math.inf, *cuts, math.inf], inputCol="_key", outputCol="_shard",
            handleInvalid="keep",
        )
        placed = number.transform(df.withColumn("_key", F.col(key).cast("double")))
        shard = F.coalesce(F.col("_shard").cast("int"), F.lit(len(cuts) + 1))
        placed = placed.withColumn("shard", shard).drop("_key", "_shard")
    else:
        placed = df.withColumn("shard", F.col(key).isNull().cast("int"))
    return placed.repartitionById(len(cuts) + 2, F.col("shard")).sortWithinPartitions(
        "shard", key, *(then or [])
    )


def spread(files: DataFrame, key: str) -> DataFrame:
    """A table of few, heavy rows, such as file paths, dealt over all tasks of a shuffle."""
    return files.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)

"""Mixing sources to target weights, exact to the word and the same on every run."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2.0
ROWS_PER_BUCKET = 4096


def word_count(text: Column) -> Column:
    """Words of a text: runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most_repeats: float = MOST_REPEATS,
) -> DataFrame:
    """Add `target` to `sizes` (source, source_size): the words to take from each source.

    Sources in code-point order, null last, weigh `weights`, repeating. Together
    they get `share` times all words, in proportion to weight, but no source more
    than `most_repeats` times its own words; what it cannot take goes to the rest
    by weight. Targets are therefore min(limit, level x weight) for one common
    level: with sources ordered by limit over weight, it is the level at the
    first source that stays below its limit. The windows see one row per source.
    """
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    ranked = sizes.withColumn("weight", F.element_at(cycle, ((rank - 1) % len(weights) + 1).cast("int")))
    ranked = ranked.withColumn("limit", F.col("source_size") * F.lit(float(most_repeats)))
    ranked = ranked.withColumn("fill", F.col("limit") / F.col("weight"))
    everything = Window.partitionBy()
    order = Window.orderBy("fill", F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    words = F.sum("source_size").over(everything) * F.lit(float(share))
    ranked = ranked.withColumn("level", (words - full) / open_weight)
    level = F.min_by(
        F.when(F.col("level") <= F.col("fill"), F.col("level")),
        F.when(F.col("level") <= F.col("fill"), F.col("fill")),
    ).over(everything)
    target = F.least(F.col("limit"), F.coalesce(level * F.col("weight"), F.col("limit")))
    return ranked.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, keep: list[str] | None = None, **shares) -> DataFrame:
    """What a mix takes of every row of `docs` (doc_id, text, source).

    Returns doc, size, source_size, target, taken and copies: `doc` holds the
    row's own columns, or those in `keep`, so that clashing names stay apart;
    `taken` counts the words taken, repeats included; `copies` how often the
    document appears, the last time perhaps in part. Texts are only shuffled if
    they are kept. Other keyword arguments are those of source_targets.

    Each document gets a random key, the hash of its doc_id. In key order, a
    source is taken whole as often as its target allows, and then up to exactly
    the words that remain. The order is cut into buckets by the leading bits of
    the key, so that a source of any size spreads over many tasks; running sums
    are kept inside the buckets and over the bucket totals. Null and empty texts
    have size 0. Repeated doc_ids follow each other by size.
    """
    bits = max(0, math.ceil(math.log2(max(1, docs.count()) / ROWS_PER_BUCKET)))
    key = F.xxhash64("doc_id", F.lit("mix"))
    rows = docs.select(
        F.struct(*(keep or ["*"])).alias("doc"),
        "doc_id",
        F.col("source").cast("string").alias("source"),
        word_count(F.col("text")).alias("size"),
        key.alias("key"),
        (F.shiftrightunsigned(key, 64 - bits) if bits else F.lit(0).cast("long")).alias("bucket"),
    )
    buckets = rows.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    targets = source_targets(
        buckets.groupBy("source").agg(F.sum("words").alias("source_size")), **shares
    )
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("offset", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    known = buckets.alias("b").join(
        targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source"))
    ).select("b.source", "b.bucket", "offset", "source_size", "target")
    inside = Window.partitionBy("d.source", "d.bucket").orderBy("key", "doc_id", "size")
    placed = rows.alias("d").join(
        known.alias("k"),
        F.col("d.source").eqNullSafe(F.col("k.source")) & (F.col("d.bucket") == F.col("k.bucket")),
    )
    before = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    budget = F.floor("target")
    filled = F.greatest(F.col("source_size"), F.lit(1))
    epochs, rest = F.floor(budget / filled), budget % filled
    return placed.select(
        "doc", "size", "source_size", "target",
        epochs.alias("epochs"), (rest - F.col("offset") - before).alias("room"),
    ).select(
        "doc", "size", "source_size", "target",
        (F.col("epochs") * F.col("size") + F.least(F.col("size"), F.greatest(F.col("room"), F.lit(0))))
        .cast("long").alias("taken"),
        (F.col("epochs") + (F.col("room") > 0).cast("int")).cast("int").alias("copies"),
    )


def mixed_documents(docs: DataFrame, **shares) -> DataFrame:
    """The rows of the mix: `docs` with every document as often as the mix takes it.

    A document that the cut runs through is kept whole, so each source exceeds
    its target by less than one document.
    """
    copies = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return mix_sources(docs, **shares).where("copies > 0").select("doc", copies).select("doc.*")

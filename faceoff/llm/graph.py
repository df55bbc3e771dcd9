"""Connected components of a graph that is only ever held as distributed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faceoff.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b); component is its smallest node.

    Each round points every neighbour of a node at the smallest node around it:
    first the larger neighbours, then the smaller ones. The graph turns into
    stars around the smallest nodes in a number of rounds that grows with the
    logarithm of its size. A node with very many neighbours costs one row per
    edge: minima are combined before the shuffle and pairs of neighbours are
    never formed. Rows with a null end and self-loops carry no link; a node
    seen only in self-loops is absent from the result.
    """
    a, b = F.col("a"), F.col("b")
    links = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links = materialize(links.where("a is not null and b is not null and a <> b").distinct(), "links")
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        far = both.where("b > a").join(lowest, "a").select(
            F.col("b").alias("a"), F.least("a", "low").alias("b")
        ).distinct()
        nearest = far.groupBy("a").agg(F.min("b").alias("low"))
        low = F.col("low").alias("b")
        pair = F.array(F.struct("a", low), F.struct(F.col("b").alias("a"), low))
        near = far.join(nearest, "a").select(F.explode(pair).alias("link")).select("link.*")
        links = materialize(near.where("a <> b").distinct(), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)

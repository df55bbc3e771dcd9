"""Groups of things that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faceoff.session import Replaced


def linked_groups(links: DataFrame, a: str, b: str) -> DataFrame:
    """(member, linked_group) for both ends of every link: the smallest member that links lead to.

    Each round takes the smallest group among a member's own and its
    neighbours', then that group's own group, so far members meet in few rounds.
    """
    ends = F.array(F.struct(F.col(a).alias("member"), F.col(b).alias("other")), F.struct(F.col(b).alias("member"), F.col(a).alias("other")))
    edges = Replaced(links.sparkSession, "links").write(links.select(F.inline(ends)).distinct())
    state = Replaced(links.sparkSession, "linked-groups")
    groups = state.write(edges.groupBy("member").agg(F.least("member", F.min("other")).alias("linked_group"), F.lit(True).alias("moved")))
    while not groups.where("moved").isEmpty():
        of = groups.select(F.col("member").alias("other"), F.col("linked_group").alias("_near"))
        near = edges.join(of, "other").groupBy("member").agg(F.min("_near").alias("_near"))
        closer = groups.join(near, "member").select("member", "linked_group", F.least("linked_group", "_near").alias("_to"))
        further = groups.select(F.col("member").alias("_to"), F.col("linked_group").alias("_on"))
        groups = state.write(
            closer.join(further, "_to").select(
                "member", F.col("_on").alias("linked_group"), (F.col("_on") != F.col("linked_group")).alias("moved")
            )
        )
    return groups.select("member", "linked_group")

"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import cut_lineage


def _contract(pairs: DataFrame) -> DataFrame:
    """One large-star and one small-star step; ``pairs`` holds (a, b) with a > b.

    Each step is a partial minimum per node and a join, so a hub with very many
    neighbours is combined before the shuffle and never gathered in one row.
    """
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = (both.join(low, "a").where("b > a")
             .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
    low = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return small.unionByName(low.withColumnRenamed("m", "b")).where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (two long columns) that is not its own root.

    The root is the smallest node reachable.  Links from a node to itself and repeated
    links change nothing.  Rounds grow with the logarithm of the component size; each
    round is checkpointed, so a lost executor repeats at most one round.
    """
    a, b = links.columns
    pairs = cut_lineage(links.where(F.col(a) != F.col(b))
                        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    seen = None
    while True:
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen or now[0] == 0:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen, pairs = now, cut_lineage(_contract(pairs))

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROUNDS = 60


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: ``node``, ``component``.

    ``links`` has two columns ``a`` and ``b``. Each round lets every node point
    its neighbours to the smallest of them, first the larger neighbours, then
    the smaller ones (alternating large-star and small-star), until nothing
    changes; the number of rounds grows with the logarithm of the longest path.
    Each round is checkpointed, so a lost executor costs one round at most.
    Nothing but two totals per round reaches the driver.
    """
    edges = (
        links.where("a != b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
        .checkpoint()
    )
    before = None
    for _ in range(MAX_ROUNDS):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        edges = small.unionByName(least.withColumnRenamed("m", "v")).distinct().checkpoint()
        # two totals tell whether the set of edges changed
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = now
    raise RuntimeError(f"components not settled after {MAX_ROUNDS} rounds")

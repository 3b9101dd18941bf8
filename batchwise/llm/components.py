"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwise.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex of ``edges`` (columns ``a`` and ``b``) with the smallest reachable one.

    Returns ``id`` and ``component_id``. Each pass links vertices to the
    smallest neighbour, first the larger ones and then the smaller ones, which
    turns every component into a star in a number of passes that grows with
    the logarithm of its size. Each pass is saved in the shared folder.
    """
    now = checkpointed(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    state = None
    while True:
        both = now.union(now.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        far = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = far.groupBy("u").agg(F.min("v").alias("m"))
        near = far.join(lowest, "u")
        links = near.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = checkpointed(links.union(lowest.select("u", "m")).distinct())
        # Equal counts and sums of hashes: the last pass changed nothing.
        seen = tuple(now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if seen == state:
            break
        state = seen
    stars = now.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
    return stars.union(now.select("v", "v").distinct())

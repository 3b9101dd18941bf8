"""Eight demonstration streams running at once from one source definition.

Each stream has its own query name, checkpoint and sink: a one-actor filter,
an upper-case column, the filter behind five parallel splits, behind a hash
partitioning by actor and behind a keyless rebalance, a whole-batch location
map, per-partition location maps and grouped location counts. The result
lists each stream with the rows its sink holds once all have finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwise.functions.text import upper_full
from batchwise.operators.counts import batch_group_count, count_map
from batchwise.operators.partitioning import partition_by_key, rebalance, tag_partition
from batchwise.session import fresh_path
from batchwise.sources.stream import BYTES_PER_FIXED_WIDTH, posts_stream, stream_path
from batchwise.streaming.jobs import actor_filter, run_batch_aggregate
from batchwise.streaming.runner import finish, start_files

DEMO_HANDLE = "vorlak_quen"


def demo_topology(spark: SparkSession, source: str, root: str, handle: str = DEMO_HANDLE) -> DataFrame:
    """Start the eight streams over ``source``, wait for all, summarise their sinks."""
    def posts():
        return posts_stream(spark, source, max_bytes_per_trigger=BYTES_PER_FIXED_WIDTH)

    row_streams = {
        "actor_posts": actor_filter(posts(), handle).select("batch_id", "text", "actor"),
        "uppercase_text": posts().select("batch_id", "text", upper_full("text").alias("uppercased_text")),
        "parallel_filter": actor_filter(rebalance(posts(), 5), handle).select("batch_id", "text", "actor"),
        "hash_partitioned_filter": tag_partition(
            actor_filter(partition_by_key(posts(), 5, "actor"), handle)
        ).select("batch_id", "text", "actor", "partition_id"),
        "rebalanced_filter": actor_filter(tag_partition(rebalance(posts(), 5)), handle).select(
            "batch_id", "text", "actor", "partition_id"
        ),
    }
    queries = []
    for name, stream in row_streams.items():
        queries.append(start_files(stream, f"{root}/{name}", f"{root}/_checkpoints/{name}", name=f"demo_{name}_{id(root)}"))

    def partition_maps(p, ids):
        return count_map(tag_partition(rebalance(p, 6)), "location", ["batch_id", "partition_id"], "aggregated_result")

    aggregates = {
        "location_map": lambda p, ids: count_map(p, "location", map_col="location_counts"),
        "partition_maps": partition_maps,
        "location_counts": lambda p, ids: batch_group_count(p, ["location"]),
    }
    for name, aggregate in aggregates.items():
        queries.append(
            run_batch_aggregate(
                spark, source, f"{root}/{name}", f"{root}/_checkpoints/{name}", f"{root}/_state/{name}",
                aggregate, columns=["batch_id", "source_task", "id", "location"], width=None,
                name=f"demo_{name}_{id(root)}", wait=False,
            )
        )
    try:
        for query in queries:
            finish(query)
    finally:
        # If one stream failed, the others must not run on unattended.
        for query in queries:
            if query.isActive:
                query.stop()

    summaries = []
    for name in [*row_streams, *aggregates]:
        out = spark.read.parquet(f"{root}/{name}")
        summaries.append(out.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stream"), "rows"))
    result = summaries[0]
    for other in summaries[1:]:
        result = result.unionByName(other)
    return result


def demo_topology_query(spark: SparkSession, folder: str) -> DataFrame:
    return demo_topology(spark, stream_path(folder), fresh_path(spark, "demo"))

"""Each of the eight demonstration streams holds what it should."""

from pyspark.sql import functions as F

from batchwise.functions.text import upper_full
from batchwise.plans.counts import location_counts, location_map
from batchwise.sources.stream import stream_path
from batchwise.sources.tables import read_table
from batchwise.streaming.demo import DEMO_HANDLE, demo_topology
from tests.helpers import bag


def test_every_sink_of_the_demonstration_holds_its_rows(spark, tiny, scratch):
    posts = read_table(spark, tiny, "posts")
    sizes = {r.stream: r.rows for r in demo_topology(spark, stream_path(tiny), scratch).collect()}
    sink = {name: spark.read.parquet(f"{scratch}/{name}") for name in sizes}
    assert len(sink) == 8 and sizes == {name: rows.count() for name, rows in sink.items()}

    own = posts.where(F.col("actor") == DEMO_HANDLE).select("batch_id", "text", "actor")
    for name in ("actor_posts", "parallel_filter", "hash_partitioned_filter", "rebalanced_filter"):
        assert bag(sink[name].select("batch_id", "text", "actor").collect()) == bag(own.collect()), name
    assert sink["hash_partitioned_filter"].select("partition_id").distinct().count() == 1
    assert sink["rebalanced_filter"].where("partition_id not between 0 and 4").isEmpty()
    upper = posts.select("batch_id", "text", upper_full("text").alias("uppercased_text"))
    assert bag(sink["uppercase_text"].select(upper.columns).collect()) == bag(upper.collect())

    counts = location_counts(posts)
    assert bag(sink["location_counts"].select(counts.columns).collect()) == bag(counts.collect())
    maps = location_map(posts)
    assert bag(sink["location_map"].select(maps.columns).collect()) == bag(maps.collect())
    shares = sink["partition_maps"].select("batch_id", F.explode("aggregated_result").alias("location", "n"))
    merged = shares.groupBy("batch_id", "location").agg(F.sum("n").alias("count"))
    assert bag(merged.collect()) == bag(counts.where("location is not null").collect())

"""Placement invariants: one partition per key, rows preserved, ids in range."""

from pyspark.sql import functions as F

from batchwise.operators.partitioning import partition_by_key, rebalance, tag_partition
from batchwise.plans.partitions import actor_partition_audit
from batchwise.plans.counts import location_map
from batchwise.sources.tables import read_table
from batchwise.streaming import jobs
from tests.helpers import bag


def test_hash_partitioning_keeps_each_actor_together(spark, tiny):
    posts = read_table(spark, tiny, "posts")
    tagged = tag_partition(partition_by_key(posts, 5, "actor"))
    per_actor = tagged.groupBy("actor").agg(F.count_distinct("partition_id").alias("n"))
    assert per_actor.filter("n != 1").count() == 0
    assert tagged.filter((F.col("partition_id") < 0) | (F.col("partition_id") >= 5)).count() == 0
    assert bag(tagged.drop("partition_id").collect()) == bag(posts.collect())


def test_audit_matches_real_placement(spark, tiny):
    posts = read_table(spark, tiny, "posts")
    audit = actor_partition_audit(spark, posts, 5)
    real = tag_partition(partition_by_key(posts, 5, "actor")).groupBy("partition_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("actor").alias("actors")
    )
    got = {r.partition_id: (r.rows, r.actors) for r in audit.collect()}
    assert set(got) == set(range(5))
    for r in real.collect():
        assert got[r.partition_id] == (r.rows, r.actors)
    assert sum(v[0] for v in got.values()) == posts.count()
    assert sum(v[1] for v in got.values()) == posts.select("actor").distinct().dropna().count()


def test_rebalance_preserves_rows(spark, tiny):
    posts = read_table(spark, tiny, "posts")
    tagged = tag_partition(rebalance(posts, 6))
    assert tagged.select("partition_id").distinct().count() <= 6
    assert bag(tagged.drop("partition_id").collect()) == bag(posts.collect())


def test_stream_partition_filters(spark, tiny):
    expected = read_table(spark, tiny, "posts").filter(F.col("actor") == "vorlak_quen").select("batch_id", "text", "actor")
    hashed = jobs.hash_partitioned_actor_filter_query(spark, tiny)
    assert hashed.select("partition_id").distinct().count() == 1
    assert bag(hashed.drop("partition_id").collect()) == bag(expected.collect())
    two = jobs.two_source_partitioned_filter_query(spark, tiny)
    assert two.select("partition_id").distinct().count() == 1
    assert bag(two.select("batch_id", "text", "actor").collect()) == bag(expected.collect())
    spread = jobs.rebalanced_actor_filter_query(spark, tiny)
    assert spread.filter((F.col("partition_id") < 0) | (F.col("partition_id") >= 5)).count() == 0
    assert bag(spread.drop("partition_id").collect()) == bag(expected.collect())
    assert bag(jobs.parallel_actor_filter_query(spark, tiny).collect()) == bag(expected.collect())


def test_partition_maps_sum_to_batch_maps(spark, tiny):
    maps = jobs.partition_location_maps_query(spark, tiny)
    log = read_table(spark, tiny, "batch_log")
    assert maps.count() == 6 * log.select("batch_id").distinct().count()
    summed = (
        maps.select("batch_id", F.explode("aggregated_result").alias("location", "n"))
        .groupBy("batch_id", "location").agg(F.sum("n").alias("n"))
    )
    whole = location_map(read_table(spark, tiny, "posts")).select(
        "batch_id", F.explode("location_counts").alias("location", "n")
    )
    assert bag(summed.collect()) == bag(whole.collect())

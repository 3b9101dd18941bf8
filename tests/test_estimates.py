"""Approximate and unfixed queries against exact or brute-force results."""

from pyspark.sql import functions as F

from batchwise.plans.approx import approx_distinct_actors, text_length_quantiles
from batchwise.plans.generation import generate_posts, random_weights, sample_posts
from batchwise.plans.hashtags import post_tags, trending_hashtags
from batchwise.sources.tables import read_table
from tests.helpers import bag


def test_distinct_actor_estimate_within_five_percent(spark, small):
    posts = read_table(spark, small, "posts")
    est = {r.batch_id: r.approx_actors for r in approx_distinct_actors(posts).collect()}
    exact = {r.batch_id: r.n for r in posts.groupBy("batch_id").agg(F.count_distinct("actor").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[b] - exact[b]) <= 0.05 * exact[b] for b in exact)


def test_length_quantiles_within_five_percent(spark, small):
    posts = read_table(spark, small, "posts")
    lengths = sorted(
        len(r.text) for r in posts.dropDuplicates(["source_task", "id"]).filter("text IS NOT NULL").collect()
    )
    got = {r.q: r.text_chars for r in text_length_quantiles(posts).collect()}
    for q, value in got.items():
        k = next(i for i in range(len(lengths)) if (i + 1) >= q * len(lengths))
        assert abs(value - lengths[k]) <= 0.05 * lengths[k]


def test_sample_is_nested_and_reproducible(spark, tiny):
    posts = read_table(spark, tiny, "posts")
    small_sample = {(r.source_task, r.id) for r in sample_posts(posts, 0.05).collect()}
    large_sample = {(r.source_task, r.id) for r in sample_posts(posts.repartition(5), 0.2).collect()}
    assert small_sample <= large_sample
    assert small_sample == {(r.source_task, r.id) for r in sample_posts(posts.repartition(3), 0.05).collect()}


def test_random_weights_sum_to_one(spark, tiny):
    weights = random_weights(read_table(spark, tiny, "actors"), read_table(spark, tiny, "subjects"))
    sums = weights.groupBy("actor_id").agg(F.sum("weight").alias("s"), F.min("weight").alias("m"))
    assert sums.filter((F.abs(F.col("s") - 1) > 1e-12) | (F.col("m") <= 0)).count() == 0


def test_generation_same_at_any_width(spark, tiny):
    tables = [read_table(spark, tiny, t) for t in ("actors", "interests", "subjects", "sentences")]
    narrow = generate_posts(spark, *tables, n=3000)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        wide = generate_posts(spark, *[t.repartition(7) for t in tables], n=3000)
        assert bag(narrow.collect()) == bag(wide.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_trending_against_brute_force(spark, tiny):
    posts = read_table(spark, tiny, "posts")
    got = {(r.batch_id, r.hashtag): (r.recent, r.previous) for r in trending_hashtags(posts, 3, 2).collect()}
    counts = {}
    for r in post_tags(posts).collect():
        counts[(r.batch_id, r.hashtag)] = counts.get((r.batch_id, r.hashtag), 0) + 1
    expected = {}
    for (b, t), _ in counts.items():
        recent = sum(counts.get((x, t), 0) for x in range(b - 2, b + 1))
        previous = sum(counts.get((x, t), 0) for x in range(b - 5, b - 2))
        if recent >= 2 and recent > previous:
            expected[(b, t)] = (recent, previous)
    assert got == expected


def test_generator_stream_equals_bounded(spark, tiny, scratch):
    from batchwise.streaming.generator import generated_posts_stream

    tables = [read_table(spark, tiny, t) for t in ("actors", "interests", "subjects", "sentences")]
    streamed = generated_posts_stream(spark, *tables, f"{scratch}/out", f"{scratch}/ck", 20, rows_per_trigger=5, partitions=3)
    bounded = generate_posts(spark, *tables, n=streamed.count(), batch_size=5)
    assert streamed.count() == 20
    assert bag(streamed.collect()) == bag(bounded.collect())

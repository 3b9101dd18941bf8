"""What a task reads, keeps and shuffles stays bounded. All posts here are made up for the tests."""

import os

from pyspark.sql import functions as F

from batchwise.operators.posts import distinct_posts
from batchwise.plans.generation import rebatch
from batchwise.plans.repeats import repeated_posts
from batchwise.plans.user_code import words_of_posts
from batchwise.sources.stream import posts_stream
from batchwise.sources.tables import POSTS_SCHEMA
from batchwise.streaming.demo import demo_topology
from batchwise.streaming.files import tap, write_batch_files
from batchwise.streaming.jobs import rebalanced_actor_filter_query
from batchwise.streaming.publish import publish_batch_tables
from batchwise.streaming.runner import finish
from batchwise.streaming.sinks import start_sinks
from batchwise.streaming.trends import trending_hashtags_job


def _posts(spark, n=40):
    rows = spark.range(n).select(
        (F.col("id") % 4).alias("batch_id"), F.lit(0).alias("source_task"), F.col("id").cast("string").alias("id"),
        F.lit("x #tea").alias("text"), F.lit("vorlak_quen").alias("actor"), F.lit("Oslo").alias("location"),
        F.lit("d").alias("date"), F.timestamp_seconds(F.col("id") * 60).alias("emitted_at"),
    )
    return spark.createDataFrame(rows.union(rows.limit(5)).collect(), POSTS_SCHEMA)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _epochs(checkpoint):
    return len([f for f in os.listdir(f"{checkpoint}/commits") if f.isdigit()])


def test_posts_are_shuffled_before_copies_are_compared(spark):
    plan = _plan(distinct_posts(_posts(spark)))
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") > plan.rindex("HashAggregate")


def test_repeats_are_found_without_comparing_all_copies_first(spark):
    found = repeated_posts(_posts(spark))
    below = _plan(found).split("Window [", 1)[1]
    assert below.count("Exchange") == 1 and "HashAggregate" not in below
    assert found.count() == 39  # every post but the first, copies once


def test_rebatching_shuffles_texts_once(spark):
    numbered = rebatch(_posts(spark), 7)
    below = _plan(numbered).split("row_number()", 1)[1].split("Scan", 1)[0]
    assert below.count("Exchange") == 1
    assert sorted(r["count"] for r in numbered.groupBy("new_batch_id").count().collect()) == [5, 7, 7, 7, 7, 7]


def test_batch_files_of_a_small_batch_are_one_file(spark, scratch):
    assert write_batch_files(spark, _posts(spark), f"{scratch}/files").count() == 40
    folders = [os.path.join(scratch, "files", f"batch_id={b}") for b in range(4)]
    assert [len([f for f in os.listdir(d) if f.endswith(".parquet")]) for d in folders] == [1] * 4


def test_sinks_keep_only_the_reduced_micro_batch(spark, scratch):
    _posts(spark).write.parquet(f"{scratch}/src")
    seen = []

    def prepare(rows):
        seen.append((rows.columns, rows.count()))
        return rows

    reduce = lambda rows: distinct_posts(rows, ["batch_id"])
    finish(start_sinks(posts_stream(spark, f"{scratch}/src"), {"none": lambda *_: None}, f"{scratch}/ck", prepare, reduce))
    assert seen == [(["source_task", "id", "batch_id"], 40)]


def test_a_backlog_is_spread_over_micro_batches_where_the_width_is_fixed(spark, scratch, monkeypatch):
    monkeypatch.setattr("batchwise.streaming.jobs.BYTES_PER_FIXED_WIDTH", 1)
    monkeypatch.setattr("batchwise.streaming.jobs._paths", lambda *_: (f"{scratch}/out", f"{scratch}/ck", None))
    _posts(spark).repartition(3).write.parquet(f"{scratch}/posts.parquet")
    assert rebalanced_actor_filter_query(spark, scratch).count() == 45
    assert _epochs(f"{scratch}/ck") == 3


def test_demonstration_streams_take_a_backlog_in_parts(spark, scratch, monkeypatch):
    monkeypatch.setattr("batchwise.streaming.demo.BYTES_PER_FIXED_WIDTH", 1)
    _posts(spark).repartition(2).write.parquet(f"{scratch}/src")
    rows = {r.stream: r.rows for r in demo_topology(spark, f"{scratch}/src", f"{scratch}/demo").collect()}
    assert rows["rebalanced_filter"] == rows["uppercase_text"] == 45
    assert _epochs(f"{scratch}/demo/_checkpoints/rebalanced_filter") == 2


def test_a_tap_keeps_no_micro_batch_in_memory(spark, scratch, monkeypatch):
    _posts(spark).write.parquet(f"{scratch}/src")
    monkeypatch.setattr("pyspark.sql.classic.dataframe.DataFrame.persist", lambda *_: 1 / 0)
    rows, per_batch, _ = tap(spark, f"{scratch}/src", f"{scratch}/rows", f"{scratch}/report", f"{scratch}/ck")
    assert rows.count() == 45 and sum(r.rows for r in per_batch.collect()) == 45


def test_streams_with_several_outputs_keep_each_post_once(spark, scratch, monkeypatch):
    _posts(spark).write.parquet(f"{scratch}/src")
    reduced = []

    def spy(*args, reduce=None, **kw):
        reduced.append(reduce(_posts(spark)).count())
        return start_sinks(*args, reduce=reduce, **kw)

    monkeypatch.setattr("batchwise.streaming.publish.start_sinks", spy)
    monkeypatch.setattr("batchwise.streaming.trends.start_sinks", spy)
    sizes = publish_batch_tables(spark, f"{scratch}/src", *(f"{scratch}/{t}" for t in ("posts", "places", "tags", "ck")))
    assert sorted(tuple(r) for r in sizes.collect()) == [(b, 10, 1, 1) for b in range(4)]
    assert trending_hashtags_job(spark, f"{scratch}/src", f"{scratch}/trends", f"{scratch}/ck2").count() == 1
    assert reduced == [40, 40]


def test_words_are_split_from_posts_that_were_shuffled_first(spark):
    plan = _plan(words_of_posts(_posts(spark)))
    assert plan.index("Exchange") > plan.rindex("HashAggregate")

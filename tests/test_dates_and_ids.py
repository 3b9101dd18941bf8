"""Dates outside UTC sessions, odd ids and the first hashtag, on small built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from batchwise.functions.dates import format_12h, parse_12h
from batchwise.functions.text import first_hashtag
from batchwise.plans.generation import rebatch
from batchwise.plans.quality import id_gaps
from batchwise.streaming.jobs import run_batch_aggregate


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_dates_are_utc_in_any_session(new_york):
    # Around midnight, noon, and the hour that New York skips in spring.
    seconds = [1772409600, 1772409599, 1772452800, 1772953200 + 3600 * 7, 0, -1]
    df = new_york.createDataFrame([(s,) for s in seconds], "s bigint").withColumn("ts", F.timestamp_seconds("s"))
    rows = df.select("s", format_12h("ts").alias("text")).withColumn("back", F.unix_seconds(parse_12h("text"))).collect()
    want = {s: dt.datetime.fromtimestamp(s, dt.timezone.utc).strftime("%Y-%m-%d %I:%M:%S %p") for s in seconds}
    assert {r.s: r.text for r in rows} == want
    assert all(r.back == r.s for r in rows)


@pytest.mark.parametrize("text", ["", "2026-03-02 13:00:00 PM", "2026-02-30 01:00:00 AM", "2026-03-02 01:00:00 AM\n", None])
def test_text_that_is_no_date_gives_null(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_12h("t")).first()[0] is None


def test_only_the_run_after_the_first_mark_is_the_first_hashtag(spark):
    df = spark.createDataFrame([("a # b #life",), ("x\n#one #two",), ("none",), (None,)], "t string")
    assert [r[0] for r in df.select(first_hashtag("t")).collect()] == [None, "one", None, None]


def test_rebatch_keeps_posts_whose_ids_are_no_numbers(spark):
    ids = ["1", "2", "x7", "99999999999999999999", ""]
    rows = [(0, 0, i, "t", "ann", "Spain", "d") for i in ids]
    df = spark.createDataFrame(
        rows, "batch_id bigint, source_task int, id string, text string, actor string, location string, date string"
    )
    out = rebatch(df, n=2).collect()
    assert sorted(r.id for r in out) == sorted(ids)
    assert {r.id for r in out if r.new_batch_id == 0} == {"1", "2"}


def test_a_task_without_numeric_ids_has_no_distinct_ids(spark):
    df = spark.createDataFrame([(1, "x"), (1, "2\n"), (2, "5"), (2, "5"), (2, "7")], "source_task int, id string")
    rows = {r.source_task: (r.max_id, r.distinct_ids, r.missing) for r in id_gaps(df).collect()}
    assert rows == {1: (None, 0, None), 2: (7, 2, 5)}


def test_stream_aggregates_run_at_the_width_asked_for(spark, tiny, scratch):
    seen = []

    def aggregate(posts, ids):
        seen.append(posts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return posts.groupBy("batch_id").count()

    columns = ["batch_id", "source_task", "id"]
    paths = [f"{scratch}/{p}" for p in ("output", "checkpoint", "state")]
    run_batch_aggregate(spark, f"{tiny}/posts.parquet*", *paths, aggregate, columns, width=5)
    assert set(seen) == {"5"}

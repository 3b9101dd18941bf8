"""Operators on small hand-built rows, odd values included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from batchwise.functions.dates import format_12h, parse_12h
from batchwise.functions.draws import seeded_uniform
from batchwise.functions.text import append_hashtag, hashtags, java_trim, upper_full, word_count
from batchwise.operators.counts import count_map, top_n_of_map, top_n_rows
from batchwise.operators.lookup import with_each, with_home_location
from batchwise.operators.posts import distinct_posts
from batchwise.operators.sampling import pick_from_vector
from batchwise.operators.sequence import positions, running_total, value_blocks
from batchwise.plans.counts import location_counts, location_map
from batchwise.streaming.jobs import actor_filter

POSTS = "batch_id bigint, source_task int, id string, location string"


def test_counts_restart_each_batch(spark):
    df = spark.createDataFrame(
        [(0, 0, "1", "Spain"), (0, 0, "2", "USA"), (0, 0, "3", "USA"), (1, 0, "4", "USA")], POSTS
    )
    maps = {r.batch_id: r.location_counts for r in location_map(df).collect()}
    assert maps == {0: {"Spain": 1, "USA": 2}, 1: {"USA": 1}}


def test_replayed_copies_count_once(spark):
    rows = [(0, 0, "1", "Spain"), (0, 0, "1", "Spain"), (0, 1, "1", "Spain")]
    df = spark.createDataFrame(rows, POSTS)
    assert location_counts(df).collect()[0]["count"] == 2


def test_exact_actor_match_drops_variants_and_null(spark):
    df = spark.createDataFrame([("ann",), ("Ann",), ("ann ",), (None,)], "actor string")
    assert [r.actor for r in actor_filter(df, "ann").collect()] == ["ann"]


def test_null_location_is_a_group_but_not_a_map_key(spark):
    df = spark.createDataFrame([(0, 0, "1", "Spain"), (0, 0, "2", None)], POSTS)
    assert len(location_counts(df).collect()) == 2
    assert location_map(df).collect()[0].location_counts == {"Spain": 1}


def test_empty_batch_gets_empty_map(spark):
    df = spark.createDataFrame([(0, 0, "1", "Spain")], POSTS)
    batches = spark.createDataFrame([(0,), (1,)], "batch_id bigint")
    maps = {r.batch_id: r.location_counts for r in location_map(df, batches).collect()}
    assert maps == {0: {"Spain": 1}, 1: {}}


def test_count_map_over_empty_input(spark):
    df = spark.createDataFrame([], POSTS)
    assert count_map(df, "location").collect() == []


def test_weighted_pick_boundaries(spark):
    cdf = F.array(*[F.struct(F.lit(i).alias("item"), F.lit(c).alias("cum")) for i, c in enumerate([0.2, 0.5, 0.99])])
    us = spark.createDataFrame([(0.0,), (0.2,), (0.21,), (0.5,), (0.995,)], "u double")
    picks = [r.pick for r in us.select(pick_from_vector(cdf, F.col("u")).alias("pick")).collect()]
    assert picks == [0, 0, 1, 1, 2]


def test_top_n_of_map_ties_and_limits(spark):
    df = spark.createDataFrame([({"a": 3, "b": 3, "c": 5},)], "m map<string,bigint>")
    def top(n):
        return df.select(top_n_of_map(F.col("m"), n).alias("t")).first().t
    assert top(0) == {}
    assert top(2) == {"a": 3, "c": 5}
    assert top(9) == {"a": 3, "b": 3, "c": 5}
    with pytest.raises(ValueError):
        top(-1)


def test_top_n_rows_orders_ties_by_key(spark):
    df = spark.createDataFrame([(0, "b", 3), (0, "a", 3), (0, "c", 1)], "batch_id bigint, k string, n bigint")
    rows = top_n_rows(df, ["batch_id"], "k", "n", 2).orderBy("rank").collect()
    assert [(r.k, r["rank"]) for r in rows] == [("a", 1), ("b", 2)]


def test_text_functions(spark):
    df = spark.createDataFrame(
        [("straße é",), ("\t a \r",), ("a b　c d",), ("",), ("  ",), (None,)], "t string"
    )
    out = df.select(upper_full("t").alias("u"), java_trim("t").alias("tr"), word_count("t").alias("w")).collect()
    assert out[0].u == "STRASSE É"
    assert out[1].tr == "a"
    assert [r.w for r in out] == [2, 1, 4, 0, 0, None]


def test_hashtags_distinct_case_kept(spark):
    df = spark.createDataFrame([("x #Café_1 #café_1 #Café_1 a#b #",), (None,)], "t string")
    out = [r.h for r in df.select(hashtags("t").alias("h")).collect()]
    assert out == [["Café_1", "café_1", "b"], []]


def test_twelve_hour_clock_round_trip(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 5, 0),), (dt.datetime(2024, 1, 1, 12, 5, 9),)], "ts timestamp")
    out = df.select(format_12h("ts").alias("s")).withColumn("back", parse_12h("s")).collect()
    assert [r.s for r in out] == ["2024-01-01 12:05:00 AM", "2024-01-01 12:05:09 PM"]
    assert [r.back for r in out] == [dt.datetime(2024, 1, 1, 0, 5), dt.datetime(2024, 1, 1, 12, 5, 9)]
    bad = spark.createDataFrame([("not a date",), (None,)], "s string").select(parse_12h("s").alias("p"))
    assert [r.p for r in bad.collect()] == [None, None]


def test_seeded_uniform_known_value(spark):
    df = spark.range(1).select(seeded_uniform(42, "actor", F.lit("0")).alias("u"))
    assert df.first().u == pytest.approx(0.5586351536912844, abs=1e-15)


def test_blocks_stay_even_where_keys_crowd(spark):
    # Nine tenths of the keys lie in a thousandth of the range.
    crowded = spark.range(9000).select((F.col("id") + 5_000_000).alias("id"))
    df = crowded.unionByName(spark.range(0, 10_000_000, 10_000)).distinct()
    block = value_blocks(df, "id", rows_per_block=500)
    sizes = [r["count"] for r in df.groupBy(block.alias("block")).count().collect()]
    assert len(sizes) >= 18 and max(sizes) <= 750
    found = positions(df, [block], [F.col("id")], col="pos").orderBy("id").collect()
    assert [r.pos for r in found] == list(range(df.count())) and found == sorted(found)


def test_positions_from_keys_counted_first(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("part"), "id", F.lit("wide").alias("text"))
    wide = df.repartition(5)
    found = positions(wide, [F.floor(F.col("id") / 100)], [F.col("id")], ["part"], "pos", keys=df.select("part", "id"))
    assert [r.pos for r in found.orderBy("part", "id").collect()] == list(range(1000))


def test_positions_are_dense_across_blocks(spark):
    df = spark.range(0, 1000, 3).withColumn("g", (F.col("id") % 7))
    got = positions(df, [F.floor(F.col("id") / 100)], [F.col("id")], col="pos").orderBy("id").collect()
    assert [r.pos for r in got] == list(range(len(got)))


def test_running_total_intervals_meet_exactly(spark):
    weights = spark.createDataFrame([(i, 0.1 + (i % 7) * 0.013) for i in range(200)], "k long, w double")
    out = running_total(weights, [F.floor(F.col("k") / 17)], [F.col("k")], F.col("w"), col="hi", before_col="lo")
    rows = out.orderBy("k").collect()
    assert rows[0].lo == 0
    assert all(rows[i].lo == rows[i - 1].hi for i in range(1, len(rows)))


def test_with_each_pairs_every_row_with_a_vocabulary_of_any_size(spark):
    big = spark.range(5).withColumnRenamed("id", "a")
    small = spark.createDataFrame([(1, "x"), (2, "y")], "s int, tag string")
    assert with_each(big, small).count() == 10
    assert with_each(big, spark.range(20_000)).count() == 100_000


def test_home_location_lookup_keeps_every_row(spark):
    posts = spark.createDataFrame([("a",), ("b",), (None,), ("a",)], "actor string")
    actors = spark.createDataFrame([("a", "Spain"), ("b", None)], "handle string, location string")
    out = with_home_location(posts, actors).collect()
    assert sorted((r.actor or "", r.home_location or "") for r in out) == [("", ""), ("a", "Spain"), ("a", "Spain"), ("b", "")]


def test_distinct_posts_keeps_one_copy(spark):
    df = spark.createDataFrame([(0, 0, "1", "x"), (0, 0, "1", "x"), (0, 0, "2", None)], POSTS)
    assert distinct_posts(df).count() == 2


def test_hashtag_follows_the_sentence(spark):
    rows = spark.createDataFrame([("Hi.", "x"), ("Hi.", None)], "line string, tag string")
    assert [r.t for r in rows.select(append_hashtag("line", "tag").alias("t")).collect()] == ["Hi. #x", None]

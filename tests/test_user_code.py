"""User code gives the same rows as the built-in versions."""

from pyspark.sql import functions as F

from batchwise.functions.text import code_points, word_count
from batchwise.plans.actors import lookup_location
from batchwise.plans.counts import location_map
from batchwise.plans.user_code import location_fold, long_posts, tag_home_locations, word_counts, words_of_posts
from batchwise.sources.tables import read_table, table_path
from tests.helpers import bag


def test_udf_filter_equals_builtin(spark, tiny):
    posts = read_table(spark, tiny, "posts")
    builtin = posts.filter(code_points("text") >= 1000)
    assert bag(long_posts(posts).collect()) == bag(builtin.collect())


def test_word_count_udf_equals_builtin_and_udtf(spark, tiny):
    posts = read_table(spark, tiny, "posts")
    udf = word_counts(posts)
    builtin = posts.select("source_task", "id", "text", word_count("text").alias("word_count"))
    assert bag(udf.collect()) == bag(builtin.collect())
    per_post = words_of_posts(posts).groupBy("source_task", "id").count()
    expected = builtin.dropDuplicates(["source_task", "id"]).filter(F.col("word_count") > 0).select(
        "source_task", "id", F.col("word_count").cast("bigint").alias("count")
    )
    assert bag(per_post.collect()) == bag(expected.collect())


def test_udtf_zero_or_many_rows(spark):
    df = spark.createDataFrame([(0, "1", "a b"), (0, "2", ""), (0, "3", None)], "source_task int, id string, text string")
    rows = words_of_posts(df).collect()
    assert sorted((r.id, r.position, r.word) for r in rows) == [("1", 0, "a"), ("1", 1, "b")]


def test_fold_equals_builtin_map(spark, tiny):
    posts = read_table(spark, tiny, "posts")
    log = read_table(spark, tiny, "batch_log")
    assert bag(location_fold(posts, log).collect()) == bag(location_map(posts, log).collect())


def test_partition_setup_equals_lookup(spark, tiny):
    posts = read_table(spark, tiny, "posts").repartition(7)
    setup = tag_home_locations(posts, table_path(tiny, "actors"))
    builtin = lookup_location(posts, read_table(spark, tiny, "actors")).drop("location")
    assert bag(setup.collect()) == bag(builtin.collect())


def test_setup_and_teardown_once_per_partition_even_on_failure(spark, scratch):
    import os
    import uuid

    import pytest

    from batchwise.operators.user_code import map_partitions_with

    marks = os.path.join(scratch, "marks")
    os.makedirs(marks)
    df = spark.range(40).repartition(4).withColumnRenamed("id", "x")

    def setup():
        token = uuid.uuid4().hex
        open(os.path.join(marks, f"setup-{token}"), "w").close()
        return token

    def process(token, pdf):
        return pdf

    def teardown(token):
        open(os.path.join(marks, f"teardown-{token}"), "w").close()

    assert map_partitions_with(df, setup, process, teardown, "x long").count() == 40
    names = os.listdir(marks)
    setups = {n.split("-", 1)[1] for n in names if n.startswith("setup-")}
    teardowns = {n.split("-", 1)[1] for n in names if n.startswith("teardown-")}
    assert len(setups) == 4 and setups == teardowns

    failing = os.path.join(scratch, "failing")
    os.makedirs(failing)

    def setup_f():
        return failing

    def process_f(folder, pdf):
        raise RuntimeError("made-up failure for the test")

    def teardown_f(folder):
        open(os.path.join(folder, uuid.uuid4().hex), "w").close()

    with pytest.raises(Exception):
        map_partitions_with(df.coalesce(1), setup_f, process_f, teardown_f, "x long").count()
    assert len(os.listdir(failing)) >= 1


def test_table_function_equals_batch_expansion(spark, tiny):
    from batchwise.plans.user_code import words_of_posts_lateral

    posts = read_table(spark, tiny, "posts")
    assert bag(words_of_posts_lateral(posts).collect()) == bag(words_of_posts(posts).collect())


def test_user_functions_keep_no_finished_batches():
    import gc
    import weakref

    import pandas as pd

    from batchwise.operators.user_code import releasing

    seen = []

    def lengths(text: pd.Series) -> pd.Series:
        seen.append(weakref.ref(text))
        return text.str.len()

    def kept(func):
        seen.clear()
        for _ in range(20):
            assert func(pd.Series(["a", "bc"])).tolist() == [1, 2]
        return sum(ref() is not None for ref in seen)

    gc.disable()
    try:
        assert kept(lengths) == 20 and kept(releasing(lengths)) == 1
    finally:
        gc.enable()

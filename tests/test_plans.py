"""Physical plans: partial aggregation before shuffles, JVM-only counting,
filters and projections reaching the scan."""

from pyspark.sql import functions as F

from batchwise.plans.counts import actor_counts, location_counts
from batchwise.plans.generation import rebatch
from batchwise.plans.hashtags import hashtag_counts
from batchwise.sources.tables import read_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_counts_aggregate_before_the_shuffle_without_python(spark, tiny):
    posts = read_table(spark, tiny, "posts")
    for df in (location_counts(posts), actor_counts(posts), hashtag_counts(posts)):
        text = plan(df)
        assert "partial_count" in text
        assert "Python" not in text


def test_filter_and_projection_reach_the_scan(spark, tiny):
    posts = read_table(spark, tiny, "posts")
    df = posts.filter(F.col("actor") == "vorlak_quen").select("batch_id", "text")
    text = plan(df)
    assert "PushedFilters: [IsNotNull(actor), EqualTo(actor,vorlak_quen)]" in text
    assert "ReadSchema: struct<batch_id:bigint,text:string,actor:string>" in text


def test_rebatching_reads_the_texts_once(spark, tiny):
    text = plan(rebatch(read_table(spark, tiny, "posts")))
    assert text.count("FileScan parquet") == 1

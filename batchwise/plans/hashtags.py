"""Hashtag analytics: per-batch counts, maps, top-n, cross tabs, heavy hitters
and a rising-trend report.

A post counts once per distinct tag it carries. Tags are extracted with a
JVM regular expression and exploded, so the only shuffle is the grouped
count, which Spark pre-aggregates per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchwise.functions.text import hashtags
from batchwise.operators.counts import batch_group_count, count_map, top_n_rows
from batchwise.operators.posts import distinct_posts
from batchwise.plans.sql import DISTINCT_POSTS_CTE, POST_TAGS_CTE
from batchwise.sources.tables import read_table

#: Counters of the summary from which frequent hashtags are read.
COUNTERS = 50_000


def post_tags(posts: DataFrame, columns: list[str] = ("batch_id",)) -> DataFrame:
    """One row per post and distinct hashtag, with the requested columns."""
    p = distinct_posts(posts, [*columns, hashtags("text").alias("hashtags")])
    return p.select(*columns, F.explode("hashtags").alias("hashtag"))


def hashtag_counts(posts: DataFrame) -> DataFrame:
    return batch_group_count(post_tags(posts), ["hashtag"])


def hashtag_map(posts: DataFrame, batches: DataFrame | None = None) -> DataFrame:
    return count_map(post_tags(posts), "hashtag", map_col="hashtag_counts", all_scopes=batches)


def top_hashtags(posts: DataFrame, n: int = 3) -> DataFrame:
    ranked = top_n_rows(hashtag_counts(posts), ["batch_id"], "hashtag", "count", n)
    return ranked.select("batch_id", F.col("rank").cast("int"), "hashtag", "count")


def actor_hashtag_counts(posts: DataFrame) -> DataFrame:
    tags = post_tags(posts, ["actor"]).filter(F.col("actor").isNotNull())
    return tags.groupBy("actor", "hashtag").agg(F.count(F.lit(1)).alias("posts"))


def location_hashtag_counts(posts: DataFrame) -> DataFrame:
    return post_tags(posts, ["location"]).groupBy("location", "hashtag").agg(F.count(F.lit(1)).alias("posts"))


def hashtag_pairs(posts: DataFrame) -> DataFrame:
    """Per batch and pair of different tags, the posts that carry both.

    A post's tags are sorted, and each is paired with the ones after it, so
    pairs come from one row at a time and are summed before the shuffle.
    """
    tags = distinct_posts(posts, ["batch_id", F.array_sort(hashtags("text")).alias("tags")])
    first = tags.select("batch_id", "tags", F.posexplode("tags").alias("at", "hashtag_a"))
    later = F.slice("tags", F.col("at") + 2, F.size("tags"))
    pairs = first.select("batch_id", "hashtag_a", F.explode(later).alias("hashtag_b"))
    return pairs.groupBy("batch_id", "hashtag_a", "hashtag_b").agg(F.count(F.lit(1)).alias("posts"))


def heavy_hitters(posts: DataFrame, support: float = 0.01, counters: int = COUNTERS) -> DataFrame:
    """Tags carried by at least ``support`` of all posts, with estimated counts.

    One pass counts the posts and feeds a summary with a fixed number of
    ``counters`` per task, whatever the number of tags; tasks' summaries are
    merged. An estimate is never too low, and too high by at most 3.5 times all uses
    of tags, divided by ``counters``. By default that is within 5 % for a support of
    1 % while posts carry up to seven tags on average. With fewer different tags than
    counters, counts are exact.
    """
    if not 0 < support <= 1:
        raise ValueError("support must be above 0 and at most 1")
    tags = distinct_posts(posts, [hashtags("text").alias("hashtags")]).select(F.posexplode_outer("hashtags").alias("at", "hashtag"))
    summary = tags.agg(
        F.count_if(F.coalesce("at", F.lit(0)) == 0).alias("posts"),
        F.expr(f"approx_top_k(hashtag, {int(counters)}, {int(counters)})").alias("top"),
    )
    found = summary.select("posts", F.inline("top").alias("hashtag", "c"))
    return found.where(F.col("hashtag").isNotNull() & (F.col("c") >= F.lit(float(support)) * F.col("posts"))).select(
        "hashtag", F.col("c").cast("double").alias("est_posts")
    )


def trending_hashtags(posts: DataFrame, window: int = 3, min_posts: int = 5) -> DataFrame:
    """Tags whose use rose over the last ``window`` batches before each batch.

    For each batch and tag, ``recent`` is the tag's post count over that batch
    and the ``window - 1`` batch ids before it, and ``previous`` the count
    over the ``window`` batch ids before those. A tag trends in a batch that
    carries it when ``recent`` reaches ``min_posts`` and exceeds
    ``previous``; ``growth`` is ``(recent + 1) / (previous + 1)``. Windows run
    per tag over the aggregated counts, so a popular tag is a short series.
    """
    counts = hashtag_counts(posts)
    # Range frames over batch_id values: a batch without the tag adds zero.
    by_tag = Window.partitionBy("hashtag").orderBy("batch_id")
    recent = F.sum("count").over(by_tag.rangeBetween(-(window - 1), 0))
    previous = F.sum("count").over(by_tag.rangeBetween(-(2 * window - 1), -window))
    scored = counts.select(
        "batch_id",
        "hashtag",
        recent.cast("bigint").alias("recent"),
        F.coalesce(previous, F.lit(0)).cast("bigint").alias("previous"),
    )
    return scored.filter((F.col("recent") >= min_posts) & (F.col("recent") > F.col("previous"))).withColumn(
        "growth", (F.col("recent") + 1) / (F.col("previous") + 1)
    )


# ---------------------------------------------------------------- queries


def hashtag_count_map_per_batch_query(spark: SparkSession, folder: str) -> DataFrame:
    return hashtag_map(read_table(spark, folder, "posts"), read_table(spark, folder, "batch_log"))


def top_hashtags_per_batch_query(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    return top_hashtags(read_table(spark, folder, "posts"), n)


def actor_hashtag_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    return actor_hashtag_counts(read_table(spark, folder, "posts"))


def location_hashtag_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    return location_hashtag_counts(read_table(spark, folder, "posts"))


def hashtag_co_occurrence_query(spark: SparkSession, folder: str) -> DataFrame:
    return hashtag_pairs(read_table(spark, folder, "posts"))


def approx_hashtag_heavy_hitters_query(spark: SparkSession, folder: str, support: float = 0.01) -> DataFrame:
    return heavy_hitters(read_table(spark, folder, "posts"), support)


def trending_hashtags_query(spark: SparkSession, folder: str) -> DataFrame:
    return trending_hashtags(read_table(spark, folder, "posts"))


# ------------------------------------------------------------ statements

HASHTAG_COUNTS_SQL = f"""
WITH {DISTINCT_POSTS_CTE}, {POST_TAGS_CTE}
SELECT batch_id, hashtag, count(*) AS count FROM pt GROUP BY 1, 2
"""

HASHTAG_MAP_SQL = f"""
WITH {DISTINCT_POSTS_CTE}, {POST_TAGS_CTE},
c AS (SELECT batch_id, hashtag, count(*) AS n FROM pt GROUP BY 1, 2),
m AS (SELECT batch_id, map(list(hashtag ORDER BY hashtag), list(n ORDER BY hashtag)) AS hashtag_counts
      FROM c GROUP BY 1),
b AS (SELECT DISTINCT batch_id FROM batch_log)
SELECT b.batch_id, coalesce(m.hashtag_counts, MAP {{}}::MAP(VARCHAR, BIGINT)) AS hashtag_counts
FROM b LEFT JOIN m USING (batch_id)
"""

TOP_HASHTAGS_SQL = f"""
WITH {DISTINCT_POSTS_CTE}, {POST_TAGS_CTE},
c AS (SELECT batch_id, hashtag, count(*) AS count FROM pt GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY count DESC, hashtag) AS rank FROM c)
SELECT batch_id, rank::INTEGER AS rank, hashtag, count FROM r WHERE rank <= 3
"""

ACTOR_HASHTAG_COUNTS_SQL = f"""
WITH {DISTINCT_POSTS_CTE}, {POST_TAGS_CTE}
SELECT actor, hashtag, count(*) AS posts FROM pt WHERE actor IS NOT NULL GROUP BY 1, 2
"""

LOCATION_HASHTAG_COUNTS_SQL = f"""
WITH {DISTINCT_POSTS_CTE}, {POST_TAGS_CTE}
SELECT location, hashtag, count(*) AS posts FROM pt GROUP BY 1, 2
"""

HASHTAG_PAIRS_SQL = f"""
WITH {DISTINCT_POSTS_CTE}, {POST_TAGS_CTE}
SELECT a.batch_id, a.hashtag AS hashtag_a, b.hashtag AS hashtag_b, count(*) AS posts
FROM pt a JOIN pt b ON a.source_task = b.source_task AND a.id = b.id AND a.hashtag < b.hashtag
GROUP BY 1, 2, 3
"""

HEAVY_HITTERS_SQL = f"""
WITH {DISTINCT_POSTS_CTE}, {POST_TAGS_CTE},
c AS (SELECT hashtag, count(*) AS c FROM pt GROUP BY 1)
SELECT hashtag, c::DOUBLE AS est_posts FROM c WHERE c >= 0.01 * (SELECT count(*) FROM p)
"""

"""Who posts are written by: reach of hashtags, returning authors, survey panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchwise.functions.draws import seeded_uniform
from batchwise.functions.text import folded, hashtags
from batchwise.operators.sampling import DEFAULT_SEED
from batchwise.sources.tables import read_table

#: Size of the stored author summaries as a power of 2. Their standard error is below 0.7 %.
SUMMARY_BITS = 14


def reach_summaries(posts: DataFrame) -> DataFrame:
    """Per batch and hashtag, a small mergeable summary of the authors who used it.

    Rows without a hashtag stand for all authors of a batch, so every batch has
    one. Summaries of the same posts merge to the same result, so a table of them
    takes new, late and repeated chunks by appending, without a look at old posts.
    """
    authors = posts.select("batch_id", folded("actor").alias("author"), hashtags("text").alias("tags"))
    tags = F.concat("tags", F.array(F.lit(None).cast("string")))
    used = authors.select("batch_id", "author", F.explode(tags).alias("hashtag"))
    return used.groupBy("batch_id", "hashtag").agg(F.hll_sketch_agg("author", F.lit(SUMMARY_BITS)).alias("authors"))


def reach_between(summaries: DataFrame, first: int, last: int) -> DataFrame:
    """Authors per hashtag over the batches from ``first`` to ``last``, both included."""
    chosen = summaries.where(F.col("batch_id").between(first, last) & F.col("hashtag").isNotNull())
    merged = chosen.groupBy("hashtag").agg(F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("n"))
    return merged.where("n > 0").select("hashtag", F.col("n").cast("double").alias("authors"))


def hashtag_reach(summaries: DataFrame, w: int = 24) -> DataFrame:
    """For every batch, the authors per hashtag over it and the ``w - 1`` batch ids before it."""
    if w <= 0:
        raise ValueError("w must be positive")
    batches = summaries.where("hashtag is null").select("batch_id").distinct()
    until = F.explode(F.sequence(F.col("batch_id"), F.col("batch_id") + (w - 1))).alias("batch_id")
    spread = summaries.where("hashtag is not null").select(until, "hashtag", "authors").join(batches, "batch_id", "left_semi")
    merged = spread.groupBy("batch_id", "hashtag").agg(F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("n"))
    return merged.where("n > 0").select("batch_id", "hashtag", F.col("n").cast("double").alias("authors"))


def actor_retention(posts: DataFrame) -> DataFrame:
    """Of the authors who first posted on a day, how many posted on each later day.

    Days are UTC dates of emission. Each author is reduced to one row per day
    before authors are compared, however much they wrote.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("emitted_at") / F.lit(86_400)).cast("int"))
    days = posts.select(folded("actor").alias("author"), day.alias("day")).dropna().distinct()
    first = F.min("day").over(Window.partitionBy("author"))
    later = days.select(first.alias("first_day"), "day").select("first_day", F.datediff("day", "first_day").alias("days_later"))
    counts = later.groupBy("first_day", "days_later").agg(F.count(F.lit(1)).alias("actors"))
    # All authors of a first day have a row for that day itself.
    all_of_day = F.max(F.when(F.col("days_later") == 0, F.col("actors"))).over(Window.partitionBy("first_day"))
    return counts.withColumn("share", F.col("actors") / all_of_day)


def actor_panel(actors: DataFrame, k: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    """Draw ``k`` different actors per location, the more active with greater chance.

    Every actor gets an exponential waiting time at the rate of their activity,
    and the first ``k`` are drawn. Times depend on seed and actor alone, so any
    width and any larger ``k`` keep the draw. Each task passes on its first ``k``
    of a location only.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    active = actors.where("activity > 0 and activity < double('infinity')")
    score = -F.log(seeded_uniform(seed, "panel", F.col("actor_id").cast("string"))) / F.col("activity")
    draw = F.row_number().over(Window.partitionBy("location").orderBy("score", "actor_id"))
    drawn = active.withColumn("score", score).withColumn("draw", draw).where(F.col("draw") <= k)
    return drawn.select("location", "draw", "actor_id", "handle")


def hashtag_reach_query(spark: SparkSession, folder: str, w: int = 24) -> DataFrame:
    return hashtag_reach(reach_summaries(read_table(spark, folder, "posts")), w)


def actor_retention_query(spark: SparkSession, folder: str) -> DataFrame:
    return actor_retention(read_table(spark, folder, "posts"))


def actor_panel_query(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return actor_panel(read_table(spark, folder, "actors"), k)


# ------------------------------------------------------------ statements

_AUTHOR = r"lower(regexp_replace(actor, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))"

# Exact numbers, which the estimates are held against in tests.
EXACT_HASHTAG_REACH_SQL = rf"""
WITH t AS (SELECT DISTINCT batch_id, {_AUTHOR} AS author,
                  unnest(regexp_extract_all(text, '#([\p{{L}}\p{{Nd}}_]+)', 1)) AS hashtag
           FROM posts WHERE actor IS NOT NULL),
b AS (SELECT DISTINCT batch_id FROM posts)
SELECT b.batch_id, t.hashtag, count(DISTINCT t.author)::DOUBLE AS authors
FROM b JOIN t ON t.batch_id BETWEEN b.batch_id - 23 AND b.batch_id GROUP BY 1, 2
"""

ACTOR_RETENTION_SQL = rf"""
WITH d AS (SELECT DISTINCT {_AUTHOR} AS author, CAST(emitted_at AS DATE) AS day FROM posts WHERE actor IS NOT NULL),
f AS (SELECT author, min(day) AS first_day FROM d GROUP BY 1),
c AS (SELECT first_day, day - first_day AS days_later, count(*) AS actors FROM d JOIN f USING (author) GROUP BY 1, 2)
SELECT first_day, days_later::INTEGER AS days_later, actors,
       actors / (SELECT count(*) FROM f WHERE f.first_day = c.first_day) AS share
FROM c
"""

ACTOR_PANEL_SQL = """
WITH s AS (SELECT *, -ln((('0x' || left(md5('42:panel:' || actor_id), 8))::BIGINT + 0.5) / 4294967296) / activity AS score
           FROM actors WHERE activity > 0 AND isfinite(activity)),
r AS (SELECT *, row_number() OVER (PARTITION BY location ORDER BY score, actor_id) AS draw FROM s)
SELECT location, draw::INTEGER AS draw, actor_id, handle FROM r WHERE draw <= 10
"""

"""Approximate statistics: distinct actors per batch and text-length quantiles.

Both use Spark's mergeable sketches (HyperLogLog++ and Greenwald-Khanna),
whose partial states are combined after the shuffle, so memory per task is
fixed whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwise.functions.text import code_points
from batchwise.operators.posts import distinct_posts
from batchwise.plans.sql import DISTINCT_POSTS_CTE
from batchwise.sources.tables import read_table

# Relative standard deviation of the HyperLogLog++ sketch; 1% keeps the
# estimate inside 5% of the exact count with a wide margin.
DISTINCT_RSD = 0.01

# Rank accuracy of the quantile sketch: the rank error is at most 1/accuracy.
QUANTILE_ACCURACY = 100_000

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_actors(posts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null actors per batch; copies change nothing.

    No deduplication is needed: a replayed copy repeats an actor already
    counted by the sketch.
    """
    return posts.groupBy("batch_id").agg(
        F.approx_count_distinct("actor", rsd).cast("double").alias("approx_actors")
    )


def text_length_quantiles(posts: DataFrame, qs=QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per q: an estimate of the q-quantile of text length in code points."""
    p = distinct_posts(posts, [code_points("text").alias("chars")]).filter(F.col("chars").isNotNull())
    est = p.agg(
        F.percentile_approx("chars", list(qs), accuracy).alias("v")
    )
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return est.select(F.explode(F.arrays_zip(qarr.alias("q"), F.col("v").alias("v"))).alias("z")).select(
        F.col("z.q").alias("q"), F.col("z.v").cast("double").alias("text_chars")
    )


def approx_distinct_actors_per_batch_query(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_actors(read_table(spark, folder, "posts"))


def approx_text_length_quantiles_query(spark: SparkSession, folder: str) -> DataFrame:
    return text_length_quantiles(read_table(spark, folder, "posts"))


# Exact values the estimates are held against in tests.
EXACT_DISTINCT_ACTORS_SQL = """
SELECT batch_id, count(DISTINCT actor)::DOUBLE AS approx_actors FROM posts GROUP BY batch_id
"""

EXACT_TEXT_LENGTH_QUANTILES_SQL = f"""
WITH {DISTINCT_POSTS_CTE},
l AS (SELECT length(text) AS n FROM p WHERE text IS NOT NULL)
SELECT q, quantile_disc(n, q)::DOUBLE AS text_chars
FROM l, (VALUES (0.5), (0.9), (0.99)) t(q) GROUP BY q
"""

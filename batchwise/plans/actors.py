"""Joins of posts with the actor dimension: home locations, mismatches,
activity shares, and a check of the interest table.

The actor table is a dimension. Spark broadcasts it if it is small enough, else
the join shuffles and adaptive execution splits the hot actor's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwise.operators.lookup import with_home_location
from batchwise.operators.posts import distinct_posts
from batchwise.plans.sql import DISTINCT_POSTS_CTE
from batchwise.session import checkpointed
from batchwise.sources.tables import read_table


def lookup_location(posts: DataFrame, actors: DataFrame) -> DataFrame:
    """Every delivered row with ``home_location``; works on a stream too."""
    cols = posts.select("source_task", "id", "actor", "location")
    return with_home_location(cols, actors).select("source_task", "id", "actor", "location", "home_location")


def location_mismatch(posts: DataFrame, actors: DataFrame) -> DataFrame:
    """Per home location, posts by known actors and those whose location differs."""
    p = distinct_posts(posts, ["actor", "location"])
    dim = actors.select("handle", F.col("location").alias("home_location"))
    known = p.join(dim, p["actor"] == dim["handle"], "inner")
    differs = ~F.col("location").eqNullSafe(F.col("home_location"))
    agg = known.groupBy("home_location").agg(
        F.count(F.when(differs, F.lit(1))).alias("mismatches"), F.count(F.lit(1)).alias("posts")
    )
    return agg.filter(F.col("mismatches") > 0)


def home_location_counts(posts: DataFrame, actors: DataFrame) -> DataFrame:
    p = distinct_posts(posts, ["batch_id", "actor"])
    return with_home_location(p, actors).groupBy("batch_id", "home_location").agg(
        F.count(F.lit(1)).alias("count")
    )


def activity_share(posts: DataFrame, actors: DataFrame) -> DataFrame:
    """Observed post share per actor next to the share its activity predicts.

    Posts are counted per actor first (partial aggregation absorbs the hot
    actor), so the join meets one row per actor.
    """
    counts = distinct_posts(posts, ["actor"]).groupBy("actor").agg(F.count(F.lit(1)).alias("n"))
    dim = actors.select("actor_id", "handle", "activity")
    joined = checkpointed(
        dim.join(counts, dim["handle"] == counts["actor"], "left").select(
            "actor_id", "handle", F.coalesce("n", F.lit(0)).cast("bigint").alias("posts"), "activity"
        )
    )
    # The two totals are scalars aggregated from the checkpointed per-actor
    # table; a window over every actor would run in a single task.
    matched, activity = joined.agg(F.sum("posts"), F.sum("activity")).first()
    return joined.select(
        "actor_id",
        "handle",
        "posts",
        F.try_divide(F.col("posts"), F.lit(matched)).cast("double").alias("observed_share"),
        F.try_divide(F.col("activity"), F.lit(activity)).cast("double").alias("expected_share"),
    )


def validate_interests(interests: DataFrame, actors: DataFrame, subjects: DataFrame) -> DataFrame:
    """Per actor in ``interests``: rows, subjects, repeats, weight sum, unknown ids."""
    per_actor = interests.groupBy("actor_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("subject_id").alias("subjects"),
        F.count_distinct("subject_id", "weight").alias("_pairs"),
    )
    distinct_rows = interests.select("actor_id", "subject_id", "weight").distinct()
    sums = distinct_rows.groupBy("actor_id").agg(F.sum("weight").alias("weight_sum"))
    known_subjects = subjects.select("subject_id").distinct()
    unknown = (
        interests.select("actor_id", "subject_id").distinct()
        .join(known_subjects, "subject_id", "left_anti")
        .groupBy("actor_id").agg(F.count(F.lit(1)).alias("unknown_subjects"))
    )
    known_actors = actors.select("actor_id").distinct().withColumn("known_actor", F.lit(True))
    return (
        per_actor.join(sums, "actor_id")
        .join(unknown, "actor_id", "left")
        .join(known_actors, "actor_id", "left")
        .select(
            "actor_id",
            "rows",
            "subjects",
            (F.col("rows") - F.col("_pairs")).alias("repeated"),
            "weight_sum",
            F.coalesce("unknown_subjects", F.lit(0)).cast("bigint").alias("unknown_subjects"),
            F.coalesce("known_actor", F.lit(False)).alias("known_actor"),
        )
    )


# ---------------------------------------------------------------- queries


def lookup_location_query(spark: SparkSession, folder: str) -> DataFrame:
    return lookup_location(read_table(spark, folder, "posts"), read_table(spark, folder, "actors"))


def location_mismatch_query(spark: SparkSession, folder: str) -> DataFrame:
    return location_mismatch(read_table(spark, folder, "posts"), read_table(spark, folder, "actors"))


def home_location_counts_per_batch_query(spark: SparkSession, folder: str) -> DataFrame:
    return home_location_counts(read_table(spark, folder, "posts"), read_table(spark, folder, "actors"))


def actor_activity_share_query(spark: SparkSession, folder: str) -> DataFrame:
    return activity_share(read_table(spark, folder, "posts"), read_table(spark, folder, "actors"))


def validate_interests_query(spark: SparkSession, folder: str) -> DataFrame:
    return validate_interests(
        read_table(spark, folder, "interests"),
        read_table(spark, folder, "actors"),
        read_table(spark, folder, "subjects"),
    )


# ------------------------------------------------------------ statements

LOOKUP_LOCATION_SQL = """
SELECT p.source_task, p.id, p.actor, p.location, a.location AS home_location
FROM posts p LEFT JOIN actors a ON a.handle = p.actor
"""

LOCATION_MISMATCH_SQL = f"""
WITH {DISTINCT_POSTS_CTE},
k AS (SELECT p.location, a.location AS home_location FROM p JOIN actors a ON a.handle = p.actor)
SELECT home_location,
       count(*) FILTER (WHERE location IS DISTINCT FROM home_location) AS mismatches,
       count(*) AS posts
FROM k GROUP BY home_location HAVING mismatches > 0
"""

HOME_LOCATION_COUNTS_SQL = f"""
WITH {DISTINCT_POSTS_CTE}
SELECT p.batch_id, a.location AS home_location, count(*) AS count
FROM p LEFT JOIN actors a ON a.handle = p.actor GROUP BY 1, 2
"""

ACTIVITY_SHARE_SQL = f"""
WITH {DISTINCT_POSTS_CTE},
c AS (SELECT actor, count(*) AS n FROM p GROUP BY actor),
j AS (SELECT a.actor_id, a.handle, coalesce(c.n, 0) AS posts, a.activity FROM actors a LEFT JOIN c ON c.actor = a.handle)
SELECT actor_id, handle, posts, posts / sum(posts) OVER () AS observed_share,
       activity / sum(activity) OVER () AS expected_share
FROM j
"""

VALIDATE_INTERESTS_SQL = """
WITH d AS (SELECT DISTINCT actor_id, subject_id, weight FROM interests),
r AS (SELECT actor_id, count(*) AS rows, count(DISTINCT subject_id) AS subjects FROM interests GROUP BY 1),
s AS (SELECT actor_id, count(*) AS pairs, sum(weight) AS weight_sum FROM d GROUP BY 1),
u AS (SELECT actor_id, count(DISTINCT subject_id) AS unknown_subjects FROM interests
      WHERE subject_id NOT IN (SELECT subject_id FROM subjects) GROUP BY 1)
SELECT r.actor_id, r.rows, r.subjects, r.rows - s.pairs AS repeated, s.weight_sum,
       coalesce(u.unknown_subjects, 0) AS unknown_subjects,
       r.actor_id IN (SELECT actor_id FROM actors) AS known_actor
FROM r JOIN s USING (actor_id) LEFT JOIN u USING (actor_id)
"""

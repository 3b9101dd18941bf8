"""Sessions: an actor's posts grouped by continued activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchwise.operators.posts import distinct_posts
from batchwise.plans.sql import DISTINCT_POSTS_CTE
from batchwise.sources.tables import read_table


def actor_sessions(posts: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """One row per actor and session, with its first and last emission and its posts.

    A post starts a session if at least ``pause_minutes`` passed since the
    actor's post before it. Posts inside one slot of that length are always in
    the same session, so they are summed per slot first. The ordered step then
    sees at most one row per actor and slot, however many posts an actor wrote.
    Posts without an emission time form one session of their own.
    """
    if pause_minutes <= 0:
        raise ValueError("pause_minutes must be positive")
    pause = F.lit(pause_minutes * 60_000_000)
    at = F.unix_micros("emitted_at")
    slots = (
        distinct_posts(posts, ["actor", "emitted_at"])
        .filter(F.col("actor").isNotNull())
        .groupBy("actor", (at - F.pmod(at, pause)).alias("slot"))
        .agg(F.min("emitted_at").alias("first"), F.max("emitted_at").alias("last"), F.count(F.lit(1)).alias("n"))
    )
    in_order = Window.partitionBy("actor").orderBy("slot")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = slots.withColumn("starts", F.when(gap < pause, 0).otherwise(1))
    numbered = starts.withColumn("session", F.sum("starts").over(in_order))
    return numbered.groupBy("actor", "session").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("posts")
    ).drop("session")


def actor_sessions_query(spark: SparkSession, folder: str) -> DataFrame:
    return actor_sessions(read_table(spark, folder, "posts"))


ACTOR_SESSIONS_SQL = f"""
WITH {DISTINCT_POSTS_CTE},
o AS (SELECT actor, emitted_at,
             CASE WHEN emitted_at - lag(emitted_at) OVER (PARTITION BY actor ORDER BY emitted_at)
                       < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
      FROM p WHERE actor IS NOT NULL),
s AS (SELECT *, sum(starts) OVER (PARTITION BY actor ORDER BY emitted_at) AS session FROM o)
SELECT actor, min(emitted_at) AS started_at, max(emitted_at) AS ended_at, count(*) AS posts
FROM s GROUP BY actor, session
"""

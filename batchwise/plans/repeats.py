"""Posts that repeat a text of the same author: spam and double posting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchwise.functions.text import folded, java_trim
from batchwise.operators.posts import POST_KEY, distinct_posts
from batchwise.plans.sql import DISTINCT_POSTS_CTE
from batchwise.sources.tables import read_table


def repeated_posts(posts: DataFrame, window_minutes: float = 60) -> DataFrame:
    """Posts whose author posted the same text at most ``window_minutes`` earlier.

    ``previous_at`` is the time of the latest such post. Texts travel as digests.
    Copies of a post have its time and so never repeat it; only those of posts
    that are found need to be dropped.
    An author's posts of one text are compared within slots of the window's
    length, with those of the slot before at hand, so one that is posted without
    end is spread over many tasks.
    """
    if window_minutes <= 0:
        raise ValueError("window_minutes must be positive")
    window = int(window_minutes * 60_000_000)
    digest = F.unhex(F.sha2(java_trim("text"), 256)).alias("text")
    timed = posts.select(*POST_KEY, folded("actor").alias("actor"), digest, F.unix_micros("emitted_at").alias("at")).dropna(
        subset=["actor", "text", "at"]
    )
    timed = timed.withColumn("own", F.floor(F.col("at") / F.lit(window)))
    seen = timed.withColumn("slot", F.explode(F.array(F.col("own"), F.col("own") + 1)))
    earlier = Window.partitionBy("actor", "text", "slot").orderBy("at").rangeBetween(-window, -1)
    found = seen.withColumn("previous", F.max("at").over(earlier))
    found = found.where((F.col("slot") == F.col("own")) & F.col("previous").isNotNull())
    times = (F.timestamp_micros(F.col(c)).alias(name) for c, name in (("at", "emitted_at"), ("previous", "previous_at")))
    return distinct_posts(found.select(*POST_KEY, "actor", *times))


def repeated_posts_query(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_posts(read_table(spark, folder, "posts"))


REPEATED_POSTS_SQL = rf"""
WITH {DISTINCT_POSTS_CTE},
t AS (SELECT source_task, id, emitted_at, lower(regexp_replace(actor, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS actor,
             regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text FROM p),
r AS (SELECT *, max(emitted_at) OVER (PARTITION BY actor, text ORDER BY emitted_at
        RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS previous_at
      FROM t WHERE actor IS NOT NULL AND text IS NOT NULL)
SELECT source_task, id, actor, emitted_at, previous_at FROM r WHERE previous_at IS NOT NULL
"""

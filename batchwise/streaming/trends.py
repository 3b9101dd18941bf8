"""Trending hashtags as a stream: post counts that fade with time.

A post counts 1 when it is emitted and half as much after every half-life. Two
such counts per hashtag, one that fades fast and one that fades slowly, show
whether the hashtag is used more than usual. Fading is a factor that depends on
time alone, so posts can be added in any order, in any portions, and summed per
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchwise.functions.text import hashtags
from batchwise.operators.posts import POST_KEY, distinct_posts
from batchwise.plans.sql import DISTINCT_POSTS_CTE, POST_TAGS_CTE
from batchwise.session import fresh_path
from batchwise.sources.stream import posts_stream, stream_path
from batchwise.streaming.runner import finish, overwrite_partitions, read_output, try_read_output
from batchwise.streaming.sinks import start_sinks
from batchwise.streaming.state import append_state, read_state, touched_batches

#: Half-lives in hours of the fast and the slow count.
RECENT_HOURS, USUAL_HOURS = 6.0, 48.0

TRENDS_SCHEMA = T.StructType(
    [
        T.StructField("hashtag", T.StringType()),
        T.StructField("as_of", T.TimestampType()),
        T.StructField("recent", T.DoubleType()),
        T.StructField("usual", T.DoubleType()),
        T.StructField("epoch", T.LongType()),
        T.StructField("version", T.LongType()),
    ]
)
KEYS = ["batch_id", *POST_KEY]


def _left(since: Column, now: Column, half_life: float) -> Column:
    """The share that is left at ``now`` of what counted 1 at ``since``."""
    hours = (F.unix_micros(now) - F.unix_micros(since)) / F.lit(3.6e9)
    return F.pow(F.lit(2.0), -hours / F.lit(float(half_life)))


def add_faded(counts: DataFrame) -> DataFrame:
    """Add up faded counts (``hashtag``, ``as_of``, ``recent``, ``usual``) at their latest ``as_of``."""
    now = counts.agg(F.max("as_of").alias("now"))
    moved = counts.join(F.broadcast(now)).select(  # one row
        "hashtag",
        "now",
        (F.col("recent") * _left(F.col("as_of"), F.col("now"), RECENT_HOURS)).alias("recent"),
        (F.col("usual") * _left(F.col("as_of"), F.col("now"), USUAL_HOURS)).alias("usual"),
    )
    return moved.groupBy("hashtag", F.col("now").alias("as_of")).agg(F.sum("recent").alias("recent"), F.sum("usual").alias("usual"))


def faded_counts(posts: DataFrame) -> DataFrame:
    """The faded counts of ``posts`` (``emitted_at``, ``hashtags``), each of which counts once.

    Posts without an emission time are left out.
    """
    one = F.lit(1.0)
    timed = posts.where("emitted_at is not null").select(F.explode("hashtags").alias("hashtag"), F.col("emitted_at").alias("as_of"))
    return add_faded(timed.select("*", one.alias("recent"), one.alias("usual")))


def trending_hashtags_job(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Keep the faded counts of every hashtag up to date and return them.

    ``output`` holds the counts after the last two micro-batches. Each starts
    from the ones before it, so one that runs again adds nothing twice. Which
    posts have been counted is kept beside the checkpoint.
    """
    seen = f"{checkpoint.rstrip('/')}-seen"

    def tagged(rows: DataFrame) -> DataFrame:
        return distinct_posts(rows, ["batch_id", "emitted_at", hashtags("text").alias("hashtags")])

    def unseen(new: DataFrame) -> DataFrame:
        stored = read_state(new.sparkSession, seen, KEYS, touched_batches(new))
        return new if stored is None else new.join(stored, KEYS, "left_anti")

    def count(posts: DataFrame, epoch_id: int) -> None:
        counts = faded_counts(posts)
        before = try_read_output(posts.sparkSession, output, TRENDS_SCHEMA, ("version", [(epoch_id - 1) % 2]))
        if before is not None:
            counts = add_faded(counts.unionByName(before.drop("epoch", "version")))
        epoch = F.lit(epoch_id).cast("bigint")
        overwrite_partitions(counts.withColumn("epoch", epoch).withColumn("version", epoch % 2), output, ["version"])

    def remember(posts: DataFrame, epoch_id: int) -> None:
        append_state(posts.select(*KEYS), seen)

    stream = posts_stream(spark, source, max_files_per_trigger)
    sinks = {"counts": count, "seen": remember}
    finish(start_sinks(stream, sinks, checkpoint, prepare=unseen, reduce=tagged, available_now=available_now))
    return trends(read_output(spark, output, TRENDS_SCHEMA))


def trends(counts: DataFrame) -> DataFrame:
    """The newest counts of a trends table, with ``growth``: above 1, a hashtag is used more than usual.

    It compares the posts per hour that the two counts stand for.
    """
    newest = counts.agg(F.max("epoch").alias("epoch"))
    growth = F.col("recent") / F.lit(RECENT_HOURS) / (F.col("usual") / F.lit(USUAL_HOURS))
    return counts.join(F.broadcast(newest), "epoch").select("hashtag", "as_of", "recent", "usual", growth.alias("growth"))


def trending_hashtags_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    """How much each hashtag is used of late, against its usual use, after all posts have streamed through."""
    base = fresh_path(spark, "trending-hashtags")
    return trending_hashtags_job(spark, stream_path(folder), f"{base}/output", f"{base}/checkpoint")


FADED_COUNTS_SQL = f"""
WITH {DISTINCT_POSTS_CTE}, {POST_TAGS_CTE},
t AS (SELECT pt.hashtag, epoch_us(p.emitted_at) / 3.6e9 AS hour, p.emitted_at
      FROM pt JOIN p USING (source_task, id) WHERE p.emitted_at IS NOT NULL),
now AS (SELECT max(emitted_at) AS as_of, max(hour) AS hour FROM t),
c AS (SELECT t.hashtag, now.as_of, sum(pow(2, (t.hour - now.hour) / {RECENT_HOURS})) AS recent,
             sum(pow(2, (t.hour - now.hour) / {USUAL_HOURS})) AS usual
      FROM t, now GROUP BY ALL)
SELECT *, recent / {RECENT_HOURS} / (usual / {USUAL_HOURS}) AS growth FROM c
"""

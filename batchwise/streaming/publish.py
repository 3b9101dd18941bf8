"""Keep three tables in step from one read of the post stream.

The first table holds each post once, the second the posts per batch and
location, the third the posts per batch and hashtag. A micro-batch rewrites the
counts of the batches it has posts of, from all their posts, so replays, late
chunks and restarts change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwise.functions.text import hashtags
from batchwise.operators.counts import batch_group_count
from batchwise.operators.posts import POST_KEY, distinct_posts
from batchwise.plans.sql import DISTINCT_POSTS_CTE, POST_TAGS_CTE
from batchwise.session import fresh_path
from batchwise.sources.stream import posts_stream, stream_path
from batchwise.sources.tables import POSTS_SCHEMA
from batchwise.streaming.jobs import HASHTAG_COUNTS_SCHEMA, LOCATION_COUNTS_SCHEMA
from batchwise.streaming.runner import finish, overwrite_partitions, read_output
from batchwise.streaming.sinks import Sink, start_sinks
from batchwise.streaming.state import append_state, read_state, touched_batches


def posts_of_touched_batches(rows: DataFrame, posts_table: str) -> DataFrame:
    """All posts of the batches that ``rows`` belong to, stored ones and new ones.

    ``stored`` tells whether ``posts_table`` held the post before.
    """
    return with_stored(distinct_posts(rows.select(*POSTS_SCHEMA.fieldNames())), posts_table)


def with_stored(new: DataFrame, posts_table: str) -> DataFrame:
    """The same for rows that hold each post once."""
    stored = read_state(new.sparkSession, posts_table, batch_ids=touched_batches(new))
    if stored is None:
        return new.withColumn("stored", F.lit(False))
    unseen = new.join(stored.select(*POST_KEY), POST_KEY, "left_anti")
    return stored.withColumn("stored", F.lit(True)).unionByName(unseen.withColumn("stored", F.lit(False)))


def batch_table_sinks(posts_table: str, locations_table: str, hashtags_table: str) -> dict[str, Sink]:
    """The writers of the three tables, for the posts of touched batches."""

    def write_posts(posts: DataFrame, epoch_id: int) -> None:
        append_state(posts.where("not stored").drop("stored"), posts_table)

    def write_locations(posts: DataFrame, epoch_id: int) -> None:
        overwrite_partitions(batch_group_count(posts, ["location"]), locations_table)

    def write_hashtags(posts: DataFrame, epoch_id: int) -> None:
        tags = posts.select("batch_id", F.explode(hashtags("text")).alias("hashtag"))
        overwrite_partitions(batch_group_count(tags, ["hashtag"]), hashtags_table)

    return {"posts": write_posts, "locations": write_locations, "hashtags": write_hashtags}


def publish_batch_tables(
    spark: SparkSession,
    source: str,
    posts_table: str,
    locations_table: str,
    hashtags_table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Fill the three tables and return how many rows each batch has in them.

    With ``available_now=False`` it goes on until the stream is stopped.
    """
    query = start_sinks(
        posts_stream(spark, source, max_files_per_trigger),
        batch_table_sinks(posts_table, locations_table, hashtags_table),
        checkpoint,
        prepare=lambda posts: with_stored(posts, posts_table),
        reduce=distinct_posts,
        available_now=available_now,
    )
    finish(query)
    return batch_table_sizes(spark, posts_table, locations_table, hashtags_table)


def batch_table_sizes(spark: SparkSession, posts_table: str, locations_table: str, hashtags_table: str) -> DataFrame:
    """Per batch, its rows in each of the three tables."""
    count = lambda path, schema, name: read_output(spark, path, schema).groupBy("batch_id").agg(F.count(F.lit(1)).alias(name))
    posts = count(posts_table, POSTS_SCHEMA, "posts")
    locations = count(locations_table, LOCATION_COUNTS_SCHEMA, "locations")
    tags = count(hashtags_table, HASHTAG_COUNTS_SCHEMA, "hashtags")
    return posts.join(locations, "batch_id").join(tags, "batch_id", "left").fillna(0, ["hashtags"])


def publish_batch_tables_query(spark: SparkSession, folder: str) -> DataFrame:
    """The sizes of the three tables after all stored posts have streamed through."""
    base = fresh_path(spark, "batch-tables")
    return publish_batch_tables(
        spark, stream_path(folder), f"{base}/posts", f"{base}/locations", f"{base}/hashtags", f"{base}/checkpoint"
    )


BATCH_TABLE_SIZES_SQL = f"""
WITH {DISTINCT_POSTS_CTE}, {POST_TAGS_CTE},
t AS (SELECT batch_id, count(DISTINCT hashtag) AS hashtags FROM pt GROUP BY 1)
SELECT p.batch_id, count(*) AS posts, count(DISTINCT coalesce('=' || location, '')) AS locations,
       coalesce(any_value(t.hashtags), 0) AS hashtags
FROM p LEFT JOIN t USING (batch_id) GROUP BY 1
"""

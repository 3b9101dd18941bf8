"""The table for analysis: posts with their author and hashtags resolved to ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwise.functions.text import folded, hashtags
from batchwise.plans.sql import DISTINCT_POSTS_CTE, POST_TAGS_CTE
from batchwise.session import fresh_path
from batchwise.sources.tables import read_table
from batchwise.streaming.runner import overwrite_partitions, read_output

CONFORMED_SCHEMA = (
    "source_task int, id string, batch_id bigint, emitted_at timestamp, "
    "actor_id bigint, location_key string, subject_ids array<int>"
)


def conform_posts(posts: DataFrame, actors: DataFrame, subjects: DataFrame) -> DataFrame:
    """Each post once, with ``actor_id``, ``location_key`` and ``subject_ids``.

    Handles, locations and tags are compared without case and outer white
    space. Of several actors with one folded handle the smallest id counts; an
    unknown author gives null and a post without known tags an empty array.
    Texts stay out of the shuffle, and gathering a post's subjects also drops
    its replayed copies.
    """
    handles = actors.groupBy(folded("handle").alias("_handle")).agg(F.min("actor_id").alias("actor_id"))
    tags = subjects.select(folded("tag").alias("_tag"), "subject_id")
    post = ["source_task", "id", "batch_id", "emitted_at"]
    lowered = F.array_distinct(F.transform(hashtags("text"), F.lower))
    tagged = posts.select(
        *post, folded("actor").alias("_actor"), folded("location").alias("location_key"),
        F.explode_outer(lowered).alias("_tag"),
    )
    resolved = tagged.join(tags, "_tag", "left").groupBy(*post, "_actor", "location_key").agg(
        F.array_sort(F.collect_set("subject_id")).alias("subject_ids")
    )
    return resolved.join(handles, F.col("_actor") == F.col("_handle"), "left").select(
        *post, "actor_id", "location_key", "subject_ids"
    )


def write_conformed_posts(
    spark: SparkSession, posts: DataFrame, actors: DataFrame, subjects: DataFrame, output: str
) -> DataFrame:
    """Write the conformed posts by batch; a rerun replaces the batches it holds."""
    overwrite_partitions(conform_posts(posts, actors, subjects), output)
    return read_output(spark, output, spark.createDataFrame([], CONFORMED_SCHEMA).schema)


def conform_posts_query(spark: SparkSession, folder: str) -> DataFrame:
    tables = [read_table(spark, folder, t) for t in ("posts", "actors", "subjects")]
    return write_conformed_posts(spark, *tables, fresh_path(spark, "conformed-posts"))


def _folded_sql(column: str) -> str:
    return f"lower(regexp_replace({column}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'))"


CONFORM_POSTS_SQL = f"""
WITH {DISTINCT_POSTS_CTE}, {POST_TAGS_CTE},
a AS (SELECT {_folded_sql('handle')} AS handle, min(actor_id) AS actor_id FROM actors GROUP BY 1),
s AS (SELECT source_task, id, list(DISTINCT subject_id ORDER BY subject_id) AS subject_ids
      FROM pt JOIN subjects ON lower(hashtag) = {_folded_sql('tag')} GROUP BY 1, 2)
SELECT p.source_task, p.id, p.batch_id, p.emitted_at, a.actor_id,
       {_folded_sql('p.location')} AS location_key, coalesce(s.subject_ids, []) AS subject_ids
FROM p LEFT JOIN a ON {_folded_sql('p.actor')} = a.handle
LEFT JOIN s ON p.source_task = s.source_task AND p.id = s.id
"""

"""The deduplicated post table that streaming aggregates keep as state.

Each micro-batch adds its posts to a table keyed by ``(source_task, id)``:
posts whose key is not yet stored for the touched batches are appended. The
table is partitioned into folders of ``STATE_BLOCK`` consecutive batch ids,
and every append writes new files holding only the micro-batch's batches. A
read of the touched batches lists their folders alone and prunes by the files'
``batch_id`` statistics: the cost follows the new data. A rerun micro-batch
or a replayed chunk finds its keys present and appends nothing; a failed
write commits no files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchwise.operators.posts import distinct_posts
from batchwise.sources.tables import POSTS_SCHEMA
from batchwise.streaming.runner import try_read_output

# Consecutive batch ids per state folder.
STATE_BLOCK = 16

BLOCK_COL = "state_block"


def touched_batches(batch_df: DataFrame) -> list[int]:
    """The ids of the batches that a micro-batch has rows of: numbers, never rows."""
    return sorted(r["batch_id"] for r in batch_df.select("batch_id").distinct().collect())


def _schema_of(columns: list[str] | None) -> T.StructType:
    cols = columns or POSTS_SCHEMA.fieldNames()
    return T.StructType([POSTS_SCHEMA[c] for c in cols])


def _block(batch_id) -> F.Column:
    return F.floor(F.col(batch_id) / F.lit(STATE_BLOCK)).cast("bigint") if isinstance(batch_id, str) else batch_id


def read_state(
    spark: SparkSession,
    table: str,
    columns: list[str] | None = None,
    batch_ids: list[int] | None = None,
    schema: T.StructType | None = None,
) -> DataFrame | None:
    """The stored posts (optionally of some batches), or None if none were stored.

    ``schema`` describes a state that keeps derived columns (such as each
    post's hashtags) instead of post columns; it must hold the post key and
    ``batch_id``.
    """
    schema = schema or _schema_of(columns)
    stored_schema = T.StructType([*schema.fields, T.StructField(BLOCK_COL, T.LongType())])
    blocks = None if batch_ids is None else (BLOCK_COL, sorted({b // STATE_BLOCK for b in batch_ids}))
    stored = try_read_output(spark, table, stored_schema, blocks)
    if stored is None:
        return None
    if batch_ids is not None:
        touched = spark.createDataFrame([(int(b),) for b in batch_ids], "batch_id bigint")
        within = F.col("batch_id").between(min(batch_ids), max(batch_ids))
        stored = stored.filter(within).join(touched, "batch_id", "left_semi")
    return stored.select(*schema.fieldNames())


def append_state(df: DataFrame, table: str) -> None:
    """Append posts to the state table, in folders of ``STATE_BLOCK`` batches."""
    blocked = df.withColumn(BLOCK_COL, _block("batch_id"))
    append_partitions(blocked, table, (BLOCK_COL,))


def split_new(
    spark: SparkSession,
    batch_df: DataFrame,
    table: str,
    columns: list[str] | None = None,
    schema: T.StructType | None = None,
):
    """Split a micro-batch against the state, without writing anything.

    Returns ``(batch_ids, touched_posts, unseen)``: the touched batch ids, all
    posts of those batches (stored ones plus unseen ones) and the unseen
    posts, cached. The caller writes its results first and then stores
    ``unseen`` with :func:`append_state`; if it fails in between, a rerun
    finds the same unseen posts and writes the same results.
    """
    batch_ids = touched_batches(batch_df)
    if not batch_ids:
        return [], None, None
    schema = schema or _schema_of(columns)
    new = distinct_posts(batch_df.select(*schema.fieldNames()))
    stored = read_state(spark, table, batch_ids=batch_ids, schema=schema)
    if stored is None:
        unseen = new.persist()
        return batch_ids, unseen, unseen
    unseen = new.join(stored.select("source_task", "id"), ["source_task", "id"], "left_anti").persist()
    return batch_ids, stored.unionByName(unseen), unseen


def merge_posts(spark: SparkSession, batch_df: DataFrame, table: str, columns: list[str] | None = None) -> list[int]:
    """Store a micro-batch's unseen posts; return the touched batch ids."""
    batch_ids, _, unseen = split_new(spark, batch_df, table, columns)
    if unseen is not None:
        try:
            append_state(unseen, table)
        finally:
            unseen.unpersist()
    return batch_ids


def append_partitions(df: DataFrame, table: str, partition_by: tuple[str, ...] = ("batch_id",)) -> None:
    """Append rows to a table partitioned by ``partition_by``.

    The rebalance hint lets adaptive execution pack small partitions into
    few files and split a partition that holds a large share of the rows.
    """
    df.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by).parquet(table)

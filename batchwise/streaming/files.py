"""Batch files, ingest with quarantine, and a pass-through tap.

``write_batch_files`` stores deduplicated posts as one folder per batch, in
batch order, for a file stream to replay one batch per trigger.
``ingest`` validates raw posts, sends bad rows with a reason to a quarantine
table and merges good ones into a clean table keyed by ``(source_task, id)``.
``tap`` passes a stream through unchanged and reports rows per batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchwise.operators.posts import POST_KEY, distinct_posts
from batchwise.session import fresh_path
from batchwise.sources.stream import posts_stream, stream_path
from batchwise.sources.tables import POSTS_SCHEMA, read_table
from batchwise.streaming.runner import finish, overwrite_partitions, read_output, start_batches, try_read_output
from batchwise.streaming.state import touched_batches

#: Tasks that may share the posts of one batch while copies are dropped.
BATCH_SLICES = 4
ROWS_PER_FILE = 1_000_000

QUARANTINE_SCHEMA = T.StructType([*POSTS_SCHEMA.fields, T.StructField("reason", T.StringType())])


def once_per_batch(posts: DataFrame) -> DataFrame:
    """Each post once, those of a batch in few tasks, ready to be written by batch."""
    sliced = posts.withColumn("_slice", F.pmod(F.hash("id"), F.lit(BATCH_SLICES)))
    return distinct_posts(sliced, by=["batch_id", "_slice"]).drop("_slice")


def write_batch_files(spark: SparkSession, posts: DataFrame, root: str) -> DataFrame:
    """Write each post once under ``root/batch_id=<b>/``, folders in batch order.

    Posts are deduplicated and staged partitioned by ``batch_id`` in one
    distributed job. Each batch's folder is then written from its staged
    partition (a pruned read), in ascending order, so folder times follow
    batch order; each of these writes is itself distributed. Rewriting a
    batch replaces its folder. Posts are shuffled once, into a few slices per
    batch, in which copies meet and which are staged as they are.
    """
    staging = fresh_path(spark, "batch-files-staging")
    once_per_batch(posts).write.partitionBy("batch_id").parquet(staging)
    staged = read_output(spark, staging, POSTS_SCHEMA)
    sizes = staged.groupBy("batch_id").count().orderBy("batch_id").collect()  # one row per batch
    base = root.rstrip("/")
    for batch_id, rows in sizes:
        one = staged.filter(F.col("batch_id") == F.lit(batch_id)).drop("batch_id")
        # One file for a small batch, several tasks for a large one.
        one.coalesce(-(-rows // ROWS_PER_FILE)).write.mode("overwrite").parquet(f"{base}/batch_id={batch_id}")
    return read_output(spark, root, POSTS_SCHEMA)


def invalid_reason(unknown: Column) -> Column:
    """The first failed check, in the order text, actor, date, unknown actor."""
    return (
        F.when(F.col("text").isNull(), F.lit("null text"))
        .when(F.col("actor").isNull(), F.lit("null actor"))
        .when(F.col("date").isNull(), F.lit("null date"))
        .when(unknown.isNotNull(), F.lit("unknown actor"))
    )


def validate(posts: DataFrame, actors: DataFrame) -> DataFrame:
    """Posts with a ``reason`` column: null when valid.

    Unknown authors are looked up first, by name alone. They are few as a rule, so
    Spark can then send their names to the posts instead of shuffling the posts.
    """
    spark = posts.sparkSession
    path = fresh_path(spark, "unknown-actors")
    names = posts.select(F.col("actor").alias("_unknown")).where("_unknown is not null").distinct()
    names.join(actors, names["_unknown"] == actors["handle"], "left_anti").write.parquet(path)
    unknown = read_output(spark, path, names.schema)
    joined = posts.join(unknown, posts["actor"] == unknown["_unknown"], "left")
    return joined.withColumn("reason", invalid_reason(F.col("_unknown"))).drop("_unknown")


def ingest(
    spark: SparkSession,
    source: str,
    actors: DataFrame,
    clean: str,
    quarantine: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Stream raw posts into a clean table and a quarantine table.

    With ``available_now=False`` it goes on until the stream is stopped.

    Each micro-batch validates its new posts; valid ones go to ``clean`` and
    invalid ones to ``quarantine``. A post that either table holds already is
    not judged again, so rerunning the job or replaying a chunk adds nothing,
    and no post is ever in both tables.
    """

    def process(batch_df: DataFrame, epoch_id: int) -> None:
        new, touched = batch_df, touched_batches(batch_df)
        for table in (clean, quarantine):
            # Only the folders of batches that have new rows are read.
            stored = try_read_output(batch_df.sparkSession, table, POSTS_SCHEMA, ("batch_id", touched)) if touched else None
            if stored is not None:
                new = new.join(stored.select("batch_id", *POST_KEY), ["batch_id", *POST_KEY], "left_anti")
        checked = validate(new.select(*POSTS_SCHEMA.fieldNames()), actors)
        # Copies are judged alike, so they can be dropped in the shuffle that groups posts for writing.
        for table, part in (
            (clean, checked.filter(F.col("reason").isNull()).drop("reason")),
            (quarantine, checked.filter(F.col("reason").isNotNull())),
        ):
            once_per_batch(part).write.mode("append").partitionBy("batch_id").parquet(table)

    stream = posts_stream(spark, source, max_files_per_trigger)
    finish(start_batches(stream, process, checkpoint, available_now=available_now))
    return read_output(spark, clean, POSTS_SCHEMA)


def tap(
    spark: SparkSession,
    source: str,
    output: str,
    report: str,
    checkpoint: str,
    print_rows: int = 0,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Pass every row through unchanged and report delivered rows per batch.

    With ``available_now=False`` it goes on until the stream is stopped.

    Each micro-batch's rows are written under its epoch (a rerun replaces
    them) and its per-batch row counts go to ``report`` the same way. The
    micro-batch's row count is also an observed metric (``tap.rows`` in each
    progress report). With ``print_rows`` > 0 at most that many rows are
    shown per micro-batch. Returns the rows, the counts per batch and the
    counts per micro-batch (``_epoch``).
    """

    def process(batch_df: DataFrame, epoch_id: int) -> None:
        epoch = F.lit(int(epoch_id)).cast("bigint")
        overwrite_partitions(batch_df.withColumn("_epoch", epoch), output, ["_epoch"])
        # The stream is read once; the report counts what was delivered.
        delivered = try_read_output(batch_df.sparkSession, output, POSTS_SCHEMA, ("_epoch", [int(epoch_id)]))
        if delivered is None:
            return
        per_batch = delivered.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
        overwrite_partitions(per_batch.withColumn("_epoch", epoch), report, ["_epoch"])
        if print_rows > 0:
            delivered.show(print_rows, truncate=80)

    stream = posts_stream(spark, source, max_files_per_trigger).observe("tap", F.count(F.lit(1)).alias("rows"))
    finish(start_batches(stream, process, checkpoint, available_now=available_now))
    fields = [T.StructField(c, T.LongType()) for c in ("_epoch", "batch_id", "rows")]
    counts = read_output(spark, report, T.StructType(fields))
    per_micro_batch = counts.groupBy("_epoch").agg(F.sum("rows").alias("rows"))
    per_batch = counts.groupBy("batch_id").agg(F.sum("rows").alias("rows"))
    return read_output(spark, output, POSTS_SCHEMA), per_batch, per_micro_batch


# ----------------------------------------------------------------- queries


def write_batch_files_query(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_path(spark, "batch-files")
    return write_batch_files(spark, read_table(spark, folder, "posts"), root)


def ingest_posts_query(spark: SparkSession, folder: str) -> DataFrame:
    base = fresh_path(spark, "ingest")
    return ingest(
        spark, stream_path(folder), read_table(spark, folder, "actors"),
        f"{base}/clean", f"{base}/quarantine", f"{base}/checkpoint",
    )


def tap_passthrough_query(spark: SparkSession, folder: str) -> DataFrame:
    base = fresh_path(spark, "tap")
    rows, _, _ = tap(spark, stream_path(folder), f"{base}/rows", f"{base}/report", f"{base}/checkpoint")
    return rows

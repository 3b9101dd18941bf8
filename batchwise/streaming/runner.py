"""Starting, finishing and writing stream outputs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import types as T


def start_batches(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Run ``process(batch_df, epoch_id)`` on every micro-batch.

    With ``available_now`` the query takes what has arrived and stops;
    otherwise it runs every ``processing_time``. The checkpoint records
    which input was consumed, so a restart resumes at the next unfinished
    micro-batch; ``process`` must be idempotent, since the last one may run
    again.
    """
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_files(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    name: str | None = None,
    available_now: bool = True,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream's rows to parquet with Spark's exactly-once file sink.

    The sink's log lists the files of committed micro-batches only, so a
    reader never sees a half-written or repeated micro-batch.
    """
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def finish(query: StreamingQuery) -> None:
    """Wait for an ``available_now`` query to stop; raise its error if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str] = ("batch_id",)) -> None:
    """Write ``df``, replacing only the partitions it contains.

    Dynamic partition overwrite makes a per-batch write idempotent: writing
    the same batch twice leaves one copy. The rebalance hint packs small
    partitions into few files and splits a large one over several tasks.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def try_read_output(
    spark: SparkSession, path: str, schema: T.StructType, only: tuple[str, Sequence[int]] | None = None
) -> DataFrame | None:
    """Read an output table with its schema, or None if it was never written.

    ``only`` names a partition column and the values wanted. The folders of
    other values are then not listed, so the cost doesn't grow with the table.
    """
    reader = spark.read.schema(schema)
    wanted = path
    if only is not None:
        column, values = only
        wanted = f"{path}/{column}={{{','.join(str(v) for v in values)}}}"
        reader = reader.option("basePath", path)
    try:
        df = reader.parquet(wanted)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return None
    return df.select(*schema.fieldNames())


def read_output(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an output table with its schema; a table never written is empty."""
    df = try_read_output(spark, path, schema)
    return spark.createDataFrame([], schema) if df is None else df

"""Several outputs fed from one read of a stream.

Each micro-batch is read once, prepared once and handed to every sink in turn.
What a sink has finished is recorded beside the checkpoint. If a later sink
fails, the micro-batch runs again after a restart, but only for the sinks that
had not finished it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from batchwise.streaming.runner import start_batches, try_read_output

FINISHED_SCHEMA = "epoch bigint"

Sink = Callable[[DataFrame, int], None]


class FinishedSinks:
    """The last micro-batch that each sink finished, one small folder per sink.

    A sink's folder is replaced after every micro-batch. Should a crash leave it
    empty, the sink repeats one micro-batch, which must not change its output.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self._known: dict[str, int] = {}

    def last(self, spark: SparkSession, sink: str) -> int:
        if sink not in self._known:
            schema = spark.createDataFrame([], FINISHED_SCHEMA).schema
            stored = try_read_output(spark, f"{self.folder}/{sink}", schema)
            rows = stored.collect() if stored is not None else []
            self._known[sink] = max((r.epoch for r in rows), default=-1)
        return self._known[sink]

    def record(self, spark: SparkSession, sink: str, epoch: int) -> None:
        row = spark.createDataFrame([(epoch,)], FINISHED_SCHEMA)
        row.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/{sink}")
        self._known[sink] = epoch


def start_sinks(
    stream: DataFrame,
    sinks: Mapping[str, Sink],
    checkpoint: str,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    reduce: Callable[[DataFrame], DataFrame] | None = None,
    name: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Feed ``sinks`` from one read of ``stream``, in their order.

    ``prepare`` turns a micro-batch into what all sinks take; it runs once. Each
    sink gets that and the micro-batch's number. A sink must leave the same
    output when it repeats a micro-batch that it didn't finish. ``reduce`` is
    applied to a micro-batch as it is read: only its result is kept for
    ``prepare``, such as each post once without columns that no sink needs.
    """
    finished = FinishedSinks(f"{checkpoint.rstrip('/')}-sinks")

    def process(batch_df: DataFrame, epoch_id: int) -> None:
        spark = batch_df.sparkSession
        waiting = [sink for sink in sinks if finished.last(spark, sink) < epoch_id]
        if not waiting:
            return
        raw = (batch_df if reduce is None else reduce(batch_df)).persist()
        rows = raw if prepare is None else prepare(raw).persist()
        try:
            for sink in waiting:
                sinks[sink](rows, epoch_id)
                finished.record(spark, sink, epoch_id)
        finally:
            rows.unpersist()
            raw.unpersist()

    return start_batches(stream, process, checkpoint, name, available_now)

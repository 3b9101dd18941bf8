"""A stream source of row numbers, on which generated streams are built.

``readStream.format("numbered_rows")`` gives the numbers 0, 1, 2, ... in a
column ``k``. The reader only plans ranges; each task makes the numbers of its
own range. Options:

- ``rowsPerBatch`` (default 1000): micro-batches end at multiples of this;
- ``rows``: stop after so many numbers (default: never). A later start from the
  same checkpoint may ask for more and goes on where the last one stopped;
- ``numPartitions`` (default 8): tasks per micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

#: Numbers that a task hands over at once.
SLICE = 1 << 16


class NumberRange(InputPartition):
    """The numbers from ``first`` up to, but not including, ``last``."""

    def __init__(self, first: int, last: int):
        self.first, self.last = first, last


class NumberedRows(DataSource):
    @classmethod
    def name(cls) -> str:
        return "numbered_rows"

    def schema(self) -> str:
        return "k bigint"

    def streamReader(self, schema) -> NumberedRowsReader:
        options = self.options
        rows = options.get("rows")
        return NumberedRowsReader(
            int(options.get("rowsPerBatch", 1000)), None if rows is None else int(rows), int(options.get("numPartitions", 8))
        )


class NumberedRowsReader(DataSourceStreamReader):
    def __init__(self, per_batch: int, rows: int | None, partitions: int):
        if per_batch <= 0 or partitions <= 0 or (rows is not None and rows < 0):
            raise ValueError("rowsPerBatch and numPartitions must be positive, rows not negative")
        self.per_batch, self.rows, self.n_partitions = per_batch, rows, partitions
        self.planned = 0

    def initialOffset(self) -> dict:
        return {"k": 0}

    def latestOffset(self) -> dict:
        """The end of the next micro-batch; the same as before once all rows are made."""
        end = (self.planned // self.per_batch + 1) * self.per_batch
        return {"k": max(self.planned, end if self.rows is None else min(end, self.rows))}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        # After a restart Spark first plans the last micro-batch of its log again,
        # which tells the reader where to go on.
        self.planned = max(self.planned, end["k"])
        bounds = np.linspace(start["k"], end["k"], self.n_partitions + 1).astype(np.int64).tolist()
        return [NumberRange(a, b) for a, b in zip(bounds, bounds[1:]) if a < b]

    def read(self, partition: NumberRange) -> Iterator[pa.RecordBatch]:
        for first in range(partition.first, partition.last, SLICE):
            numbers = np.arange(first, min(partition.last, first + SLICE))
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64())], names=["k"])

    def commit(self, end: dict) -> None:
        """Nothing to release: numbers can always be made again."""


def numbered_rows(
    spark: SparkSession, rows_per_batch: int, rows: int | None = None, partitions: int | None = None
) -> DataFrame:
    """Row numbers ``k`` from 0 as a stream that ends micro-batches at multiples of ``rows_per_batch``."""
    spark.dataSource.register(NumberedRows)
    reader = spark.readStream.format("numbered_rows").option("rowsPerBatch", rows_per_batch)
    if rows is not None:
        reader = reader.option("rows", rows)
    if partitions:
        reader = reader.option("numPartitions", partitions)
    return reader.load()

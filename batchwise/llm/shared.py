"""Helpers shared by the operators: reading tables, staging, batches of text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from batchwise.session import fresh_path

#: Characters of text handled at once inside a task, which bounds its memory.
SLICE_CHARS = 1 << 20


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def staged(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then reread files instead of repeating the work, also after an
    executor is lost, and Spark knows the table's true size when it plans joins.
    """
    path = fresh_path(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", chars: int = SLICE_CHARS
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut record batches into runs of rows with about ``chars`` bytes of text.

    Yields the rows and their texts, null texts as empty ones. A single longer
    text forms a run of its own and stays whole.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        part = np.cumsum(sizes.to_numpy(zero_copy_only=False)) // chars
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                rows = batch.slice(a, b - a)
                yield rows, [t or "" for t in rows.column(column).to_pylist()]

"""A reproducible global shuffle into shards, from a permutation of row numbers.

Rows are numbered 0 to n-1 in an order that their own values fix. A keyed
Feistel network permutes the numbers; results of n or more are permuted again
until they fall below n (cycle walking). The new number gives the shard
(remainder) and the slot in it (quotient), so any row's place can be computed
without moving the others, and shard sizes differ by one row at most.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchwise.llm.shared import read

#: Groups in which rows are numbered side by side. The counts of these groups,
#: a few kilobytes whatever the number of rows, are broadcast.
NUMBERING_GROUPS = 4096
ROUNDS = 6


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    """A well spread 64-bit value for each number and key."""
    x = x.astype(np.uint64) + np.uint64((key * 0x9E3779B97F4A7C15) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permuted(numbers: np.ndarray, n: int, seed: int) -> np.ndarray:
    """The image of each number below ``n`` under the permutation that ``seed`` picks.

    The network works on pairs (left, right) with left below a and right below
    b, where a * b is at least n and less than n + a.
    """
    a = math.isqrt(max(n - 1, 0)) + 1
    b = -(-n // a) or 1
    out = numbers.astype(np.int64).copy()
    open_ = np.arange(len(out))
    while len(open_):
        left, right = out[open_] % a, out[open_] // a
        for r in range(ROUNDS):
            if r % 2:
                right = (right + (_mix(left, seed * 64 + r) % np.uint64(b)).astype(np.int64)) % b
            else:
                left = (left + (_mix(right, seed * 64 + r) % np.uint64(a)).astype(np.int64)) % a
        out[open_] = right * a + left
        open_ = open_[out[open_] >= n]
    return out


def numbered(rows: DataFrame, key: str, column: str) -> DataFrame:
    """Append ``column``: 0 to n-1, in an order fixed by the rows' values alone.

    Rows fall into groups by a hash of ``key``; in a group they are ordered by
    all columns. Equal rows get neighbouring numbers.
    """
    group = F.pmod(F.xxhash64(key), F.lit(NUMBERING_GROUPS)).cast("int")
    counts = dict(rows.groupBy(group.alias("g")).count().collect())
    before = np.cumsum([0, *(counts.get(g, 0) for g in range(NUMBERING_GROUPS))]).tolist()
    offsets = rows.sparkSession.createDataFrame(list(enumerate(before[:-1])), "g_ int, before_ bigint")
    order = Window.partitionBy("g_").orderBy(key, *(c for c in rows.columns if c != key))
    placed = rows.withColumn("g_", group).withColumn("at_", F.row_number().over(order))
    return placed.join(F.broadcast(offsets), "g_").select(*rows.columns, (F.col("before_") + F.col("at_") - 1).alias(column))


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Place every document: ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``.

    ``size`` is the text's length in UTF-8 plus 8 bytes. Null texts count as
    empty. Null and repeated ids are placed like any others. Slots are gapless
    from 0 in each shard. Only these narrow columns are shuffled, never texts.
    """
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    n = rows.count()

    @F.pandas_udf("bigint")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), n, seed))

    placed = numbered(rows, "doc_id", "number_").withColumn("place_", place("number_"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        (F.col("place_") % shards).cast("int").alias("shard"),
        F.expr(f"place_ div {int(shards)}").alias("slot"),
    )


def shard_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards whose row counts differ by one at most."""
    placed = assign_shards(read(spark, folder, "documents"), shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )

"""Partitioning controls a user applies to a DataFrame, and their audit.

``partition_by_key`` sends equal keys to one partition (Spark hashes the keys
with Murmur3, seed 42, modulo the width); ``rebalance`` spreads rows
round-robin without a key; ``tag_partition`` records which partition handled a
row. Partition numbers depend on the plan, so results built on them are
checked by invariants (one partition per key, rows preserved), never by the
numbers themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def partition_by_key(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Hash-partition into ``n`` partitions so equal keys share one."""
    return df.repartition(int(n), *keys)


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Spread rows evenly over ``n`` partitions, without a key."""
    return df.repartition(int(n))


def tag_partition(df: DataFrame, col: str = "partition_id") -> DataFrame:
    """Append the id of the partition that handles each row.

    Apply it directly after the partitioning step it should describe.
    """
    return df.withColumn(col, F.spark_partition_id())


def hash_slot(n: int, *keys: str) -> Column:
    """The partition ``partition_by_key(df, n, *keys)`` sends a row to.

    Spark's hash partitioning is ``pmod(murmur3(keys, 42), n)``, which is
    what ``F.hash`` computes, so audits can be done by aggregation without
    moving any row.
    """
    return F.pmod(F.hash(*[F.col(k) for k in keys]), F.lit(int(n))).cast("int")


def partition_audit(df: DataFrame, n: int, key: str, spark_range) -> DataFrame:
    """Rows and distinct non-null keys per hash partition, empty ones included.

    Counting by ``hash_slot`` keeps the work a partial aggregate: the hot key
    that would overload one partition is summed where it lies.
    """
    used = (
        df.select(hash_slot(n, key).alias("partition_id"), F.col(key))
        .groupBy("partition_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col(key)).alias("actors"))
    )
    slots = spark_range(int(n)).select(F.col("id").cast("int").alias("partition_id"))
    return slots.join(used, "partition_id", "left").select(
        "partition_id",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("actors", F.lit(0)).cast("bigint").alias("actors"),
    )

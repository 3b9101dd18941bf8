"""Partition placement report for posts hashed by actor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchwise.operators.partitioning import partition_audit
from batchwise.sources.tables import read_table


def actor_partition_audit(spark: SparkSession, posts: DataFrame, n: int = 5) -> DataFrame:
    """Rows and distinct actors per partition when posts are hashed by actor into ``n``."""
    return partition_audit(posts, n, "actor", spark.range)


def partition_audit_query(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return actor_partition_audit(spark, read_table(spark, folder, "posts"), n)

"""Declared schemas of the post tables and a reader that enforces them.

Schemas are declared rather than inferred: a stream source needs one up
front, and a declared schema makes a drifted file fail loudly at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POSTS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("source_task", T.IntegerType()),
        T.StructField("id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("actor", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("emitted_at", T.TimestampType()),
    ]
)

ACTORS_SCHEMA = T.StructType(
    [
        T.StructField("actor_id", T.LongType()),
        T.StructField("handle", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("activity", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

INTERESTS_SCHEMA = T.StructType(
    [
        T.StructField("actor_id", T.LongType()),
        T.StructField("subject_id", T.IntegerType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

SUBJECTS_SCHEMA = T.StructType(
    [
        T.StructField("subject_id", T.IntegerType()),
        T.StructField("tag", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

SENTENCES_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

BATCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("source_task", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_emitted", T.IntegerType()),
        T.StructField("opened_at", T.TimestampType()),
        T.StructField("closed_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "posts": POSTS_SCHEMA,
    "actors": ACTORS_SCHEMA,
    "interests": INTERESTS_SCHEMA,
    "subjects": SUBJECTS_SCHEMA,
    "sentences": SENTENCES_SCHEMA,
    "batch_log": BATCH_LOG_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (one parquet file or folder each)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the post tables with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))

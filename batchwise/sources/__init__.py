"""Readers for the post tables, as batch tables and as micro-batch streams."""

from batchwise.sources.tables import (
    ACTORS_SCHEMA,
    BATCH_LOG_SCHEMA,
    INTERESTS_SCHEMA,
    POSTS_SCHEMA,
    SENTENCES_SCHEMA,
    SUBJECTS_SCHEMA,
    read_table,
    table_path,
)
from batchwise.sources.stream import posts_stream

__all__ = [
    "ACTORS_SCHEMA",
    "BATCH_LOG_SCHEMA",
    "INTERESTS_SCHEMA",
    "POSTS_SCHEMA",
    "SENTENCES_SCHEMA",
    "SUBJECTS_SCHEMA",
    "posts_stream",
    "read_table",
    "table_path",
]

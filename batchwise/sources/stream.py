"""The post stream: parquet files arriving in a landing folder.

Each trigger takes files that arrived since the last one, up to a bound, so a
large backlog is worked off in several micro-batches. Results are always keyed
by the rows' own ``batch_id``; the engine's micro-batch id only orders the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchwise.sources.tables import POSTS_SCHEMA, table_path

#: Bytes of files per trigger unless a number of files is given.
BYTES_PER_TRIGGER = 100 << 30
#: The same where a fixed number of tasks shares all rows of a micro-batch.
BYTES_PER_FIXED_WIDTH = 256 << 20


def stream_path(folder: str, name: str = "posts") -> str:
    """Glob for a table inside ``folder`` that a file stream source accepts.

    A stream source lists a folder; a glob lets it take a table stored as a
    single file as well as one stored as a folder of parts. This one matches
    the table's own name only.
    """
    path = table_path(folder, name)
    return f"{path[:-1]}[{path[-1]}]"


def posts_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    schema=POSTS_SCHEMA,
    max_bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Open ``path`` (a folder or glob of parquet files) as a post stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    return reader.parquet(path)

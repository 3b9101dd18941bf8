"""The post generator as a micro-batch stream source.

A stream of row numbers 0, 1, 2, ... becomes posts with the same expressions as
the bounded generator. So the stream's posts equal ``generate_posts`` for the
same number of posts and seed, at any parallelism and after any restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from batchwise.operators.sampling import DEFAULT_SEED
from batchwise.plans.generation import GENERATE_POSTS_SQL, GeneratorTables, generate_from_keys
from batchwise.session import fresh_path
from batchwise.sources.numbered_rows import numbered_rows
from batchwise.sources.tables import read_table
from batchwise.streaming.runner import finish, overwrite_partitions, read_output, start_batches, start_files

#: Posts of one micro-batch.
ROWS_PER_TRIGGER = 25_000

GENERATED_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("actor", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("date", T.StringType()),
    ]
)


GENERATED_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)


def generated_posts(
    spark: SparkSession,
    actors: DataFrame,
    interests: DataFrame,
    subjects: DataFrame,
    sentences: DataFrame,
    n: int | None = None,
    rows_per_trigger: int = ROWS_PER_TRIGGER,
    batch_size: int = 5,
    seed: int = DEFAULT_SEED,
    partitions: int | None = None,
) -> DataFrame:
    """Generated posts as a streaming DataFrame, for any pipeline to start from.

    The stream makes ``rows_per_trigger`` posts per micro-batch and falls silent
    after ``n`` posts (``None``: never). End a limited one with ``finish_all``.
    The tables that it picks from are cached and stay so for the session.
    """
    tables = GeneratorTables(actors, interests, subjects, sentences, persist=True)
    ks = numbered_rows(spark, rows_per_trigger, n, partitions)
    return generate_from_keys(ks, actors, interests, subjects, sentences, batch_size, seed, tables)


def finish_all(query: StreamingQuery, n: int | None) -> None:
    """Wait until a stream has made all its ``n`` posts; an endless one until it is stopped."""
    try:
        if n is None:
            finish(query)
        else:
            query.processAllAvailable()
    finally:
        query.stop()


def generated_posts_stream(
    spark: SparkSession,
    actors: DataFrame,
    interests: DataFrame,
    subjects: DataFrame,
    sentences: DataFrame,
    output: str,
    checkpoint: str,
    n: int | None = 100_000,
    **options,
) -> DataFrame:
    """Append generated posts to ``output`` until there are ``n``, exactly once each.

    ``options`` are those of ``generated_posts``. Starting again from the same
    checkpoint with a larger ``n`` adds the posts that are missing.
    """
    stream = generated_posts(spark, actors, interests, subjects, sentences, n, **options)
    finish_all(start_files(stream, output, checkpoint, available_now=False), n)
    return read_output(spark, output, GENERATED_SCHEMA)


def generated_counts_job(
    spark: SparkSession,
    actors: DataFrame,
    interests: DataFrame,
    subjects: DataFrame,
    sentences: DataFrame,
    posts_output: str,
    counts_output: str,
    checkpoint: str,
    n: int | None = 100_000,
    batch_size: int = 100,
    seed: int = DEFAULT_SEED,
    batches_per_trigger: int = 250,
) -> DataFrame:
    """Generate posts as a stream, store them and count each batch's posts per location.

    The stream ends after ``n`` posts; with ``n=None`` it runs until stopped.
    Posts and counts are kept in blocks of ``batches_per_trigger`` whole batches.
    A micro-batch replaces its block, so one that runs again changes nothing. If
    an earlier run ended inside the block, its posts are made again first. Keep
    ``batch_size`` and ``batches_per_trigger`` when restarting from a checkpoint.
    """
    rows = batch_size * batches_per_trigger
    tables = GeneratorTables(actors, interests, subjects, sentences, persist=True)

    def process(ks: DataFrame, epoch_id: int) -> None:
        first = ks.agg(F.min("k")).first()[0]
        if first is None:
            return
        block = first // rows
        earlier = ks.sparkSession.range(block * rows, first).withColumnRenamed("id", "k")
        posts = generate_from_keys(
            ks.unionByName(earlier), actors, interests, subjects, sentences, batch_size, seed, tables
        )
        posts = posts.withColumn("block", F.lit(block).cast("bigint")).persist()
        try:
            overwrite_partitions(posts, posts_output, ["block"])
            counts = posts.groupBy("block", "batch_id", "location").agg(F.count(F.lit(1)).alias("count"))
            overwrite_partitions(counts, counts_output, ["block"])
        finally:
            posts.unpersist()

    try:
        finish_all(start_batches(numbered_rows(spark, rows, n), process, checkpoint, available_now=False), n)
    finally:
        tables.release()
    return read_output(spark, counts_output, GENERATED_COUNTS_SCHEMA)


def generated_stream_job_query(spark: SparkSession, folder: str) -> DataFrame:
    tables = [read_table(spark, folder, t) for t in ("actors", "interests", "subjects", "sentences")]
    base = fresh_path(spark, "generated-counts")
    return generated_counts_job(spark, *tables, f"{base}/posts", f"{base}/counts", f"{base}/checkpoint")


# Ids number the generated posts from 1.
GENERATED_COUNTS_SQL = f"""
SELECT (id::BIGINT - 1) // 100 AS batch_id, location, count(*) AS count
FROM ({GENERATE_POSTS_SQL}) GROUP BY 1, 2
"""


def generated_posts_stream_query(spark: SparkSession, folder: str, n: int = 100_000) -> DataFrame:
    tables = [read_table(spark, folder, t) for t in ("actors", "interests", "subjects", "sentences")]
    base = fresh_path(spark, "generated-stream")
    return generated_posts_stream(spark, *tables, f"{base}/output", f"{base}/checkpoint", n)

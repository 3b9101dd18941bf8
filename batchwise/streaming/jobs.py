"""Streaming jobs over the post stream, and query forms that run them to the
end of the available input and read the result back.

Each job takes a source path (a folder or glob of parquet files), an output
path and a checkpoint path, so it can be stopped and restarted: the
checkpoint records which files were consumed and the outputs are written
idempotently.
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchwise.functions.text import hashtags, upper_full
from batchwise.operators.counts import batch_group_count, count_map, empty_count_map
from batchwise.operators.lookup import with_home_location
from batchwise.operators.partitioning import partition_by_key, rebalance, tag_partition
from batchwise.plans.counts import running_from_counts, top_locations
from batchwise.session import fresh_path, session_with
from batchwise.sources.stream import BYTES_PER_FIXED_WIDTH, posts_stream, stream_path
from batchwise.sources.tables import POSTS_SCHEMA, read_table
from batchwise.streaming.runner import (
    finish,
    overwrite_partitions,
    read_output,
    start_batches,
    start_files,
)
from batchwise.streaming.state import append_state, merge_posts, read_state, split_new

MAP_TYPE = T.MapType(T.StringType(), T.LongType())

LOCATION_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)
LOCATION_MAP_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("location_counts", MAP_TYPE)]
)
POST_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("posts", T.LongType()),
    ]
)
HASHTAG_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("hashtag", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)
PARTITION_MAPS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("aggregated_result", MAP_TYPE),
    ]
)
RUNNING_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("running_count", T.LongType()),
    ]
)
TOP_LOCATIONS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("location", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)
FILE_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("rows", T.LongType()),
    ]
)


@contextlib.contextmanager
def shuffle_width(spark: SparkSession, width: int | None):
    """Run the enclosed aggregates with ``width`` shuffle partitions."""
    if not width:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(int(width)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _paths(spark: SparkSession, job: str, output: str | None, checkpoint: str | None, state: str | None):
    base = fresh_path(spark, job)
    return (
        output or f"{base}/output",
        checkpoint or f"{base}/checkpoint",
        state or f"{base}/state",
    )


def _source(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    return posts_stream(spark, source, max_files_per_trigger)


# ------------------------------------------------------ per-batch aggregates


def run_batch_aggregate(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    state: str,
    aggregate: Callable[[DataFrame, list[int]], DataFrame],
    columns: list[str] | None = None,
    width: int | None = None,
    max_files_per_trigger: int | None = None,
    name: str | None = None,
    available_now: bool = True,
    wait: bool = True,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    state_schema: T.StructType | None = None,
):
    """Stream posts; per micro-batch rewrite the results of every batch id it
    touched, then add its unseen posts to ``state``.

    ``aggregate(posts, batch_ids)`` gets all posts of the touched batches
    (stored plus unseen) and returns rows keyed by ``batch_id``. ``prepare``
    may reduce each post to what the aggregate needs before it is stored
    (the key, ``batch_id`` and derived columns, described by
    ``state_schema``), which keeps the state small.
    """

    def process(batch_df: DataFrame, epoch_id: int) -> None:
        if prepare is not None:
            batch_df = prepare(batch_df)
        else:
            batch_df = batch_df.select(*(columns or batch_df.columns))
        batch_df = batch_df.persist()
        unseen = None
        try:
            touched, posts, unseen = split_new(batch_df.sparkSession, batch_df, state, columns, state_schema)
            if not touched:
                return
            # The micro-batch has a session of its own, whose settings count here.
            with shuffle_width(batch_df.sparkSession, width):
                overwrite_partitions(aggregate(posts, touched), output)
            append_state(unseen, state)
        finally:
            batch_df.unpersist()
            if unseen is not None:
                unseen.unpersist()

    query = start_batches(_source(spark, source, max_files_per_trigger), process, checkpoint, name, available_now)
    if available_now and wait:
        finish(query)
    return query


def _batches_frame(spark: SparkSession, batch_ids: list[int]) -> DataFrame:
    return spark.createDataFrame([(int(b),) for b in batch_ids], "batch_id bigint")


def fill_empty_maps(spark: SparkSession, output: str, schema: T.StructType, batch_log: DataFrame, map_col: str) -> None:
    """Write an empty map for every logged batch the stream never delivered."""
    written = read_output(spark, output, schema).select("batch_id")
    missing = batch_log.select("batch_id").distinct().join(written, "batch_id", "left_anti")
    overwrite_partitions(missing.select("batch_id", empty_count_map().alias(map_col)), output)


def location_counts_job(
    spark: SparkSession, source: str, output: str, checkpoint: str, state: str | None = None, **kw
) -> DataFrame:
    """Per batch and location, the number of posts; rows replaced per batch."""
    state = state or f"{checkpoint.rstrip('/')}-state"
    run_batch_aggregate(
        spark, source, output, checkpoint, state,
        lambda posts, ids: batch_group_count(posts, ["location"]),
        columns=["batch_id", "source_task", "id", "location"], **kw,
    )
    return read_output(spark, output, LOCATION_COUNTS_SCHEMA)


def _map_scopes(
    spark: SparkSession, output: str, schema: T.StructType, batch_log: DataFrame
) -> Callable[[list[int]], DataFrame]:
    """The batches that get a map in a micro-batch: those it touched, and logged
    ones that the stream has now passed without a post of theirs.

    The newest batch written so far is looked up once per start and then kept.
    """
    newest: list[int | None] = []

    def scopes(touched: list[int]) -> DataFrame:
        if not newest:
            newest.append(read_output(spark, output, schema).agg(F.max("batch_id")).first()[0])
        passed = batch_log.select("batch_id").filter(F.col("batch_id") <= max(touched))
        if newest[0] is not None:
            passed = passed.filter(F.col("batch_id") > newest[0])
        newest[0] = max(touched) if newest[0] is None else max(newest[0], *touched)
        return passed.unionByName(_batches_frame(spark, touched)).distinct()

    return scopes


def location_count_map_job(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    batch_log: DataFrame,
    state: str | None = None,
    **kw,
) -> DataFrame:
    """Per logged batch, one location count map; empty for a batch without posts."""
    state = state or f"{checkpoint.rstrip('/')}-state"
    scopes = _map_scopes(spark, output, LOCATION_MAP_SCHEMA, batch_log)

    def aggregate(posts: DataFrame, touched: list[int]) -> DataFrame:
        return count_map(posts, "location", map_col="location_counts", all_scopes=scopes(touched))

    run_batch_aggregate(
        spark, source, output, checkpoint, state, aggregate,
        columns=["batch_id", "source_task", "id", "location"], **kw,
    )
    if kw.get("available_now", True):
        # Once the input is drained, logged batches that never delivered a
        # post get their empty map; a running stream gives them one when a
        # later batch arrives.
        fill_empty_maps(spark, output, LOCATION_MAP_SCHEMA, batch_log, "location_counts")
    return read_output(spark, output, LOCATION_MAP_SCHEMA)


def top_locations_job(
    spark: SparkSession, source: str, output: str, checkpoint: str, state: str | None = None, n: int = 2, **kw
) -> DataFrame:
    """Per batch, its ``n`` locations with the most posts, ranked again in each
    micro-batch that brings posts of the batch."""
    state = state or f"{checkpoint.rstrip('/')}-state"
    run_batch_aggregate(
        spark, source, output, checkpoint, state,
        lambda posts, ids: top_locations(batch_group_count(posts, ["location"]), n),
        columns=["batch_id", "source_task", "id", "location"], **kw,
    )
    return read_output(spark, output, TOP_LOCATIONS_SCHEMA)


# Hours take the place of batches in the state and the output: ``batch_id``
# numbers the full hours since 1970 in UTC.
HOUR_STATE_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("source_task", T.IntegerType()),
        T.StructField("id", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("actor", T.StringType()),
    ]
)
HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("posts", T.LongType()),
        T.StructField("actors", T.LongType()),
    ]
)


def hourly_activity_job(
    spark: SparkSession, source: str, output: str, checkpoint: str, state: str | None = None, **kw
) -> DataFrame:
    """Posts and distinct actors per hour of emission (UTC) and location.

    A late post corrects the hour it was emitted in, however old that is: each
    micro-batch recounts the hours it has posts of and replaces their rows.
    Posts need an emission time.
    """
    state = state or f"{checkpoint.rstrip('/')}-state"

    def prepare(rows: DataFrame) -> DataFrame:
        hour = F.floor(F.unix_seconds("emitted_at") / F.lit(3600)).cast("bigint")
        return rows.select(hour.alias("batch_id"), "source_task", "id", "location", "actor")

    def aggregate(posts: DataFrame, hours: list[int]) -> DataFrame:
        return posts.groupBy("batch_id", "location").agg(
            F.count(F.lit(1)).alias("posts"), F.count_distinct("actor").alias("actors")
        )

    run_batch_aggregate(
        spark, source, output, checkpoint, state, aggregate,
        prepare=prepare, state_schema=HOUR_STATE_SCHEMA, **kw,
    )
    hour = F.timestamp_seconds(F.col("batch_id") * 3600).alias("hour")
    return read_output(spark, output, HOURLY_SCHEMA).select(hour, "location", "posts", "actors")


TAG_STATE_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("source_task", T.IntegerType()),
        T.StructField("id", T.StringType()),
        T.StructField("hashtags", T.ArrayType(T.StringType())),
    ]
)


def hashtag_counts_job(spark: SparkSession, source: str, output: str, checkpoint: str, state: str | None = None, **kw) -> DataFrame:
    """Per batch and hashtag, the posts carrying it; rows replaced per batch.

    The state keeps each post's distinct tags, not its text.
    """
    state = state or f"{checkpoint.rstrip('/')}-state"

    def prepare(rows: DataFrame) -> DataFrame:
        return rows.select("batch_id", "source_task", "id", hashtags("text").alias("hashtags"))

    def aggregate(posts: DataFrame, ids: list[int]) -> DataFrame:
        tags = posts.select("batch_id", F.explode("hashtags").alias("hashtag"))
        return tags.groupBy("batch_id", "hashtag").agg(F.count(F.lit(1)).alias("count"))

    run_batch_aggregate(
        spark, source, output, checkpoint, state, aggregate,
        prepare=prepare, state_schema=TAG_STATE_SCHEMA, **kw,
    )
    return read_output(spark, output, HASHTAG_COUNTS_SCHEMA)


def partition_maps_job(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    batch_log: DataFrame,
    partitions: int = 6,
    state: str | None = None,
    **kw,
) -> DataFrame:
    """Rebalance each batch's posts into ``partitions`` and count per share.

    The shares are never merged; an empty share gets an empty map.
    """
    state = state or f"{checkpoint.rstrip('/')}-state"
    scopes = _map_scopes(spark, output, PARTITION_MAPS_SCHEMA, batch_log)
    shares = F.explode(F.sequence(F.lit(0), F.lit(partitions - 1))).alias("partition_id")

    def aggregate(posts: DataFrame, touched: list[int]) -> DataFrame:
        tagged = tag_partition(rebalance(posts, partitions))
        grid = scopes(touched).select("batch_id", shares)
        return count_map(tagged, "location", ["batch_id", "partition_id"], "aggregated_result", all_scopes=grid)

    run_batch_aggregate(
        spark, source, output, checkpoint, state, aggregate,
        columns=["batch_id", "source_task", "id", "location"], **kw,
    )
    if kw.get("available_now", True):
        # A running stream gives logged batches without posts their maps when
        # a later batch arrives.
        written = read_output(spark, output, PARTITION_MAPS_SCHEMA).select("batch_id")
        missing = batch_log.select("batch_id").distinct().join(written, "batch_id", "left_anti")
        empty = missing.select("batch_id", shares, empty_count_map().alias("aggregated_result"))
        overwrite_partitions(empty, output)
    return read_output(spark, output, PARTITION_MAPS_SCHEMA)


def post_counts_job(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    batch_log: DataFrame,
    state: str | None = None,
    max_files_per_trigger: int | None = None,
    name: str | None = None,
) -> DataFrame:
    """Delivered rows and distinct posts per logged batch, zeros included.

    Raw rows are counted per source file, and a file that is read again, even
    from a new checkpoint, replaces its own counts. Distinct posts come from
    the merged state.
    """
    state = state or f"{checkpoint.rstrip('/')}-state"
    file_rows = f"{state}-rows"
    columns = ["batch_id", "source_task", "id"]

    def process(batch_df: DataFrame, epoch_id: int) -> None:
        batch_df = batch_df.persist()
        try:
            raw = batch_df.groupBy("source_file", "batch_id").agg(F.count(F.lit(1)).alias("rows"))
            overwrite_partitions(raw, file_rows, ["source_file"])
            merge_posts(spark, batch_df, state, columns)
        finally:
            batch_df.unpersist()

    stream = _source(spark, source, max_files_per_trigger).select(
        *columns, F.xxhash64("_metadata.file_path").alias("source_file")
    )
    finish(start_batches(stream, process, checkpoint, name))
    rows = read_output(spark, file_rows, FILE_ROWS_SCHEMA).groupBy("batch_id").agg(F.sum("rows").alias("rows"))
    stored = read_state(spark, state, columns)
    posts = spark.createDataFrame([], T.StructType([POSTS_SCHEMA[c] for c in columns])) if stored is None else stored
    distinct = posts.groupBy("batch_id").agg(F.count(F.lit(1)).alias("posts"))
    grid = batch_log.select("batch_id").distinct()
    result = grid.join(rows, "batch_id", "left").join(distinct, "batch_id", "left").select(
        "batch_id",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
    )
    overwrite_partitions(result, output)
    return read_output(spark, output, POST_COUNTS_SCHEMA)


def running_location_counts_job(
    spark: SparkSession, source: str, output: str, checkpoint: str, state: str | None = None, **kw
) -> DataFrame:
    """Running post counts per location along batch_id, kept across micro-batches.

    State is the merged posts plus a per-batch count table; each micro-batch
    recounts the batches it touched and rewrites the running counts from the
    earliest touched batch on. The count table has one row per batch and
    location, so reading it whole stays cheap.
    """
    state = state or f"{checkpoint.rstrip('/')}-state"
    counts_table = f"{state}-counts"

    def aggregate(posts: DataFrame, touched: list[int]) -> DataFrame:
        overwrite_partitions(batch_group_count(posts, ["location"]), counts_table)
        counts = read_output(spark, counts_table, LOCATION_COUNTS_SCHEMA)
        return running_from_counts(counts).filter(F.col("batch_id") >= min(touched))

    run_batch_aggregate(
        spark, source, output, checkpoint, state, aggregate,
        columns=["batch_id", "source_task", "id", "location"], **kw,
    )
    return read_output(spark, output, RUNNING_COUNTS_SCHEMA)


# --------------------------------------------------------------- row outputs


def run_rows(
    spark: SparkSession,
    stream: DataFrame,
    output: str,
    checkpoint: str,
    schema: T.StructType,
    name: str | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Append a stateless stream to the exactly-once file sink and read it back.

    With ``available_now=False`` it goes on until the stream is stopped.
    """
    finish(start_files(stream, output, checkpoint, name, available_now))
    return read_output(spark, output, schema)


def actor_filter(stream: DataFrame, handle: str) -> DataFrame:
    """Rows whose actor equals ``handle`` exactly; nulls drop out."""
    return stream.filter(F.col("actor") == F.lit(handle))


# ----------------------------------------------------------------- queries


def _folder_source(folder: str) -> str:
    return stream_path(folder)


def batch_location_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    out, ck, st = _paths(spark, "batch_location_counts", None, None, None)
    return location_counts_job(spark, _folder_source(folder), out, ck, st, width=5)


def location_counts_job_query(spark: SparkSession, folder: str) -> DataFrame:
    out, ck, st = _paths(spark, "location_counts_job", None, None, None)
    return location_counts_job(spark, _folder_source(folder), out, ck, st)


def batch_location_map_query(spark: SparkSession, folder: str) -> DataFrame:
    out, ck, st = _paths(spark, "batch_location_map", None, None, None)
    return location_count_map_job(spark, _folder_source(folder), out, ck, read_table(spark, folder, "batch_log"), st, width=5)


def location_count_map_job_query(spark: SparkSession, folder: str) -> DataFrame:
    out, ck, st = _paths(spark, "location_count_map_job", None, None, None)
    return location_count_map_job(spark, _folder_source(folder), out, ck, read_table(spark, folder, "batch_log"), st)


def hashtag_counts_per_batch_query(spark: SparkSession, folder: str) -> DataFrame:
    out, ck, st = _paths(spark, "hashtag_counts_per_batch", None, None, None)
    return hashtag_counts_job(spark, _folder_source(folder), out, ck, st)


def hourly_activity_query(spark: SparkSession, folder: str) -> DataFrame:
    out, ck, st = _paths(spark, "hourly_activity", None, None, None)
    return hourly_activity_job(spark, _folder_source(folder), out, ck, st)


def partition_location_maps_query(spark: SparkSession, folder: str) -> DataFrame:
    out, ck, st = _paths(spark, "partition_location_maps", None, None, None)
    return partition_maps_job(spark, _folder_source(folder), out, ck, read_table(spark, folder, "batch_log"), 6, st)


def batch_post_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    out, ck, st = _paths(spark, "batch_post_counts", None, None, None)
    return post_counts_job(spark, _folder_source(folder), out, ck, read_table(spark, folder, "batch_log"), st)


def cumulative_location_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    out, ck, st = _paths(spark, "cumulative_location_counts", None, None, None)
    return running_location_counts_job(spark, _folder_source(folder), out, ck, st)


ALL_POSTS_COLUMNS = ["batch_id", "id", "text", "actor", "location", "date"]


def stream_all_posts_query(spark: SparkSession, folder: str) -> DataFrame:
    out, ck, _ = _paths(spark, "stream_all_posts", None, None, None)
    stream = posts_stream(spark, _folder_source(folder)).select(*ALL_POSTS_COLUMNS)
    return run_rows(spark, stream, out, ck, stream.schema)


def stream_actor_posts_query(spark: SparkSession, folder: str, handle: str = "vorlak_quen") -> DataFrame:
    out, ck, _ = _paths(spark, "stream_actor_posts", None, None, None)
    stream = actor_filter(posts_stream(spark, _folder_source(folder)), handle).select("batch_id", "text", "actor")
    return run_rows(spark, stream, out, ck, stream.schema)


def stream_uppercase_text_query(spark: SparkSession, folder: str) -> DataFrame:
    out, ck, _ = _paths(spark, "stream_uppercase_text", None, None, None)
    stream = posts_stream(spark, _folder_source(folder)).select(
        "batch_id", "text", upper_full("text").alias("uppercased_text")
    )
    return run_rows(spark, stream, out, ck, stream.schema)


def _with_readers(spark: SparkSession, readers: int) -> SparkSession:
    """A session whose file source makes at least ``readers`` input splits per micro-batch."""
    return session_with(spark, {"spark.sql.files.minPartitionNum": str(int(readers))})


def parallel_actor_filter_query(spark: SparkSession, folder: str, handle: str = "vorlak_quen", readers: int = 5) -> DataFrame:
    """The one-actor filter in ``readers`` tasks, each of which filters the split it reads."""
    out, ck, _ = _paths(spark, "parallel_actor_filter", None, None, None)
    stream = posts_stream(_with_readers(spark, readers), _folder_source(folder))
    stream = actor_filter(stream, handle).select("batch_id", "text", "actor")
    return run_rows(spark, stream, out, ck, stream.schema)


def hash_partitioned_actor_filter_query(spark: SparkSession, folder: str, handle: str = "vorlak_quen", width: int = 5) -> DataFrame:
    out, ck, _ = _paths(spark, "hash_partitioned_actor_filter", None, None, None)
    stream = partition_by_key(posts_stream(spark, _folder_source(folder)), width, "actor")
    stream = tag_partition(actor_filter(stream, handle)).select("batch_id", "text", "actor", "partition_id")
    return run_rows(spark, stream, out, ck, stream.schema)


def rebalanced_actor_filter_query(spark: SparkSession, folder: str, handle: str = "vorlak_quen", width: int = 5) -> DataFrame:
    out, ck, _ = _paths(spark, "rebalanced_actor_filter", None, None, None)
    posts = posts_stream(_with_readers(spark, 1), _folder_source(folder), max_bytes_per_trigger=BYTES_PER_FIXED_WIDTH)
    stream = tag_partition(rebalance(posts, width))
    stream = actor_filter(stream, handle).select("batch_id", "text", "actor", "partition_id")
    return run_rows(spark, stream, out, ck, stream.schema)


def two_source_partitioned_filter_query(spark: SparkSession, folder: str, handle: str = "vorlak_quen", readers: int = 2, width: int = 5) -> DataFrame:
    out, ck, _ = _paths(spark, "two_source_partitioned_filter", None, None, None)
    stream = partition_by_key(posts_stream(_with_readers(spark, readers), _folder_source(folder)), width, "actor")
    stream = tag_partition(actor_filter(stream, handle)).select("actor", "text", "batch_id", "partition_id")
    return run_rows(spark, stream, out, ck, stream.schema)


def lookup_location_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    """Home locations joined onto the post stream from the static actor table."""
    out, ck, _ = _paths(spark, "lookup_location_stream", None, None, None)
    stream = posts_stream(spark, _folder_source(folder)).select("source_task", "id", "actor", "location")
    joined = with_home_location(stream, read_table(spark, folder, "actors"))
    joined = joined.select("source_task", "id", "actor", "location", "home_location")
    return run_rows(spark, joined, out, ck, joined.schema)


# ------------------------------------------------------------ statements

HOURLY_ACTIVITY_SQL = """
WITH p AS (SELECT DISTINCT * FROM posts)
SELECT date_trunc('hour', emitted_at) AS hour, location, count(*) AS posts, count(DISTINCT actor) AS actors
FROM p GROUP BY 1, 2
"""

ALL_POSTS_SQL = "SELECT batch_id, id, text, actor, location, date FROM posts"

ACTOR_POSTS_SQL = "SELECT batch_id, text, actor FROM posts WHERE actor = 'vorlak_quen'"

TWO_SOURCE_ACTOR_POSTS_SQL = "SELECT actor, text, batch_id FROM posts WHERE actor = 'vorlak_quen'"

# DuckDB maps 'ß' to 'ẞ'; the full mapping gives 'SS', so it is spelled out first.
UPPERCASE_TEXT_SQL = "SELECT batch_id, text, upper(replace(text, 'ß', 'ss')) AS uppercased_text FROM posts"

"""Delivery audits and row-level checks: chunk completeness, replays, late
rows, id gaps, deduplication, and the source's text and date formats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwise.functions.dates import format_12h, parse_12h
from batchwise.functions.text import java_trim
from batchwise.operators.posts import distinct_posts
from batchwise.plans.sql import DISTINCT_POSTS_CTE
from batchwise.sources.tables import read_table

CHUNK = ["batch_id", "source_task"]


def delivered_per_chunk(posts: DataFrame) -> DataFrame:
    """Delivered rows and distinct posts per chunk, in one two-level aggregate."""
    per_post = posts.groupBy(*CHUNK, "id").agg(F.count(F.lit(1)).alias("_copies"))
    return per_post.groupBy(*CHUNK).agg(
        F.sum("_copies").cast("bigint").alias("delivered_rows"),
        F.count(F.lit(1)).alias("distinct_posts"),
    )


def batch_completeness(batch_log: DataFrame, posts: DataFrame) -> DataFrame:
    """Per chunk in the log: attempts, reported rows, delivered posts, missing."""
    committed = F.col("status") == "committed"
    log = batch_log.groupBy(*CHUNK).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("status") == "failed", F.lit(1))).alias("failed_attempts"),
        F.max_by(F.when(committed, F.col("rows_emitted")), F.when(committed, F.col("attempt"))).alias(
            "rows_reported"
        ),
    )
    delivered = delivered_per_chunk(posts).select(*CHUNK, F.col("distinct_posts").alias("rows_delivered"))
    joined = log.join(delivered, CHUNK, "left").withColumn(
        "rows_delivered", F.coalesce("rows_delivered", F.lit(0)).cast("bigint")
    )
    return joined.select(
        *CHUNK,
        "attempts",
        "failed_attempts",
        F.col("rows_reported").cast("int"),
        "rows_delivered",
        (F.col("rows_reported") - F.col("rows_delivered")).cast("bigint").alias("missing"),
    )


def replayed_chunks(batch_log: DataFrame, posts: DataFrame) -> DataFrame:
    """Chunks with a failed attempt: attempts, delivered rows, distinct posts, copies."""
    failed = batch_log.groupBy(*CHUNK).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.col("status") == "failed").alias("_failed"),
    ).filter("_failed")
    joined = failed.join(delivered_per_chunk(posts), CHUNK, "left")
    rows = F.coalesce("delivered_rows", F.lit(0)).cast("bigint")
    distinct = F.coalesce("distinct_posts", F.lit(0)).cast("bigint")
    return joined.select(
        *CHUNK, "attempts", rows.alias("delivered_rows"), distinct.alias("distinct_posts"),
        (rows - distinct).alias("copies"),
    )


def late_posts(posts: DataFrame, batch_log: DataFrame) -> DataFrame:
    """Posts emitted before their chunk's first attempt opened, with how late."""
    opened = batch_log.groupBy(*CHUNK).agg(F.min("opened_at").alias("opened_at"))
    p = distinct_posts(posts, ["batch_id", "emitted_at"])
    late = p.join(opened, CHUNK, "inner").filter(F.col("emitted_at") < F.col("opened_at"))
    lateness = F.unix_micros("opened_at") - F.unix_micros("emitted_at")
    return late.select(*CHUNK, "id", "emitted_at", "opened_at", lateness.alias("lateness_us"))


def id_gaps(posts: DataFrame) -> DataFrame:
    """Per source task: largest id, distinct ids, and ids never delivered.

    Only ids of digits alone that fit a 64-bit integer count.
    """
    numeric = F.when(F.col("id").rlike(r"^[0-9]+\z"), F.col("id").try_cast("bigint"))
    per_task = posts.select("source_task", numeric.alias("n")).groupBy("source_task").agg(
        F.max("n").alias("max_id"), F.count_distinct("n").alias("distinct_ids")
    )
    return per_task.select(
        "source_task", "max_id", "distinct_ids", (F.col("max_id") - F.col("distinct_ids")).alias("missing")
    )


def trim_text(posts: DataFrame) -> DataFrame:
    return posts.select("source_task", "id", "text", java_trim("text").alias("trimmed_text"))


def format_dates(posts: DataFrame) -> DataFrame:
    p = distinct_posts(posts, ["date", "emitted_at"])
    formatted = format_12h("emitted_at")
    return p.select(
        "source_task", "id", formatted.alias("formatted"),
        F.when(F.col("date").isNotNull(), F.col("date") == formatted).alias("same"),
    )


def parse_dates(posts: DataFrame) -> DataFrame:
    p = distinct_posts(posts, ["date", "emitted_at"])
    parsed = parse_12h("date")
    return p.select(
        "source_task", "id", "date", parsed.alias("parsed_at"),
        (parsed == F.date_trunc("second", F.col("emitted_at"))).alias("consistent"),
    )


# ---------------------------------------------------------------- queries


def batch_completeness_query(spark: SparkSession, folder: str) -> DataFrame:
    return batch_completeness(read_table(spark, folder, "batch_log"), read_table(spark, folder, "posts"))


def replayed_chunks_query(spark: SparkSession, folder: str) -> DataFrame:
    return replayed_chunks(read_table(spark, folder, "batch_log"), read_table(spark, folder, "posts"))


def late_posts_query(spark: SparkSession, folder: str) -> DataFrame:
    return late_posts(read_table(spark, folder, "posts"), read_table(spark, folder, "batch_log"))


def id_gap_report_query(spark: SparkSession, folder: str) -> DataFrame:
    return id_gaps(read_table(spark, folder, "posts"))


def dedupe_replays_query(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_posts(read_table(spark, folder, "posts"))


def trim_text_query(spark: SparkSession, folder: str) -> DataFrame:
    return trim_text(read_table(spark, folder, "posts"))


def format_date_query(spark: SparkSession, folder: str) -> DataFrame:
    return format_dates(read_table(spark, folder, "posts"))


def parse_post_date_query(spark: SparkSession, folder: str) -> DataFrame:
    return parse_dates(read_table(spark, folder, "posts"))


# ------------------------------------------------------------ statements

BATCH_COMPLETENESS_SQL = """
WITH l AS (
  SELECT batch_id, source_task, count(*) AS attempts,
         count(*) FILTER (WHERE status = 'failed') AS failed_attempts,
         arg_max(rows_emitted, attempt) FILTER (WHERE status = 'committed') AS rows_reported
  FROM batch_log GROUP BY 1, 2),
d AS (SELECT batch_id, source_task, count(DISTINCT id) AS n FROM posts GROUP BY 1, 2)
SELECT l.batch_id, l.source_task, l.attempts, l.failed_attempts, l.rows_reported::INTEGER AS rows_reported,
       coalesce(d.n, 0) AS rows_delivered, l.rows_reported - coalesce(d.n, 0) AS missing
FROM l LEFT JOIN d USING (batch_id, source_task)
"""

REPLAYED_CHUNKS_SQL = """
WITH f AS (SELECT batch_id, source_task, count(*) AS attempts FROM batch_log GROUP BY 1, 2
           HAVING bool_or(status = 'failed')),
d AS (SELECT batch_id, source_task, count(*) AS r, count(DISTINCT id) AS n FROM posts GROUP BY 1, 2)
SELECT f.batch_id, f.source_task, f.attempts, coalesce(d.r, 0) AS delivered_rows,
       coalesce(d.n, 0) AS distinct_posts, coalesce(d.r, 0) - coalesce(d.n, 0) AS copies
FROM f LEFT JOIN d USING (batch_id, source_task)
"""

LATE_POSTS_SQL = f"""
WITH {DISTINCT_POSTS_CTE},
o AS (SELECT batch_id, source_task, min(opened_at) AS opened_at FROM batch_log GROUP BY 1, 2)
SELECT p.batch_id, p.source_task, p.id, p.emitted_at, o.opened_at,
       epoch_us(o.opened_at) - epoch_us(p.emitted_at) AS lateness_us
FROM p JOIN o USING (batch_id, source_task) WHERE p.emitted_at < o.opened_at
"""

ID_GAPS_SQL = """
WITH n AS (SELECT source_task, CASE WHEN regexp_full_match(id, '[0-9]+') THEN try_cast(id AS BIGINT) END AS n FROM posts),
t AS (SELECT source_task, max(n) AS max_id, count(DISTINCT n) AS distinct_ids FROM n GROUP BY 1)
SELECT source_task, max_id, distinct_ids, max_id - distinct_ids AS missing FROM t
"""

DEDUPE_REPLAYS_SQL = "SELECT DISTINCT * FROM posts"

POSTS_SQL = "SELECT * FROM posts"

TRIM_TEXT_SQL = """
SELECT source_task, id, text, regexp_replace(text, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS trimmed_text FROM posts
"""

FORMAT_DATES_SQL = f"""
WITH {DISTINCT_POSTS_CTE}
SELECT source_task, id, strftime(emitted_at, '%Y-%m-%d %I:%M:%S %p') AS formatted,
       date = strftime(emitted_at, '%Y-%m-%d %I:%M:%S %p') AS same
FROM p
"""

PARSE_DATES_SQL = f"""
WITH {DISTINCT_POSTS_CTE},
t AS (SELECT source_task, id, date, try_strptime(date, '%Y-%m-%d %I:%M:%S %p') AS parsed_at, emitted_at FROM p)
SELECT source_task, id, date, parsed_at, parsed_at = date_trunc('second', emitted_at) AS consistent FROM t
"""

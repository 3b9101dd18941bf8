"""Ingest with quarantine, and the pass-through tap, on small built rows."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from batchwise.sources.tables import POSTS_SCHEMA
from batchwise.streaming.files import QUARANTINE_SCHEMA, ingest, tap, validate
from batchwise.streaming.runner import read_output

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)

# Made-up posts for the test: one valid, one of each invalid kind, and a replayed copy.
ROWS = [
    (0, 0, "1", "hello #a", "ann", "Spain", "2026-03-02 12:00:00 AM", T0),
    (0, 0, "2", None, "ann", "Spain", "2026-03-02 12:00:01 AM", T0),
    (0, 0, "3", "x #b", None, "Spain", "2026-03-02 12:00:02 AM", T0),
    (0, 1, "1", "y #c", "ann", None, None, T0),
    (1, 1, "2", "z #d", "Ann", "Spain", "2026-03-02 12:00:03 AM", T0),
    (1, 1, "3", "w #e", "ann", "Spain", "2026-03-02 12:00:04 AM", T0),
]


def _write(rows, path):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    cols = list(zip(*rows))
    table = pa.table(
        {f.name: pa.array(list(c), type=t) for f, c, t in zip(
            POSTS_SCHEMA.fields, cols,
            [pa.int64(), pa.int32(), pa.string(), pa.string(), pa.string(), pa.string(), pa.string(), pa.timestamp("us")],
        )}
    )
    pq.write_table(table, path)


def test_ingest_quarantines_with_first_reason_and_is_idempotent(spark, scratch):
    src = os.path.join(scratch, "src")
    _write(ROWS, os.path.join(src, "part-0.parquet"))
    actors = spark.createDataFrame([("ann",)], "handle string")
    clean, quarantine, ck = (os.path.join(scratch, x) for x in ("clean", "quarantine", "ck"))
    ingest(spark, src, actors, clean, quarantine, ck)
    # The same chunk delivered again, and a rerun from a fresh checkpoint.
    _write(ROWS[:2], os.path.join(src, "part-1.parquet"))
    ingest(spark, src, actors, clean, quarantine, ck)
    out = ingest(spark, src, actors, clean, quarantine, os.path.join(scratch, "ck2"))
    assert sorted((r.source_task, r.id) for r in out.collect()) == [(0, "1"), (1, "3")]
    bad = {(r.source_task, r.id): r.reason for r in read_output(spark, quarantine, QUARANTINE_SCHEMA).collect()}
    assert bad == {(0, "2"): "null text", (0, "3"): "null actor", (1, "1"): "null date", (1, "2"): "unknown actor"}


def test_a_quarantined_post_stays_there_when_its_actor_appears(spark, scratch):
    src = os.path.join(scratch, "src")
    _write(ROWS, os.path.join(src, "part-0.parquet"))
    clean, quarantine = (os.path.join(scratch, x) for x in ("clean", "quarantine"))
    for known, ck in ((["ann"], "ck"), (["ann", "Ann"], "ck2")):
        actors = spark.createDataFrame([(a,) for a in known], "handle string")
        out = ingest(spark, src, actors, clean, quarantine, os.path.join(scratch, ck))
    assert out.count() + read_output(spark, quarantine, QUARANTINE_SCHEMA).count() == len(ROWS)


def test_posts_are_not_shuffled_to_look_up_their_authors(spark):
    actors = spark.range(20_000).selectExpr("concat('actor', id) as handle")
    posts = spark.createDataFrame([*ROWS, (1, 1, "4", "v", "actor7", None, "d", T0)], POSTS_SCHEMA)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        checked = validate(posts, actors)
        assert "Exchange hashpartitioning" not in checked._jdf.queryExecution().toString()
        assert [r.id for r in checked.where("reason is null").collect()] == ["4"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_tap_passes_rows_and_reports_per_batch(spark, scratch):
    src = os.path.join(scratch, "src")
    _write(ROWS, os.path.join(src, "part-0.parquet"))
    _write(ROWS[:2], os.path.join(src, "part-1.parquet"))
    rows, report, observed = tap(
        spark, src, os.path.join(scratch, "rows"), os.path.join(scratch, "report"), os.path.join(scratch, "ck"),
        max_files_per_trigger=1,
    )
    assert len(rows.collect()) == len(ROWS) + 2
    assert {r.batch_id: r.rows for r in report.collect()} == {0: 6, 1: 2}
    assert {r._0: r.rows for r in observed.toDF("_0", "rows").collect()} == {0: 6, 1: 2}

"""Several sinks fed by one read of a stream. All posts here are made up for the tests."""

import os

import pytest

from batchwise.plans.counts import location_counts
from batchwise.plans.hashtags import hashtag_counts
from batchwise.sources.stream import posts_stream, stream_path
from batchwise.sources.tables import POSTS_SCHEMA, read_table
from batchwise.streaming.__main__ import main
from batchwise.streaming.jobs import HASHTAG_COUNTS_SCHEMA, LOCATION_COUNTS_SCHEMA
from batchwise.streaming.publish import BATCH_TABLE_SIZES_SQL, batch_table_sinks, posts_of_touched_batches, publish_batch_tables_query
from batchwise.streaming.runner import finish, read_output
from batchwise.streaming.sinks import start_sinks
from tests.conftest import duck
from tests.helpers import bag


def _posts(spark, *posts):
    rows = [(batch, 0, str(number), text, "ann", location, None, None) for batch, number, location, text in posts]
    return spark.createDataFrame(rows, POSTS_SCHEMA)


def test_a_rerun_after_a_failure_repeats_no_finished_sink(spark, scratch):
    source, calls, broken = os.path.join(scratch, "src"), [], [True]
    _posts(spark, (0, 1, "Oslo", "a"), (0, 2, "Rome", "b")).write.parquet(source)

    def sink(name):
        def write(rows, epoch_id):
            calls.append((name, epoch_id, rows.count()))
            if name == "second" and broken[0]:
                raise ValueError("the second sink is out of order")

        return write

    def run():
        sinks = {name: sink(name) for name in ("first", "second", "third")}
        finish(start_sinks(posts_stream(spark, source), sinks, f"{scratch}/ck"))

    with pytest.raises(Exception, match="out of order"):
        run()
    assert calls == [("first", 0, 2), ("second", 0, 2)]
    broken[0] = False
    run()
    assert calls[2:] == [("second", 0, 2), ("third", 0, 2)]
    _posts(spark, (1, 3, "Oslo", "c")).write.mode("append").parquet(source)
    run()
    assert calls[4:] == [(name, 1, 1) for name in ("first", "second", "third")]


def test_tables_stay_in_step_through_failures_replays_and_late_chunks(spark, scratch):
    source, tables = os.path.join(scratch, "src"), [f"{scratch}/{t}" for t in ("posts", "locations", "hashtags")]
    first = [(0, 1, "Oslo", "x #tea #tea"), (0, 2, None, "y"), (1, 3, "Oslo", "#Tea #ten")]
    arrivals = [first, [(0, 1, "Oslo", "x #tea #tea"), (0, 4, "Rome", "#tea")], [(2, 5, "Rome", None), first[2]]]
    for i, posts in enumerate(arrivals):
        _posts(spark, *posts).coalesce(1).write.mode("append").parquet(source)
        for broken in ("locations", "hashtags", None) if i else (None,):
            sinks = batch_table_sinks(*tables)
            if broken:
                # The sink writes its table and fails before that is on record.
                write = sinks[broken]
                sinks[broken] = lambda rows, epoch_id, write=write: (write(rows, epoch_id), 1 / 0)
            query = start_sinks(
                posts_stream(spark, source), sinks, f"{scratch}/ck",
                prepare=lambda rows: posts_of_touched_batches(rows, tables[0]),
            )
            if broken:
                with pytest.raises(Exception, match="division by zero"):
                    finish(query)
            else:
                finish(query)
    all_posts = spark.read.schema(POSTS_SCHEMA).parquet(source)
    assert bag(read_output(spark, tables[0], POSTS_SCHEMA).collect()) == bag(all_posts.distinct().collect())
    assert bag(read_output(spark, tables[1], LOCATION_COUNTS_SCHEMA).collect()) == bag(location_counts(all_posts).collect())
    assert bag(read_output(spark, tables[2], HASHTAG_COUNTS_SCHEMA).collect()) == bag(hashtag_counts(all_posts).collect())


def test_table_sizes_equal_the_statement(spark, tiny):
    expected = duck(tiny).execute(BATCH_TABLE_SIZES_SQL).fetchall()
    assert bag(publish_batch_tables_query(spark, tiny).collect()) == bag(expected)


def test_the_tables_are_filled_by_a_program(spark, tiny, scratch):
    outputs = ["--posts-output", f"{scratch}/p", "--output", f"{scratch}/l", "--hashtags-output", f"{scratch}/h"]
    assert main(["batch-tables", "--source", stream_path(tiny), *outputs, "--checkpoint", f"{scratch}/ck"]) == 0
    posts = read_table(spark, tiny, "posts").select("source_task", "id").distinct()
    assert spark.read.parquet(f"{scratch}/p").count() == posts.count()

"""Where streams read from: the post table alone, touched state folders, the generator.
All posts here are made up for the tests."""

import os

from batchwise.plans.counts import cumulative_location_counts
from batchwise.plans.generation import generate_posts
from batchwise.sources.numbered_rows import numbered_rows
from batchwise.sources.stream import posts_stream, stream_path
from batchwise.sources.tables import POSTS_SCHEMA, read_table
from batchwise.streaming.__main__ import main
from batchwise.streaming.generator import (
    GENERATED_SCHEMA,
    finish_all,
    generated_counts_job,
    generated_posts,
    generated_posts_stream,
)
from batchwise.streaming.jobs import actor_filter, partition_maps_job, run_rows, running_location_counts_job
from batchwise.streaming.runner import read_output, start_batches
from batchwise.streaming.state import append_state, read_state
from tests.helpers import bag


def frame(spark, *posts):
    rows = [(batch, 0, str(number), "hello", "ann", location, None, None) for batch, number, location in posts]
    return spark.createDataFrame(rows, POSTS_SCHEMA)


def test_stream_leaves_out_tables_with_longer_names(spark, scratch):
    for name, number in (("posts.parquet", 1), ("posts.parquet.old", 2)):
        frame(spark, (0, number, "Oslo")).write.parquet(os.path.join(scratch, name))
    stream = posts_stream(spark, stream_path(scratch)).select("id")
    rows = run_rows(spark, stream, f"{scratch}/out", f"{scratch}/ck", stream.schema)
    assert [r.id for r in rows.collect()] == ["1"]


def test_state_reads_only_the_folders_of_touched_batches(spark, scratch):
    table = os.path.join(scratch, "state")
    assert read_state(spark, table, batch_ids=[3]) is None
    append_state(frame(spark, (3, 1, "Oslo"), (4, 2, "Oslo"), (40, 3, "Rome")), table)
    assert read_state(spark, table, batch_ids=[90]) is None
    found = read_state(spark, table, batch_ids=[3, 90])
    assert [r.id for r in found.collect()] == ["1"]
    assert all("state_block=0" in path for path in found.inputFiles())
    assert read_state(spark, table).count() == 3


def test_running_counts_and_partition_maps_over_several_starts(spark, scratch):
    src = os.path.join(scratch, "src")
    log = spark.createDataFrame([(b,) for b in range(5)], "batch_id bigint")
    arrivals = [
        [(0, 1, "Oslo"), (0, 2, "Rome")],
        [(3, 3, "Oslo"), (0, 1, "Oslo")],
        [(1, 4, "Oslo"), (3, 5, None)],
    ]
    for posts in arrivals:
        frame(spark, *posts).coalesce(1).write.mode("append").parquet(src)
        running = running_location_counts_job(spark, src, f"{scratch}/running", f"{scratch}/running-ck")
        maps = partition_maps_job(spark, src, f"{scratch}/maps", f"{scratch}/maps-ck", log, partitions=2)
    assert bag(running.collect()) == bag(cumulative_location_counts(spark.read.parquet(src)).collect())
    totals = {}
    rows = maps.collect()
    for row in rows:
        for location, n in row.aggregated_result.items():
            totals[row.batch_id, location] = totals.get((row.batch_id, location), 0) + n
    assert totals == {(0, "Oslo"): 1, (0, "Rome"): 1, (1, "Oslo"): 1, (3, "Oslo"): 1}
    assert sorted((r.batch_id, r.partition_id) for r in rows) == [(b, p) for b in range(5) for p in range(2)]


def _generator_tables(spark, folder):
    return [read_table(spark, folder, t) for t in ("actors", "interests", "subjects", "sentences")]


def test_a_filter_runs_on_the_generator_stream(spark, tiny, scratch):
    tables = _generator_tables(spark, tiny)
    expected = generate_posts(spark, *tables, n=60)
    handle = expected.first().actor
    stream = actor_filter(generated_posts(spark, *tables, rows_per_trigger=60), handle)
    rows = run_rows(spark, stream, f"{scratch}/out", f"{scratch}/ck", stream.schema)
    assert bag(rows.collect()) == bag(actor_filter(expected, handle).collect())


def test_row_numbers_come_in_many_micro_batches_and_go_on_after_a_stop(spark, scratch):
    seen = []

    def process(rows, epoch_id):
        seen.append(sorted(r.k for r in rows.collect()))

    for n in (250, 250, 3300):
        query = start_batches(numbered_rows(spark, 1000, n, partitions=3), process, f"{scratch}/ck", available_now=False)
        finish_all(query, n)
    assert [(rows[0], rows[-1]) for rows in seen] == [(0, 249), (250, 999), (1000, 1999), (2000, 2999), (3000, 3299)]
    assert sum(seen, []) == list(range(3300))


def test_generated_posts_are_the_same_as_from_the_bounded_generator(spark, tiny, scratch):
    tables = _generator_tables(spark, tiny)
    for n in (70, 460):
        posts = generated_posts_stream(spark, *tables, f"{scratch}/posts", f"{scratch}/ck", n, rows_per_trigger=200)
        assert bag(posts.collect()) == bag(generate_posts(spark, *tables, n=n).collect())


def test_a_continued_run_stores_and_counts_all_posts_once(spark, tiny, scratch):
    tables, paths = _generator_tables(spark, tiny), [f"{scratch}/{name}" for name in ("posts", "counts", "ck")]
    for n in (250, 60_000):
        counts = generated_counts_job(spark, *tables, *paths, n=n)
        expected = generate_posts(spark, *tables, n=n, batch_size=100)
        stored = read_output(spark, paths[0], GENERATED_SCHEMA)
        assert stored.count() == n and stored.exceptAll(expected).isEmpty()
        per_batch = expected.groupBy("batch_id", "location").count()
        assert bag(counts.collect()) == bag(per_batch.collect())


def test_the_generator_starts_as_a_program(spark, tiny, scratch):
    posts, counts = os.path.join(scratch, "posts"), os.path.join(scratch, "counts")
    options = ["--posts-output", posts, "--output", counts, "--checkpoint", os.path.join(scratch, "ck"), "--n", "250"]
    assert main(["generated-counts", "--tables", tiny, *options]) == 0
    assert spark.read.parquet(posts).count() == 250
    assert spark.read.parquet(counts).groupBy().sum("count").first()[0] == 250

"""Streams over at least three batches equal the table results, also after a
stop and a restart from the checkpoint, and replays add nothing."""

import glob
import os
import shutil

from pyspark.sql import functions as F

from batchwise.plans.counts import location_counts, location_map
from batchwise.sources.tables import read_table
from batchwise.streaming.files import write_batch_files
from batchwise.streaming.jobs import location_count_map_job, location_counts_job, run_rows, actor_filter
from batchwise.sources.stream import posts_stream
from tests.helpers import bag


def _batch_files(spark, folder, scratch):
    posts = read_table(spark, folder, "posts")
    root = os.path.join(scratch, "batches")
    write_batch_files(spark, posts, root)
    dirs = sorted(glob.glob(os.path.join(root, "batch_id=*")), key=lambda d: int(d.split("=")[1]))
    return posts, dirs


def _arrive(dirs, src):
    for d in dirs:
        shutil.copytree(d, os.path.join(src, os.path.basename(d)), dirs_exist_ok=True)


def test_batch_files_hold_each_post_once_in_its_folder(spark, tiny, scratch):
    posts, dirs = _batch_files(spark, tiny, scratch)
    assert len(dirs) == posts.select("batch_id").distinct().count()
    written = spark.read.parquet(os.path.join(scratch, "batches")).count()
    assert written == posts.dropDuplicates(["source_task", "id"]).count()
    again = write_batch_files(spark, posts, os.path.join(scratch, "batches"))
    assert again.count() == written


def test_counts_stream_resumes_without_loss_or_repeat(spark, tiny, scratch):
    posts, dirs = _batch_files(spark, tiny, scratch)
    src, out, ck = (os.path.join(scratch, x) for x in ("src", "out", "ck"))
    os.makedirs(src)
    half = len(dirs) // 2
    _arrive(dirs[:half], src)
    location_counts_job(spark, src, out, ck, max_files_per_trigger=1)
    # A replayed chunk: a second copy of an already processed batch arrives late.
    replay = dirs[half - 1]
    copy_dir = os.path.join(src, os.path.basename(replay))
    for f in glob.glob(os.path.join(replay, "*.parquet")):
        shutil.copy(f, os.path.join(copy_dir, "replay-" + os.path.basename(f)))
    _arrive(dirs[half:], src)
    result = location_counts_job(spark, src, out, ck, max_files_per_trigger=3)
    assert bag(result.collect()) == bag(location_counts(posts).collect())


def test_map_stream_emits_empty_maps_and_matches_table(spark, tiny, scratch):
    posts, dirs = _batch_files(spark, tiny, scratch)
    log = read_table(spark, tiny, "batch_log")
    # A logged batch that delivered nothing.
    log = log.unionByName(log.limit(1).withColumn("batch_id", F.lit(10_000).cast("bigint")))
    src, out, ck = (os.path.join(scratch, x) for x in ("src", "out", "ck"))
    os.makedirs(src)
    _arrive(dirs[:3], src)
    location_count_map_job(spark, src, out, ck, log, max_files_per_trigger=1)
    _arrive(dirs[3:], src)
    result = location_count_map_job(spark, src, out, ck, log, max_files_per_trigger=5)
    expected = location_map(posts, log)
    assert bag(result.collect()) == bag(expected.collect())
    assert {r.batch_id: r.location_counts for r in result.collect()}[10_000] == {}


def test_row_stream_equals_filter_and_restarts(spark, tiny, scratch):
    posts, dirs = _batch_files(spark, tiny, scratch)
    src, out, ck = (os.path.join(scratch, x) for x in ("src", "out", "ck"))
    os.makedirs(src)
    _arrive(dirs[:2], src)

    def run():
        stream = actor_filter(posts_stream(spark, src, 1), "vorlak_quen").select("batch_id", "text", "actor")
        return run_rows(spark, stream, out, ck, stream.schema)

    run()
    _arrive(dirs[2:], src)
    result = run()
    expected = actor_filter(posts.dropDuplicates(["source_task", "id"]), "vorlak_quen").select("batch_id", "text", "actor")
    assert bag(result.collect()) == bag(expected.collect())


def test_hashtag_stream_keeps_tags_as_state_and_resumes(spark, tiny, scratch):
    from batchwise.plans.hashtags import hashtag_counts
    from batchwise.streaming.jobs import hashtag_counts_job

    posts, dirs = _batch_files(spark, tiny, scratch)
    src, out, ck = (os.path.join(scratch, x) for x in ("src", "out", "ck"))
    os.makedirs(src)
    _arrive(dirs[:4], src)
    hashtag_counts_job(spark, src, out, ck, max_files_per_trigger=2)
    _arrive(dirs[4:], src)
    result = hashtag_counts_job(spark, src, out, ck, max_files_per_trigger=4)
    assert bag(result.collect()) == bag(hashtag_counts(posts).collect())


def test_jobs_start_as_programs(spark, tiny, scratch):
    from batchwise.plans.counts import location_counts as table_counts
    from batchwise.sources.tables import table_path
    from batchwise.streaming.__main__ import main

    posts, dirs = _batch_files(spark, tiny, scratch)
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    _arrive(dirs, src)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    assert main(["location-counts", "--source", src, "--output", out, "--checkpoint", ck]) == 0
    assert main(["location-counts", "--source", src, "--output", out, "--checkpoint", ck]) == 0
    result = spark.read.parquet(out).select("batch_id", "location", "count")
    assert bag(result.collect()) == bag(table_counts(posts).collect())
    maps_out = os.path.join(scratch, "maps")
    args = ["location-count-map", "--batch-log", table_path(tiny, "batch_log"), "--source", src,
            "--output", maps_out, "--checkpoint", os.path.join(scratch, "ck2")]
    assert main(args) == 0
    assert spark.read.parquet(maps_out).count() == spark.read.parquet(table_path(tiny, "batch_log")).select("batch_id").distinct().count()

"""Run a per-batch job or the post generator as a program.

    python -m batchwise.streaming location-counts \\
        --source /landing/posts --output /tables/location_counts --checkpoint /checkpoints/location_counts
    python -m batchwise.streaming location-count-map --batch-log /tables/batch_log.parquet \\
        --source /landing/posts --output /tables/location_maps --checkpoint /checkpoints/location_maps
    python -m batchwise.streaming generated-counts --tables /tables --n 100000 \\
        --posts-output /tables/generated --output /tables/generated_counts --checkpoint /checkpoints/generated
    python -m batchwise.streaming batch-tables --source /landing/posts --posts-output /tables/posts \\
        --output /tables/location_counts --hashtags-output /tables/hashtag_counts --checkpoint /checkpoints/tables

A location job takes what has arrived under ``--source`` and stops (``--continuous``
keeps it running). Stopping and starting again with the same checkpoint
resumes at the next unfinished micro-batch; each batch's rows are replaced,
never added twice. ``generated-counts`` generates posts from the tables under
``--tables``, stores and counts them; without ``--n`` it runs until stopped.
``batch-tables`` keeps three tables in step from one read: each post once, and
the counts per location and per hashtag of each batch.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from batchwise.session import recommended_conf
from batchwise.sources.tables import BATCH_LOG_SCHEMA, read_table
from batchwise.streaming.generator import generated_counts_job
from batchwise.streaming.jobs import location_count_map_job, location_counts_job
from batchwise.streaming.publish import publish_batch_tables


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m batchwise.streaming", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("location-counts", "location-count-map"):
        job = sub.add_parser(name)
        job.add_argument("--source", required=True, help="folder (or glob) where post files arrive")
        job.add_argument("--output", required=True, help="output table, partitioned by batch_id")
        job.add_argument("--checkpoint", required=True, help="checkpoint folder of this job")
        job.add_argument("--state", help="state table (default: next to the checkpoint)")
        job.add_argument("--max-files-per-trigger", type=int)
        job.add_argument("--width", type=int, default=5, help="shuffle partitions of each batch's aggregate")
        job.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
        if name == "location-count-map":
            job.add_argument("--batch-log", required=True, help="the batch log table, which lists every batch")
    job = sub.add_parser("batch-tables")
    job.add_argument("--source", required=True, help="folder (or glob) where post files arrive")
    job.add_argument("--posts-output", required=True, help="output table of the posts, each once")
    job.add_argument("--output", required=True, help="output table of the counts per location")
    job.add_argument("--hashtags-output", required=True, help="output table of the counts per hashtag")
    job.add_argument("--checkpoint", required=True, help="checkpoint folder of this job")
    job.add_argument("--max-files-per-trigger", type=int)
    job.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
    job = sub.add_parser("generated-counts")
    job.add_argument("--tables", required=True, help="folder of actors, interests, subjects and sentences")
    job.add_argument("--posts-output", required=True, help="output table of the posts")
    job.add_argument("--output", required=True, help="output table of the counts")
    job.add_argument("--checkpoint", required=True, help="checkpoint folder of this job")
    job.add_argument("--n", type=int, help="posts to generate (default: until stopped)")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    builder = SparkSession.builder.appName(f"batchwise-{args.job}")
    for key, value in recommended_conf().items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if args.job == "generated-counts":
        tables = [read_table(spark, args.tables, t) for t in ("actors", "interests", "subjects", "sentences")]
        result = generated_counts_job(spark, *tables, args.posts_output, args.output, args.checkpoint, n=args.n)
        print(f"{args.job}: {result.count()} rows in {args.output}")
        return 0
    if args.job == "batch-tables":
        result = publish_batch_tables(
            spark, args.source, args.posts_output, args.output, args.hashtags_output, args.checkpoint,
            args.max_files_per_trigger, available_now=not args.continuous,
        )
        print(f"{args.job}: {result.count()} batches")
        return 0
    options = dict(
        state=args.state,
        max_files_per_trigger=args.max_files_per_trigger,
        width=args.width,
        available_now=not args.continuous,
    )
    if args.job == "location-counts":
        result = location_counts_job(spark, args.source, args.output, args.checkpoint, **options)
    else:
        batch_log = spark.read.schema(BATCH_LOG_SCHEMA).parquet(args.batch_log)
        result = location_count_map_job(spark, args.source, args.output, args.checkpoint, batch_log, **options)
    if args.continuous:
        spark.streams.awaitAnyTermination()
    else:
        print(f"{args.job}: {result.count()} rows in {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())

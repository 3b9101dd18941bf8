"""Structured Streaming jobs over the post stream.

Results are scoped by the rows' own ``batch_id``. Stateless row outputs go to
Spark's exactly-once file sink. Per-batch aggregates run inside
``foreachBatch``: each micro-batch merges its posts into a deduplicated table
partitioned by ``batch_id`` (the job's state, on shared storage), recomputes
the batches it touched, and overwrites only their partitions, so a rerun or a
replayed chunk replaces rows instead of adding them.
"""

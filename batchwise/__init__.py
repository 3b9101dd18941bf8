"""batchwise: batch-scoped analytics over micro-batched post streams, on Spark.

Every operator is a ``DataFrame -> DataFrame`` function written once over a
``batch_id`` column, so the same code serves a stored table and a Structured
Streaming micro-batch (see :mod:`batchwise.streaming`).
"""

__version__ = "0.1.0"

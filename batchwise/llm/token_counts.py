"""Token totals by source, language and tokenizer version, kept up by deltas.

Each batch of changes becomes a small table of signed sums: inserted documents
count +1 and their tokens, deleted ones -1 and minus their tokens, revised
ones 0 and the change of their count. A batch's sums replace whatever the same
batch committed before, so committing it again changes nothing. Totals add up
the sums of all batches and never read a document again.

Each try of a batch writes files of its own, and one row in a log then makes
them count. A try that fails in between leaves the earlier sums in force.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchwise.llm.bpe import VOCABULARY, loaded, vocabulary_path
from batchwise.llm.shared import read, staged, text_slices
from batchwise.session import fresh_path
from batchwise.streaming.runner import read_output

KEYS = ["source", "lang", "tokenizer"]
SUMS = "source string, lang string, tokenizer string, documents bigint, tokens bigint, batch bigint, try string"
#: One row per commit: which try of a batch counts from then on.
LOG = T.StructType(
    [T.StructField("number", T.LongType()), T.StructField("batch", T.LongType()), T.StructField("try", T.StringType())]
)
#: UTF-8 bytes per token, roughly: for totals that can't wait for the tokenizer.
BYTES_PER_TOKEN = 4


def count_tokens(docs: DataFrame, vocabulary: str, version: str) -> DataFrame:
    """Count each document's tokens: ``doc_id``, ``source``, ``lang``, ``tokenizer``,
    ``n_tokens``, ``estimate`` (of that number, from the text's size) and
    ``text_key``, a hash of the text. Null texts have no tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(vocabulary)
        for rows, texts in text_slices(batches):
            counts = pa.array([len(x) // 4 for x in bpe.encode(texts)], pa.int64())
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], counts], names=[*rows.schema.names[:-1], "n_tokens"])

    key = F.sha2("text", 256).alias("text_key")
    source = docs.select("doc_id", "source", "lang", key, estimated_tokens().alias("estimate"), "text")
    counted = source.mapInArrow(
        run, "doc_id bigint, source string, lang string, text_key string, estimate bigint, n_tokens bigint"
    )
    return counted.select(
        "doc_id", "source", "lang", F.lit(version).alias("tokenizer"), "n_tokens", "estimate", "text_key"
    )


def estimated_tokens() -> Column:
    """About how many tokens ``text`` has, by its size."""
    return F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / BYTES_PER_TOKEN)


class TokenRollup:
    """Additive totals in a folder: signed sums per batch and a log of commits.

    One writer at a time may commit.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def commit(self, batch: int, changes: DataFrame) -> None:
        """Store the sums of one batch of changes, in place of an earlier try.

        ``changes`` has the columns of ``KEYS``, ``n_tokens`` (null for a
        deleted document) and ``old_tokens`` (null for a new one). A revision
        that moves a document to another source is a delete and an insert.
        """
        new, old = F.col("n_tokens"), F.col("old_tokens")
        sums = changes.groupBy(*KEYS).agg(
            F.sum(new.isNotNull().cast("bigint") - old.isNotNull().cast("bigint")).alias("documents"),
            F.sum(F.coalesce(new, F.lit(0)) - F.coalesce(old, F.lit(0))).alias("tokens"),
        )
        name = uuid.uuid4().hex
        sums.write.parquet(f"{self.path}/sums/batch={int(batch)}/try={name}")
        last = self._log().agg(F.max("number")).first()[0] or 0
        entry = self.spark.createDataFrame([(last + 1, int(batch), name)], LOG)
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def _log(self) -> DataFrame:
        return read_output(self.spark, f"{self.path}/log", LOG)

    def totals(self) -> DataFrame:
        """``documents`` and ``tokens`` per key over all batches; emptied keys are left out."""
        valid = self._log().groupBy("batch").agg(F.max_by("try", "number").alias("try"))
        sums = self.spark.read.schema(SUMS).parquet(f"{self.path}/sums")
        added = sums.join(valid, ["batch", "try"]).groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return added.where("documents <> 0 or tokens <> 0")


def inserts(counted: DataFrame) -> DataFrame:
    return counted.withColumn("old_tokens", F.lit(None).cast("bigint"))


def revisions(counted: DataFrame) -> DataFrame:
    """Changes that put the true counts in place of the estimates."""
    return counted.withColumnRenamed("estimate", "old_tokens")


def deletes(counted: DataFrame) -> DataFrame:
    return counted.withColumnRenamed("n_tokens", "old_tokens").withColumn("n_tokens", F.lit(None).cast("bigint"))


def repeated_texts(counted: DataFrame) -> DataFrame:
    """The rows whose text an earlier id has too; null texts are no repeats."""
    first = counted.where("text_key is not null").groupBy("text_key").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")
    )
    return counted.join(first.where("n > 1"), "text_key").where("doc_id > first_id").select(*counted.columns)


def token_totals_query(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens that remain after exact copies are withdrawn.

    The first batch inserts every document with an estimate, so that totals are
    there at once. The second revises them by the tokenizer's counts, and the
    third deletes the copies.
    """
    docs = read(spark, folder, "documents")
    rollup = TokenRollup(spark, fresh_path(spark, "token-totals"))
    rollup.commit(1, inserts(docs.withColumns({"tokenizer": F.lit(VOCABULARY), "n_tokens": estimated_tokens()})))
    counted = staged(count_tokens(docs, vocabulary_path(), VOCABULARY), "token-counts")
    rollup.commit(2, revisions(counted))
    rollup.commit(3, deletes(repeated_texts(counted)))
    return rollup.totals()

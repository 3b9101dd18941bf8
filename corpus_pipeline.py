"""The corpus pipeline: from raw documents to token ids, stage by stage.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns a DataFrame. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchwise.llm.bpe import encode_texts, vocabulary_path
from batchwise.llm.mixing import mix, repetition_rates
from batchwise.llm.near_copies import drop_near_copies
from batchwise.llm.pii import mask, train
from batchwise.llm.quality import fit, keep_good
from batchwise.llm.shared import read, staged


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good(docs, fit(docs, read(spark, sf_dir, "labels")))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask emails, IP addresses, card and phone numbers."""
    return mask(docs, train(docs))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents until sources have their target weights, in random order."""
    return mix(docs, staged(repetition_rates(docs), "repetition-rates")).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace texts by token ids."""
    return encode_texts(docs, vocabulary_path())


STAGES = [
    ("quality", quality),
    ("near_copies", near_copies),
    ("personal_data", personal_data),
    ("source_mix", source_mix),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs

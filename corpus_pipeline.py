"""Turns raw documents into token sequences for language-model training.

Each stage takes ``(spark, docs, base)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. All stages but
the last return the columns of ``documents``; ``base`` is the folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyglow.llm import benchmark_spans, bpe, line_dedup, quality_rules, simhash
from skyglow.llm.common import read_table, stored


def _with_length(before: DataFrame, after: DataFrame) -> DataFrame:
    """``after`` with ``n_chars``, where the table has it, made to fit the changed text."""
    if "n_chars" not in before.columns:
        return after
    return after.withColumn("n_chars", F.length("text").cast(before.schema["n_chars"].dataType))


def reject_low_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop the documents that the fixed or the learned quality rules reject."""
    return quality_rules.keep_good(docs, read_table(spark, base, "labels"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep each widely shared line in one document only."""
    return _with_length(docs, line_dedup.drop_shared_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut benchmark passages out of all documents."""
    return _with_length(docs, benchmark_spans.remove_benchmark_spans(docs, read_table(spark, base, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Add each document's token ids, with digests of them and of the text they decode to."""
    return bpe.encoded(docs, bpe.vocabulary_path())


STAGES = [
    ("quality rules", reject_low_quality),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_text),
    ("token encoding", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the ``documents`` table of ``base``."""
    docs = read_table(spark, base, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, base), "corpus-stage")
    return docs

"""From raw documents to training tokens: filter, deduplicate, clean, encode.

Every stage takes the columns of documents, and all but the last return them.
Any column may be null, texts may be empty or of any length, and a table without
rows gives one without rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.llm import decontamination, near_duplicates, pii, quality, sentencepiece
from sensorlake.llm.common import read, written


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject.

    A null text is judged as an empty one; equal rows share one verdict.
    """
    return quality.keep_good(spark, docs, data_dir)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies.

    Texts without words are copies of nothing and stay.  Of rows with one id
    one stays; rows without an id all stay.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item; those without words hold none."""
    return decontamination.decontaminate(docs, read(spark, data_dir, "benchmark", "item_id", "text"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put surrogates in place of personal data; n_chars follows the new text.

    All rows stay.  A null text stays null, with a null length.
    """
    return pii.with_lengths(pii.pseudonymize(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as piece ids; a null or empty text has none, repeated rows all stay."""
    return sentencepiece.tokenize(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, each reading what the last wrote."""
    docs = read(spark, data_dir, "documents", "*")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs

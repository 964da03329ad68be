"""From raw documents to packed training sequences.

The stages run in order, each on all documents that the one before kept: unknown
languages go, low-quality documents and repeated lines go, one document of each group
of near copies stays, personal data is replaced, and the rest is tokenised and packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from seriesmart.llm import disclosure, language, line_quality, sequence_packing, simhash_groups
from seriesmart.llm.storage import saved


def known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return language.in_known_language(docs, language.fit_word_chain(language.sample_windows(docs)))


def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return line_quality.clean_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return simhash_groups.first_of_groups(docs)


def private_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return disclosure.without_personal_data(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return sequence_packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_languages),
    ("quality", good_documents),
    ("near_copies", distinct_documents),
    ("personal_data", private_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the stages to the table ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, source_dir))
    return docs

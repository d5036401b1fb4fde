"""Prepare a table of documents for language-model training.

Each stage takes the documents that the stage before kept, and its result is
written as Parquet in the shared checkpoint folder and read again, so a lost
executor costs one stage at most. All stages but the last return the columns of
``documents``; the last adds the token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from courtline.llm.byte_bpe import RANK_FILE, encode_texts, read_ranks
from courtline.llm.decontaminate import without_benchmark
from courtline.llm.exact_dedup import without_copies
from courtline.llm.language_id import in_a_language
from courtline.llm.near_dedup import without_near_copies
from courtline.sources.tables import read_table
from courtline.workspace import RoundState


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in some language; those without one go."""
    return in_a_language(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_copies(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the table ``benchmark`` in ``folder``."""
    return without_benchmark(docs, read_table(spark, folder, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their token ids and the bytes that these decode to."""
    return encode_texts(docs, read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)), decode=True)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    state, docs = RoundState(spark, "corpus"), read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = state.keep(name, stage(spark, docs, folder))
    return docs

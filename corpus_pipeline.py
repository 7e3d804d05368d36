"""The corpus pipeline: from raw documents to clean, tokenised training data.

Each stage takes (spark, docs, tables_root) and works on all documents that the stage before it
kept. Stages before the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from syncwright.llm import bpe, contamination, language, line_dedup, near_duplicates
from syncwright.llm.frames import stored


def identify_language(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Keep documents whose language is clear, judged by dictionaries from the labelled ones."""
    return language.keep_identified(docs, language.train_dictionaries(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Remove lines that repeat an earlier one, and documents of which nothing remains."""
    return line_dedup.without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Remove documents that share a passage with the benchmark."""
    return contamination.without_contaminated(docs, spark.read.parquet(f"{tables_root}/benchmark.parquet"))


def tokenise(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Add each text's token ids and the text decoded from them."""
    return bpe.with_round_trip(docs, bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


STAGES = [
    ("language_identification", identify_language),
    ("line_deduplication", drop_repeated_lines),
    ("near_deduplication", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("tokenisation", tokenise),
]


def run(spark: SparkSession, tables_root: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written and read by the next."""
    docs = spark.read.parquet(f"{tables_root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_root), name)
    return docs

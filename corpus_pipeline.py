"""From documents to token files: the steps that prepare a corpus for training.

Each step gets the documents that the one before it kept, and is written as
Parquet before the next begins, so a lost executor never costs more than a part
of one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import leaks, mixing, near_copies, quality, token_files
from orderlens.llm.text import documents, stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return quality.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return near_copies.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return leaks.without_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixing.take_mix(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return token_files.tokenize(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all steps to the table ``documents``; what the last one returns tells what the token files hold."""
    docs = documents(spark, tables_dir)
    for name, step in STAGES:
        docs = stored(step(spark, docs, tables_dir), name)
    return docs

"""Stages of the corpus pipeline: each takes (spark, docs, tables_dir) and returns a DataFrame.

All but the last return the columns of `docs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faceoff.llm import decontaminate, mixing, simhash, token_files, toxicity
from faceoff.llm.queries import tokenizer_file
from faceoff.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on all labels, does not reject."""
    model = toxicity.learn_toxicity(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return toxicity.clean_documents(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.first_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return decontaminate.clean_documents(docs, decontaminate.whole_items(benchmark))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that a weighted mix of the sources takes, as often as it takes them."""
    return mixing.mixed_documents(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize what is left, write the binary files, and list each document's place in them."""
    return token_files.token_file_index(docs, tokenizer_file())

"""The corpus pipeline: raw documents in, binary token files out.

Each stage takes (spark, docs, tables_dir), works on all documents that the
stage before it kept, and is written as Parquet before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faceoff.llm import pipeline_stages as stages
from faceoff.session import materialize
from faceoff.sources.tables import table_path

STAGES = [
    ("drop toxic documents", stages.drop_toxic),
    ("drop near copies", stages.drop_near_copies),
    ("drop benchmark leaks", stages.drop_benchmark_leaks),
    ("mix sources", stages.mix_sources),
    ("write token files", stages.write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages, in order, to the `documents` table of the folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus-stage")
    return docs

"""Runnable corpus jobs: `job(spark, tables_dir)` over a folder of `<table>.parquet` inputs."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faceoff.llm import decontaminate, language_id, lexical_search, mixing, pieces, repeats, simhash, token_files
from faceoff.llm import toxicity as toxic_text
from faceoff.llm import url_filter, vector_search, warc, whitening
from faceoff.sources.tables import table_path

TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# Verdict, host, path.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file(folder: str | None = None, name: str = TOKENIZER) -> str:
    """A tokenizer's file in `folder`, by default in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place, length and checksum in the binary token files."""
    docs = _read(spark, tables_dir, "documents")
    return token_files.token_file_index(docs, tokenizer_file())


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a weighted mix of all sources takes of every document."""
    mixed = mixing.mix_sources(_read(spark, tables_dir, "documents"), keep=["doc_id"])
    return mixed.select(
        F.col("doc.doc_id"), "size", "source_size", "target", "taken", "copies"
    )


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, learned from the labels of two thirds of them."""
    docs = _read(spark, tables_dir, "documents")
    held_out = _doc_id_class(3) == 1
    model = toxic_text.learn_toxicity(docs, _read(spark, tables_dir, "labels").where(~held_out))
    return toxic_text.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, by SimHash."""
    return simhash.near_duplicates(_read(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product to every twentieth vector."""
    vectors = _read(spark, tables_dir, "embeddings")
    return vector_search.nearest_vectors(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that earlier ones have."""
    return repeats.remove_repeats(_read(spark, tables_dir, "documents"))


def _doc_id_class(classes: int) -> Column:
    """A class that follows from doc_id alone, to hold documents out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % classes


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = _read(spark, tables_dir, "documents")
    held_out = _doc_id_class(5) == 0
    profiles = language_id.learn_profiles(docs.where(~held_out))
    return language_id.identify_languages(docs, profiles).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that stand in each contaminated document."""
    items = decontaminate.whole_items(_read(spark, tables_dir, "benchmark"))
    return decontaminate.contaminated(_read(spark, tables_dir, "documents"), items)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as the web archives hold it, with repeated payloads stored once."""
    return warc.archived_pages(_read(spark, tables_dir, "pages"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by the site rules and by its aliases."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return url_filter.judge_urls(_read(spark, tables_dir, "pages"), rules)


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector in terms of the leading principal components, each with variance 1."""
    return whitening.whitened_components(_read(spark, tables_dir, "embeddings"))


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many pieces every document has, with digests of their ids and of the decoded text."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    return pieces.encode_pieces(docs, tokenizer_file(name=PIECE_MODEL)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "as_library",
    )


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share most of the wording of each benchmark item."""
    return lexical_search.best_documents(
        _read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"), k=10
    )

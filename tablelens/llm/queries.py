"""The corpus operators applied to the whole corpus tables of a folder.

Each function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm import (
    alignment,
    archives,
    byte_bpe,
    contamination,
    credentials,
    language,
    licenses,
    near_duplicates,
    nearest,
    packing,
    toxicity,
)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rank_file() -> str:
    """The multilingual rank file."""
    return tokenizer_file(RANK_FILE)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their place and similarity."""
    return contamination.find_contamination(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def language_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main language and language shares of every document."""
    return language.language_report(_table(spark, sf_dir, "documents"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices found in documents."""
    return licenses.find_licenses(_table(spark, sf_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree to 85 per cent or more."""
    return near_duplicates.group_near_duplicates(_table(spark, sf_dir, "documents"), percent=85)


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the archives of all pages hold, as read back from them."""
    return archives.archive_pages(_table(spark, sf_dir, "pages"))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded bytes of every document."""
    return byte_bpe.round_trip_report(_table(spark, sf_dir, "documents"), rank_file())


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    return nearest.top_inner_products(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.toxicity_report(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def credential_ownership(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document, the live-looking ones of a single owner marked."""
    return credentials.credential_report(_table(spark, sf_dir, "documents"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document lies when all are packed into sequences of 4096 tokens."""
    return packing.packing_report(_table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary meet in every document."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return alignment.alignment_report(_table(spark, sf_dir, "documents"), *files)

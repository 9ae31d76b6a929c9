"""Prepare the documents table for language-model training, stage by stage.

``STAGES`` lists the stages in order. Each takes the session, the documents that the stage
before it kept, and the folder of source tables. All but the last return the columns of
``documents``. ``run`` writes each stage's result as Parquet below the shared folder and
reads it again, so a lost executor costs the work of one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm import byte_bpe, contamination, credentials, language, near_duplicates
from tablelens.llm.queries import rank_file
from tablelens.sources.storage import storage_root


# Rows sent to a Python worker at a time. Texts and their shingle sets are long, and a batch
# is held by the executor and the worker both.
ROWS_PER_BATCH = 1000


def _bound_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    _bound_batches(spark)
    return language.keep_identified(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    _bound_batches(spark)
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    _bound_batches(spark)
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_live_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask live-looking credentials in the texts, and count the characters anew."""
    return credentials.mask_credentials(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, and whether they decode to its text exactly."""
    _bound_batches(spark)
    encoded = byte_bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), rank_file())
    exact = F.col("decoded") == F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    return byte_bpe.decode_ids(encoded, rank_file()).select(
        "doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens"), exact.alias("exact")
    )


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("credentials", mask_live_credentials),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    folder = f"{storage_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

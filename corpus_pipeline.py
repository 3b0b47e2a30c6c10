"""From raw documents to tokens: five stages, each stored before the next one reads it.

Every stage takes empty tables, repeated rows, and nulls in any column. All but the last
return the columns that they were given. Rows whose ``doc_id`` is missing or repeated are told
apart by their text; of rows that are alike in both, all go or one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateledger.llm import benchmark_templates, digest_index, language_codes, queries, simhash_gray
from plateledger.llm.tables import read_table
from plateledger.session import staged


def _row_key() -> Column:
    """What tells rows apart whose ``doc_id`` is missing or repeated; those without one come last."""
    return F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id"), F.xxhash64("text").alias("code"))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(_row_key().alias("doc_id"), "text")


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose key is not in the column ``doc_id`` of ``keys``."""
    return docs.join(keys.select(F.col("doc_id").alias("gone")).distinct(), _row_key() == F.col("gone"), "left_anti")


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in some language, which ``lang`` then names; those without a letter go.

    The labelled documents teach the classifier. Without any label all texts with a letter stay.
    """
    model = language_codes.learn(docs.where(~queries.held_out()))
    return language_codes.keep_identified(docs, model)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each set of equal texts, the one with the smallest doc_id. Null texts equal empty ones."""
    return digest_index.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each component of near duplicates, the one with the smallest doc_id; a missing one comes last."""
    return _without(docs, simhash_gray.near_duplicates(_keyed(docs)).where("doc_id <> component_id"))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no text of the benchmark; null and empty texts hold none."""
    return _without(docs, benchmark_templates.contaminated(_keyed(docs), read_table(spark, sf_dir, "benchmark")))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and a digest of the text that they decode to; null texts count as empty."""
    encoded = queries.encoded_documents(docs)
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language identification", identified),
    ("exact deduplication", without_copies),
    ("near-duplicate removal", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("tokenization", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the stored documents; each stage's rows are written as Parquet and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

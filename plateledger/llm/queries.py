"""The corpus operators over stored tables: each function takes (spark, tables_dir)."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateledger.llm import benchmark_templates, bpe_tree, conversation_trie, digest_index, language_codes, line_runs, means_tree, personal_data, shard_packing, simhash_gray, term_pipeline, unigram_counts, url_templates
from plateledger.llm.tables import read_table

#: Sites that editors have judged; a longer rule overrides a shorter one.
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]
HELD_OUT_PART, PARTS = 2, 4


def tokenizer_folder() -> Path:
    """The folder of tokenizer files, as the environment variable TOKENIZER_DIR names it."""
    return Path(os.environ["TOKENIZER_DIR"])


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allows or blocks the URL of every stored page."""
    return url_templates.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's line counts, and the digest of what is left without lines that others share."""
    kept = line_runs.drop_shared_lines(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def held_out():
    """Whether a document is kept from the language classifier's training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % PARTS == HELD_OUT_PART, F.lit(False))


def document_language_model(spark: SparkSession, tables_dir: str) -> language_codes.LanguageModel:
    """The classifier that the labelled documents teach, without those held out."""
    return language_codes.learn(read_table(spark, tables_dir, "documents").where(~held_out()))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, from its text alone."""
    model = document_language_model(spark, tables_dir)
    return language_codes.identify(read_table(spark, tables_dir, "documents"), model).withColumn("held_out", held_out())


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data; the counts and the digest cover the fixed patterns."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))
    fixed = F.filter("spans", lambda s: ~s["learned"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.withColumn("fixed", fixed).select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed("fixed"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of nearly equal size for all documents."""
    packed = shard_packing.pack_shards(read_table(spark, tables_dir, "documents"), shards=8)
    return packed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def documents_with_benchmark_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold questions of the benchmark, and which."""
    return benchmark_templates.contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the one that stays of all with an equal text."""
    return digest_index.equal_texts(read_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, and the component of near duplicates that it is in."""
    return simhash_gray.near_duplicates(read_table(spark, tables_dir, "documents"))


def encoded_documents(docs: DataFrame) -> DataFrame:
    """Token ids of every text, and the text that they decode to."""
    tokenizer = (tokenizer_folder() / "byte_bpe_50k.json").read_text(encoding="utf-8")
    return bpe_tree.decode(bpe_tree.encode(docs, tokenizer), tokenizer)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of the ids and of the decoded text."""
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    tokens = encoded_documents(read_table(spark, tables_dir, "documents"))
    return tokens.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    vocabulary = unigram_counts.read_vocabulary((tokenizer_folder() / "piece_bpe_32k.model").read_bytes())
    return unigram_counts.count_tokens(read_table(spark, tables_dir, "documents"), vocabulary)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of all vectors to every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return means_tree.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def documents_for_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best, by the terms they share."""
    return term_pipeline.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), k=10)


def conversation_trie_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the conversations' prefix trie, each with a digest of the conversations that end there."""
    nodes, ends = conversation_trie.prefix_trie(turns, conversations)
    digests = conversation_trie.digests_of_lists(ends, "path_id", "conv_id").withColumnRenamed("sha256", "ends_sha256")
    counts = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return nodes.join(digests, "path_id", "left").select(*(F.col(c).cast("long").alias(c) for c in counts), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))

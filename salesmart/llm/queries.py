"""The operators over the tables of one folder, with the digests and ids that reports need."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    byte_bpe,
    centroids,
    filter_lm,
    language_id,
    line_dedup,
    mixing,
    near_dedup,
    perplexity,
    prefix_trie,
    substring_dedup,
    toxicity,
    trusted_ratio,
    vector_dedup,
)

RANKS = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def trusted_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its perplexity under trusted text, and whether it is kept."""
    return perplexity.judged(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), ["doc_id", "lang"])


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes and runs covered by repeated 200-byte strings, and the digest of the rest."""
    cut = substring_dedup.without_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"), ["doc_id"])
    removed = (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed")
    n_spans = F.floor(F.size("spans") / 2).cast("long").alias("n_spans")
    return cut.select("doc_id", "n_bytes", removed, n_spans, F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its place when sources are mixed by the square root of their size."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.mixed(docs).drop("text")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines taken out, length and SHA-256 of what stays."""
    kept = line_dedup.without_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_dropped", F.length("text").alias("n_chars"), F.sha2("text", 256).alias("text_sha256"))


def held_out_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its language-model score; a seventh of the documents is held out of the model."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    return filter_lm.scored(docs, docs.where("not held_out"), ["doc_id", "held_out"])


def trusted_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: simple text counts, likeness to trusted text, and whether it is kept."""
    return trusted_ratio.judged(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), ["doc_id"])


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its group of near-duplicates, and whether it stands for the group."""
    found = near_dedup.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: number and digest of its token ids, and the digest of what they decode to.

    `tokenizer_dir` holds the rank file; by default the environment's TOKENIZER_DIR.
    """
    vocabulary = byte_bpe.broadcast_vocabulary(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS))
    tokens = byte_bpe.encode(_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    listed = F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256)
    digests = tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), listed.alias("ids_sha256"), "ids")
    decoded = byte_bpe.decode(digests, vocabulary)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its likeliest language; a quarter of the documents is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)).alias("held_out")
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out)
    model = language_id.trained(docs.where("not held_out"))
    return language_id.identified(docs, model, ["doc_id", "held_out"])


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector: how many others are within a cosine of 0.95, and its group."""
    return vector_dedup.near_vectors(_table(spark, data_dir, "embeddings"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector: its centroid after five rounds over 40, squared distance and sums of distances, and the centroid's digest."""
    found = centroids.clustered(_table(spark, data_dir, "embeddings"))
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256).alias("centroid_sha256")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest)


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix tree of conversations whose first turns come from the first conversation of their hundred."""
    first = F.expr("conv_id - conv_id % 100")
    head = F.crc32(F.col("conv_id").cast("string")) % 6
    return prefix_trie.prefix_tree(_table(spark, data_dir, "conversations"), first, head)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its probability of being toxic; a fifth of the documents is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)).alias("held_out")
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", held_out)
    model = toxicity.trained(docs.where("not held_out"), _table(spark, data_dir, "labels"))
    return toxicity.scored(docs, model, ["doc_id", "held_out"])

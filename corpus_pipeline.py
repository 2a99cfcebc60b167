"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import byte_bpe, line_dedup, mixing, near_dedup, perplexity
from salesmart.llm.queries import RANKS
from salesmart.llm.scratch import saved


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity under trusted text is too high for their language."""
    judged = perplexity.judged(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judged.where("kept").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take repeated lines out of the texts; documents with nothing left go."""
    cleaned = line_dedup.without_repeated_lines(docs)
    return cleaned.where("n_dropped = 0 or trim(text) <> ''").selectExpr(
        *("cast(length(text) as bigint) as n_chars" if c == "n_chars" else f"`{c}`" for c in docs.columns)
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in an order that holds every source's target share throughout.

    Files are not read back in the order they were written in, so mix_slot and
    mix_position keep each document's place.
    """
    mix = mixing.mixed(docs)
    return mixing.in_order(mix.withColumns({"mix_slot": F.col("slot"), "mix_position": F.col("position")}))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, in the order of the mix: by mix_slot, then mix_position."""
    vocabulary = byte_bpe.broadcast_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    ordered = docs.repartitionByRange("mix_slot", "mix_position").sortWithinPartitions("mix_slot", "mix_position")
    return byte_bpe.encode(ordered, vocabulary).drop("text")


STAGES = [
    ("quality classifier", keep_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`; each starts from the stored result of the one before."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs

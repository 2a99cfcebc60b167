"""Quality rules: does a text look more like trusted text than like the raw corpus?

Runs of four bytes are hashed into buckets. Their counts over trusted text and
over the whole corpus are two multinomials; a text's score is the mean log
ratio of the two over its n-grams. Simple counts of words, symbols, repeated lines and
repeated passages come with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from salesmart.llm.counters import counted
from salesmart.llm.scratch import saved
from salesmart.llm.selection import chosen_texts
from salesmart.llm.words import distinct, utf8, windows, word_hashes

BUCKETS = 1 << 16
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
#: Weight of the corpus's own shares in the trusted ones, in n-grams.
PRIOR = 1000.0


def buckets(data: bytes) -> np.ndarray:
    """Bucket of every run of four bytes."""
    codes = np.frombuffer(data, np.uint8).astype(np.uint32)
    runs = codes[:-3] | codes[1:-2] << 8 | codes[2:-1] << 16 | codes[3:] << 24
    return (runs * np.uint32(0x9E3779B1)) >> np.uint32(16)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of four bytes in column text fall into each bucket."""
    return counted(texts, lambda text: buckets(utf8(text)), BUCKETS)


def log_ratios(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Log ratio of trusted to raw share for each bucket; all 0 without trusted text.

    Counts cover every row of `docs`. Trusted are all those labelled quality 1 and
    toxic 0, so that rare languages keep their share of trusted text.
    """
    ids = saved(labels.where("quality = 1 and toxic = 0 and doc_id is not null").select("doc_id").distinct())
    trusted = bucket_counts(chosen_texts(docs, ids))
    if not trusted.any():
        return np.zeros(BUCKETS)
    raw = bucket_counts(docs) + 0.5
    share = raw / raw.sum()
    return np.log((trusted + PRIOR * share) / (trusted.sum() + PRIOR) / share)


def text_counts(text: str) -> tuple[int, ...]:
    """Words, characters in words, symbols, repeated lines and words in repeated passages of eight."""
    data = utf8(text)
    words = word_hashes(data, fold=False)
    inside = len(text) - sum(map(text.count, SPACES))
    lines = [line for line in data.split(b"\n") if line.strip()]
    passages = windows(words, 8)
    values, n = distinct(passages)
    repeated = 0
    if len(values) < len(passages):
        again = np.flatnonzero(np.isin(passages, values[n > 1]))
        edges = np.zeros(len(words) + 1, int)
        edges[again] += 1
        edges[again + 8] -= 1
        repeated = int((np.cumsum(edges) > 0).sum())
    return len(words), inside, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated


ADDED = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, log_ratio double"


def judged(docs: DataFrame, labels: DataFrame, carry: list[str] | None = None, least: float = -0.8) -> DataFrame:
    """Counts, score and verdict for every row of `docs`, after its columns `carry` (default: all).

    base_failed: under 20 words, or over 30 % of the words in passages of eight
    that occur twice or more. kept: not so, and a mean log ratio of at least `least`.
    Null and empty texts fail; texts under four bytes have a ratio of 0.
    """
    ratios = log_ratios(docs, labels)
    new = T._parse_datatype_string(ADDED)
    carry = [c for c in (docs.columns if carry is None else carry) if c not in new.names]
    schema = T.StructType([*(docs.schema[c] for c in carry), *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                data, counts = utf8(text), text_counts(text)
                failed = counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
                ratio = float(ratios[buckets(data)].mean()) if len(data) > 3 else 0.0
                rows.append((*counts, failed, not failed and ratio >= least, ratio))
            added = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 5 + [pa.bool_(), pa.bool_(), pa.float64()])]
            if rows:
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carry), *added], schema.names)

    return docs.select(*dict.fromkeys([*carry, "text"])).mapInArrow(run, schema)

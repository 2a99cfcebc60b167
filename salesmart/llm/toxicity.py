"""Toxicity: a linear classifier over character n-grams scaled by naive Bayes ratios.

Runs of six and eight bytes are hashed into buckets; a text's value in a bucket is
the number of its runs there, CAP at most. Each bucket is scaled by the log ratio of
its mean value in toxic and in other labelled texts, and logistic regression
weighs the scaled buckets. Buckets whose ratio may be chance are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.scratch import saved
from salesmart.llm.words import distinct, mix, utf8

BITS = 20
LENGTHS = (6, 8)
CAP = 4
#: Standard errors by which a bucket's log ratio must differ from 0.
LEAST_ERRORS = 3.0

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9:14] = 32


def grams(text: str | None) -> np.ndarray:
    """Bucket of every run of LENGTHS bytes; A-Z count as a-z, white space as a space."""
    codes = _FOLD[np.frombuffer(b"  " + utf8(text) + b"  ", np.uint8)].astype(np.uint64)
    found = []
    for size in LENGTHS:
        n = len(codes) - size + 1
        if n > 0:
            run = np.zeros(n, np.uint64)
            for i in range(size):
                run |= codes[i : i + n] << np.uint64(8 * i)
            found.append(mix(run + np.uint64(size)) >> np.uint64(64 - BITS))
    return np.concatenate([np.zeros(0, np.uint64), *found])


@dataclass
class Model:
    """`weights` has one value per bucket; `bias` is the score of a text without any."""

    weights: np.ndarray
    bias: float

    def probability(self, text: str | None) -> float:
        found = grams(text)
        bucket, n = distinct(found[self.weights[found] != 0])
        z = self.bias + float(self.weights[bucket] @ np.minimum(n, CAP))
        return float(1 / (1 + np.exp(-np.clip(z, -500, 500))))


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per bucket: texts and summed values, of toxic and of other texts."""
    totals = np.zeros((4, 1 << BITS), np.int64)
    for batch in batches:
        for text, toxic in zip(*(batch.column(c) for c in ("text", "toxic"))):
            bucket, n = distinct(grams(text.as_py()))
            row = 0 if toxic.as_py() else 2
            totals[row, bucket] += 1
            totals[row + 1, bucket] += np.minimum(n, CAP)
    used = np.flatnonzero(totals[0] + totals[2])
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (used, *totals[:, used])], ["bucket", "n1", "s1", "n0", "s0"])


def _ratios(sample: DataFrame, toxic: int, other: int) -> np.ndarray:
    """Log ratio of every bucket's mean value in toxic and in other texts; 0 where it may be chance."""
    sums = sample.mapInArrow(_sums, "bucket long, n1 long, s1 long, n0 long, s0 long").groupBy("bucket")
    sums = sums.agg(*(F.sum(c).alias(c) for c in ("n1", "s1", "n0", "s0")))
    ratio = F.log((F.col("s1") + 1) / (toxic + 2)) - F.log((F.col("s0") + 1) / (other + 2))
    error = F.sqrt(1 / (F.col("n1") + 1) + 1 / (F.col("n0") + 1))
    ratios = np.zeros(1 << BITS)
    for row in sums.select("bucket", ratio.alias("ratio")).where(F.abs(ratio) > LEAST_ERRORS * error).collect():  # at most one per bucket
        ratios[row.bucket] = row.ratio
    return ratios


def _fit(rows: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 20, rate: float = 0.1, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression by AdaGrad over (buckets, scaled values, label)."""
    random = np.random.default_rng(7)
    w, seen = np.zeros(1 << BITS), np.full(1 << BITS, 1e-2)
    bias, bias_seen = 0.0, 1e-2
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            at, x, label = rows[i]
            error = 1 / (1 + np.exp(-np.clip(bias + w[at] @ x, -30, 30))) - label
            step = error * x + decay * w[at]
            seen[at] += step * step
            w[at] -= rate * step / np.sqrt(seen[at])
            bias_seen += error * error
            bias -= rate * error / np.sqrt(bias_seen)
    return w, bias


def trained(docs: DataFrame, labels: DataFrame, per_class: int = 4000) -> Model:
    """Fit on whole texts of `docs` (doc_id, text) that `labels` (doc_id, toxic) marks 0 or 1.

    About `per_class` documents of each class are used, chosen by a hash of their id (all of a
    class with no more); the bias is then set for the classes' true shares. A document marked both ways
    counts as toxic. With one class only, every text gets that class's
    probability; without labels it is 0.
    """
    marked = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = saved(marked.join(docs.select("doc_id").distinct(), "doc_id", "left_semi"))
    total = dict(known.groupBy("toxic").count().collect())
    if len(total) < 2:
        return Model(np.zeros(1 << BITS), 500.0 if 1 in total else -500.0)
    share = F.when(F.col("toxic") == 1, per_class / total[1]).otherwise(per_class / total[0])
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30)).select(F.col("doc_id").alias("_id"), "toxic")
    sample = saved(docs.select("doc_id", "text").join(F.broadcast(chosen), F.expr("doc_id = _id")).select("text", "toxic").repartition(64))
    drawn = {0: 1, 1: 1} | dict(chosen.groupBy("toxic").count().collect())
    ratios = _ratios(sample, drawn[1], drawn[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                found = grams(text.as_py())
                bucket, n = distinct(found[ratios[found] != 0])
                rows.append((bucket.astype(np.int32).tobytes(), np.minimum(n, CAP).astype(np.int8).tobytes()))
            parts = [pa.array([r[i] for r in rows], pa.binary()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*parts, batch.column("toxic").cast(pa.int32())], ["at", "n", "toxic"])

    rows = []
    for at, n, label in sorted(tuple(r) for r in sample.mapInArrow(run, "at binary, n binary, toxic int").collect()):
        at = np.frombuffer(at, np.int32)
        rows.append((at, np.frombuffer(n, np.int8) * ratios[at], label))
    weights, bias = _fit(rows)
    return Model((weights * ratios).astype(np.float32), bias + float(np.log(total[1] / total[0] * drawn[0] / drawn[1])))


def scored(docs: DataFrame, model: Model, carry: list[str] | None = None) -> DataFrame:
    """Add score (probability of being toxic) and predicted (1 from 0.5 on) to the columns `carry` (default: all).

    Null texts count as empty; columns of `docs` named like the new ones are replaced.
    """
    added = T._parse_datatype_string("score double, predicted int")
    carry = [c for c in (docs.columns if carry is None else carry) if c not in added.names]
    schema = T.StructType([*(docs.schema[c] for c in carry), *added.fields])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.probability(text.as_py()) for text in batch.column("text")]
            new = [pa.array(scores, pa.float64()), pa.array([int(s >= 0.5) for s in scores], pa.int32())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carry), *new], schema.names)

    return docs.select(*dict.fromkeys([*carry, "text"])).mapInArrow(run, schema)

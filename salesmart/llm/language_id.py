"""Language identification by averaged subword embeddings.

Runs of three bytes are hashed into buckets, each with a small vector; the mean
vector of a text goes through a linear softmax. Both are trained together by
stochastic gradient descent on a bounded sample. A temperature fitted on a part
of the sample that training never sees turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from salesmart.llm.scratch import saved
from salesmart.llm.words import utf8

BUCKETS = 1 << 12
WIDTH = 16
UNDETERMINED = "und"


def shares(text: str | None) -> np.ndarray:
    """Share of every bucket in the text's subwords; digits and ASCII signs count as one space."""
    codes = _FOLD[np.frombuffer(b" " + utf8(text) + b" ", np.uint8)].astype(np.uint32)
    runs = codes[:-2] | codes[1:-1] << 8 | codes[2:] << 16
    counts = np.bincount((runs * np.uint32(0x9E3779B1)) >> np.uint32(20), minlength=BUCKETS)
    return (counts / max(1, counts.sum())).astype(np.float32)


_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = [ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(128)]


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass
class Model:
    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """One row per row of shares, one column per language."""
        return _softmax(x @ self.embeddings @ self.weights / self.temperature)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(x: np.ndarray, languages: list[str], epochs: int = 40, rate: float = 20.0, seed: int = 7) -> Model:
    """Train on rows of shares; every fifth row only sets the temperature."""
    random = np.random.default_rng(seed)
    names = sorted(set(languages))
    y = np.searchsorted(names, languages)
    e = random.normal(0, 0.5, (BUCKETS, WIDTH)).astype(np.float32)
    w = random.normal(0, 0.5, (WIDTH, len(names))).astype(np.float32)
    order = random.permutation(len(x))
    held, train = (order[::5], np.delete(order, np.s_[::5])) if len(x) >= 50 else (order, order)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for rows in np.array_split(random.permutation(train), max(1, len(train) // 32)):
            hidden = x[rows] @ e
            error = _softmax(hidden @ w)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            back = error @ w.T
            w -= step / 20 * (hidden.T @ error)
            e -= step * (x[rows].T @ back)
    z = x[held] @ e @ w
    losses = {t: -np.log(_softmax(z / t)[np.arange(len(held)), y[held]] + 1e-9).mean() for t in (0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0, 5.0)}
    return Model(names, e, w, min(losses, key=losses.get))


def trained(docs: DataFrame, per_language: int = 500) -> Model:
    """Fit on whole texts of `docs` (doc_id, text, lang): at most `per_language` of each, chosen by a hash.

    Rows without a language or a letter are left out.
    """
    usable = docs.where("lang is not null and text is not null").select("lang", F.xxhash64("doc_id", "text").alias("key"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    keys = saved(usable.withColumn("rank", rank).where(F.col("rank") <= per_language).select("key").distinct())
    chosen = docs.where("lang is not null and text is not null").withColumn("_key", F.xxhash64("doc_id", "text"))
    chosen = chosen.join(F.broadcast(keys), F.expr("_key = key"), "left_semi").dropDuplicates(["_key"]).select("lang", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(lang, shares(t).tobytes()) for lang, t in zip(*(batch.column(c).to_pylist() for c in ("lang", "text"))) if has_letter(t)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.binary())], ["lang", "x"])

    rows = sorted(tuple(r) for r in chosen.mapInArrow(run, "lang string, x binary").collect())
    if not rows:
        return Model([UNDETERMINED], np.zeros((BUCKETS, WIDTH), np.float32), np.zeros((WIDTH, 1), np.float32), 1.0)
    return fit(np.array([np.frombuffer(r[1], np.float32) for r in rows]), [r[0] for r in rows])


def identified(docs: DataFrame, model: Model, carry: list[str] | None = None, least: float = 0.6) -> DataFrame:
    """Add lang_pred, score and rejected to the columns `carry` (default: all).

    lang_pred is the likeliest language the model learned, score its calibrated
    probability; rejected marks scores under `least`. Texts that are null or have no letter are
    `und`, with score 0, and rejected.
    """
    added = T._parse_datatype_string("lang_pred string, score double, rejected boolean")
    carry = [c for c in (docs.columns if carry is None else carry) if c not in added.names]
    schema = T.StructType([*(docs.schema[c] for c in carry), *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for text in batch.column("text"):
                text = text.as_py()
                if has_letter(text):
                    p = model.probabilities(shares(text))
                    names.append(model.languages[int(p.argmax())])
                    scores.append(float(p.max()))
                else:
                    names.append(UNDETERMINED)
                    scores.append(0.0)
            new = [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array([s < least for s in scores], pa.bool_())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carry), *new], schema.names)

    return docs.select(*dict.fromkeys([*carry, "text"])).mapInArrow(run, schema)

"""Text quality as perplexity under a model of trusted text.

The model is an interpolated modified Kneser-Ney model over characters, whose
counts come from trusted documents. N-grams are numbers: 12 bits a character, so
contexts and shorter n-grams follow by shifts and masks. Counts, contexts
and lower orders are joined n-gram by n-gram into one table. Documents are
dealt into shards; every shard looks up the distinct n-grams it holds, and gets
back only their probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.scratch import saved
from salesmart.llm.selection import chosen_texts
from salesmart.llm.shards import dealt
from salesmart.llm.words import distinct

ORDER = 4
BITS = 12
CLASSES = (1 << BITS) - 1


def ngrams(text: str) -> np.ndarray:
    """The n-gram of ORDER characters that ends at each character of `text`.

    Characters below U+0800 are told apart; all others share 2,046 classes.
    Places before the text are 0.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    codes = np.where(codes < 2048, codes + 1, 2049 + codes % 2046)
    out = codes.copy()
    for i in range(1, ORDER):
        out[i:] |= codes[:-i] << (BITS * i)
    return out


def _named(order: int, gram: str) -> F.Column:
    """N-grams of all orders in one column: the order is in the bits above the characters."""
    return F.expr(f"{gram} | {order << BITS * ORDER}L")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grams = [ngrams(t.as_py()) for t in batch.column("text") if t.is_valid]
        if grams:
            gram, n = distinct(np.concatenate(grams))
            yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(n.astype(np.int64))], ["gram", "n"])


def kneser_ney(texts: DataFrame) -> DataFrame:
    """Model of column text: (name, p, backoff) for every n-gram of every order.

    p is the n-gram's interpolated probability, 0 for one only seen as a
    context; backoff is what the n-gram, as a context, leaves to lower orders.
    """
    counts = saved(texts.select("text").mapInArrow(_count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")))
    by_order = {ORDER: counts}
    for k in range(ORDER - 1, 0, -1):
        # lower orders count in how many different contexts an n-gram occurs
        shorter = F.expr(f"gram & {(1 << BITS * k) - 1}L").alias("gram")
        by_order[k] = by_order[k + 1].groupBy(shorter).agg(F.count("*").alias("n"))
    lower, contexts, grams = None, None, None
    for k in range(1, ORDER + 1):
        own = by_order[k]
        few = own.agg(*(F.count_if(F.col("n") == i) for i in range(1, 5))).first()
        discount = (0.5, 1.0, 1.5)
        if all(few):
            y = few[0] / (few[0] + 2 * few[1])
            discount = tuple(min(i, max(0.0, i - (i + 1) * y * few[i] / few[i - 1])) for i in (1, 2, 3))
        off = F.when(F.col("n") == 1, discount[0]).when(F.col("n") == 2, discount[1]).otherwise(discount[2])
        own = own.withColumn("context", F.shiftright("gram", BITS)).withColumn("off", off)
        left = own.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("off") / F.sum("n")).alias("backoff"))
        own = own.join(left, "context").withColumn("shorter", F.expr(f"gram & {(1 << BITS * (k - 1)) - 1}L"))
        if lower is None:
            own = own.withColumn("p_lower", F.lit(1 / CLASSES))
        else:
            own = own.join(lower.select(F.col("gram").alias("shorter"), F.col("p").alias("p_lower")), "shorter")
        lower = saved(own.select("gram", ((F.col("n") - F.col("off")) / F.col("total") + F.col("backoff") * F.col("p_lower")).alias("p")))
        left = left.select(_named(k - 1, "context").alias("name"), "backoff")
        own = lower.select(_named(k, "gram").alias("name"), "p")
        contexts = left if contexts is None else contexts.union(left)
        grams = own if grams is None else grams.union(own)
    both = grams.join(contexts, "name", "full")
    return saved(both.select("name", F.coalesce("p", F.lit(0.0)).alias("p"), F.coalesce("backoff", F.lit(1.0)).alias("backoff")))


def _names(grams: np.ndarray) -> np.ndarray:
    """All that is needed to score n-grams: themselves, their contexts and all lower orders of both."""
    out = []
    for k in range(ORDER + 1):
        mask = (1 << BITS * k) - 1
        out.append(distinct(grams & mask)[0] | k << BITS * ORDER)
        if k < ORDER:
            out.append(distinct(grams >> BITS & mask)[0] | k << BITS * ORDER)
    return distinct(np.concatenate(out))[0]


def _seen(texts: pa.ChunkedArray) -> np.ndarray:
    """Sorted different n-grams of all texts."""
    seen = [distinct(ngrams(t.as_py()))[0] for t in texts if t.is_valid]
    return distinct(np.concatenate([np.zeros(0, np.int64), *seen]))[0]


def _wanted(key: tuple, docs: pa.Table) -> pa.Table:
    names = _names(_seen(docs.column("text")))
    return pa.table({"shard": pa.array(np.full(len(names), key[0].as_py()), pa.int32()), "name": names})


def log_probabilities(grams: np.ndarray, names: np.ndarray, p: np.ndarray, backoff: np.ndarray) -> np.ndarray:
    """Natural log of each n-gram's last character's probability; `names` is sorted."""

    def find(values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
        if not len(names):
            return np.full(len(wanted), missing)
        at = np.minimum(np.searchsorted(names, wanted), len(names) - 1)
        return np.where(names[at] == wanted, values[at], missing)

    out = np.full(len(grams), 1 / CLASSES)
    for k in range(1, ORDER + 1):
        mask, context = (1 << BITS * k) - 1, (1 << BITS * (k - 1)) - 1
        own = find(p, grams & mask | k << BITS * ORDER, 0.0)
        left = find(backoff, grams >> BITS & context | (k - 1) << BITS * ORDER, 1.0)
        out = np.where(own > 0, own, left * out)
    return np.log(out)


def with_log_loss(docs: DataFrame, model: DataFrame, carry: list[str]) -> DataFrame:
    """Columns `carry` of every row, with n_scored (characters) and log_loss (mean, null without text)."""
    # the number of look-ups follows the number of shards, so only size decides it
    shards = dealt(docs, least=1)
    wanted = shards.groupBy("shard").applyInArrow(_wanted, "shard int, name long")
    found = wanted.join(model, "name").select("shard", "name", F.col("p").cast("float"), F.col("backoff").cast("float"))
    schema = T.StructType([*(docs.schema[c] for c in carry), *T._parse_datatype_string("n_scored long, log_loss double").fields])

    def score(docs: pa.Table, found: pa.Table) -> pa.Table:
        order = np.argsort(found.column("name").to_numpy())
        names, p, backoff = (found.column(c).to_numpy()[order] for c in ("name", "p", "backoff"))
        texts = docs.column("text")
        known = _seen(texts)
        logs = log_probabilities(known, names, p.astype(float), backoff.astype(float))
        sizes, losses = [], []
        for text in texts:
            grams, n = distinct(ngrams(text.as_py() or ""))
            sizes.append(int(n.sum()))
            losses.append(-(logs[np.searchsorted(known, grams)] @ n) / n.sum() if len(grams) else None)
        new = [pa.array(sizes, pa.int64()), pa.array(losses, pa.float64())]
        return pa.Table.from_arrays([*(docs.column(c) for c in carry), *new], schema.names)

    return shards.groupBy("shard").cogroup(found.groupBy("shard")).applyInArrow(score, schema)


def judged(
    docs: DataFrame,
    labels: DataFrame,
    carry: list[str] | None = None,
    quantile: float = 0.99,
    slack: float = 2.0,
    least: int = 50,
) -> DataFrame:
    """Perplexity and a verdict for every row of `docs` (doc_id, text, lang).

    Trusted text is that of documents labelled quality 1 and toxic 0. By a hash
    of their ids, three in four train the model, the fourth sets the thresholds. A document is kept if its mean log loss is above its language's median of
    trusted documents by no more than `slack` times what the `quantile` is;
    documents under 1,000 characters get more room, as chance weighs more in
    them. Where fewer than `least` documents set a language's threshold, the
    distance between quantile and median is that of all languages together, as a
    few documents show no spread of their own. Languages without trusted text (and a null
    lang) are held against all trusted text. Null and empty texts are rejected;
    without any trusted text, all others are kept. Returns the columns `carry`
    (default: all; n_scored, log_loss, perplexity and kept are replaced).
    """
    added = ("n_scored", "log_loss", "perplexity", "kept")
    carry = [c for c in (docs.columns if carry is None else carry) if c not in added]
    # columns that are only carried along get plain numbers, so that no name can clash
    own = {"doc_id": "doc_id", "lang": "lang", "text": "text"}
    names = own | {c: f"carried_{i}" for i, c in enumerate(carry) if c not in own}
    docs = docs.select(*(F.col(f"`{c}`").alias(name) for c, name in names.items()))
    trusted = labels.where("quality = 1 and toxic = 0 and doc_id is not null").select("doc_id").distinct()
    trusted = saved(trusted.withColumnRenamed("doc_id", "trusted"))
    part = F.expr("pmod(xxhash64(trusted, 1), 4)")
    model = kneser_ney(chosen_texts(docs, trusted.where(part != 0)))
    scored = saved(with_log_loss(docs, model, [name for c, name in names.items() if c != "text" or c in carry]))
    losses = scored.select("doc_id", "lang", "n_scored", "log_loss").where("n_scored > 0")
    losses = losses.join(trusted.where(part == 0), F.expr("doc_id = trusted"), "left_semi")
    points = F.percentile_approx("log_loss", [0.5, quantile], 1000)
    ranges = F.broadcast(losses.where("lang is not null").groupBy(F.col("lang").alias("of")).agg(points.alias("own"), F.count("*").alias("n")))
    overall = losses.agg(points.alias("overall"))
    median, room = F.coalesce("own", "overall")[0], F.greatest(F.lit(1.0), F.sqrt(1000 / F.col("n_scored"))) * slack
    q = F.when(F.col("n") >= least, F.col("own")).otherwise(F.col("overall"))
    inside = F.col("log_loss") - median <= room * (q[1] - q[0])
    return (
        scored.join(ranges, F.expr("lang = of"), "left")
        .join(F.broadcast(overall))
        .select(
            *(F.col(names[c]).alias(c) for c in carry),
            "n_scored",
            "log_loss",
            F.exp("log_loss").alias("perplexity"),
            ((F.col("n_scored") > 0) & F.coalesce(inside, F.lit(True))).alias("kept"),
        )
    )

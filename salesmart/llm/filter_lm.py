"""Language-model scores with n-gram counts in a log-frequency Bloom filter.

Word counts are exact. All pairs of words are counted too; each count is
rounded down to a power of STEP and stored in a Bloom filter as one entry per
power reached, so reading it back takes a membership probe per power until one
fails. The filter grows with the number of pairs and is split by their hashes
into parts of bounded size. Every shard of texts sends each part the sorted hashes of its
pairs, packed into one value, and gets back one byte per pair in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.scratch import saved
from salesmart.llm.shards import dealt
from salesmart.llm.words import distinct, mix, utf8, windows, word_hashes

STEP = 2.0
#: Tokens, counted and to be scored, whose pairs share one part of the filter, about.
PART_TOKENS = 1 << 21
END = np.uint64(0x5E9D1F0C3A7B2468)
#: Strength of a word's own share against what follows a given word, in occurrences.
PRIOR = 500.0


def rounded(levels: np.ndarray) -> np.ndarray:
    """The count that each number of levels stands for."""
    return np.where(levels > 0, STEP ** (levels.astype(float) - 1), 0)


class LogBloom:
    """Approximate counts: never under the rounded count, seldom over it."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, bits_per_entry: int = 12, probes: int = 4):
        levels = (np.log(np.maximum(counts, 1)) / np.log(STEP) + 1e-9).astype(np.int64) + 1
        entries = int(levels.sum())
        self.probes, self.top = probes, int(levels.max(initial=0))
        self.size = max(64, entries * bits_per_entry)
        bits = np.zeros(self.size, bool)
        for level in range(1, self.top + 1):
            for at in self._places(keys[levels >= level], level):
                bits[at] = True
        self.bits = np.packbits(bits)

    @classmethod
    def restored(cls, bits: bytes, size: int, top: int, probes: int = 4) -> LogBloom:
        """The filter with these fields."""
        own = cls.__new__(cls)
        own.bits, own.size, own.top, own.probes = np.frombuffer(bits, np.uint8), size, top, probes
        return own

    def _places(self, keys: np.ndarray, level: int) -> Iterator[np.ndarray]:
        for i in range(self.probes):
            yield mix(keys + np.uint64((level * 64 + i) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(self.size)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """How many powers of STEP each key's count reached; 0 for most that were never stored."""
        out, left = np.zeros(len(keys), np.uint8), np.arange(len(keys))
        for level in range(1, self.top + 1):
            left = self._all_set(keys, left, level)
            if not len(left):
                break
            out[left] = level
        return out

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """The rounded count of each key."""
        return rounded(self.levels(keys))

    def _all_set(self, keys: np.ndarray, left: np.ndarray, level: int) -> np.ndarray:
        hit = np.ones(len(left), bool)
        for at in self._places(keys[left], level):
            hit &= (self.bits[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8) & 1).astype(bool)
        return left[hit]


def tokens(text: str | None) -> np.ndarray:
    """Hashes of the text's words and of one end."""
    return np.append(word_hashes(utf8(text)), END)


def _distinct(texts: pa.Array | pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Different runs of `size` tokens (1 or 2) in all texts, and how often each occurs."""
    found = [tokens(text.as_py()) for text in texts]
    return distinct(np.concatenate([np.zeros(0, np.uint64), *(found if size == 1 else (windows(t, size) for t in found))]))


def _word_counts(training: DataFrame) -> DataFrame:
    """(name, n) of every word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            name, n = _distinct(batch.column("text"), 1)
            yield pa.RecordBatch.from_arrays([pa.array(name.view(np.int64)), pa.array(n.astype(np.int64))], ["name", "n"])

    return training.select("text").mapInArrow(run, "name long, n long").groupBy("name").agg(F.sum("n").alias("n"))


def _by_part(names: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of `names` in the order of their parts, the parts that occur, and where each one starts."""
    part = (mix(names) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    used, starts = np.unique(part[order], return_index=True)
    return order, used, starts


def _filters(training: DataFrame, parts: int) -> DataFrame:
    """One filter for each part, with every pair of words in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            name, n = _distinct(batch.column("text"), 2)
            order, used, starts = _by_part(name, parts)
            packed = [[x.tobytes() for x in np.split(column[order], starts[1:])] if len(used) else [] for column in (name, n.astype(np.uint32))]
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *(pa.array(c, pa.binary()) for c in packed)], ["part", "names", "n"])

    def build(key: tuple, pairs: pa.Table) -> pa.Table:
        name, n = (np.frombuffer(b"".join(pairs.column(c).to_pylist()), t) for c, t in (("names", np.uint64), ("n", np.uint32)))
        order = np.argsort(name)
        values, times = distinct(name)
        own = LogBloom(values, np.add.reduceat(n[order].astype(np.int64), np.cumsum(times) - times))
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "bits": [own.bits.tobytes()], "size": [own.size], "top": pa.array([own.top], pa.int32())})

    packed = training.select("text").mapInArrow(run, "part int, names binary, n binary")
    return packed.groupBy("part").applyInArrow(build, "part int, bits binary, size long, top int")


def _wanted_words(shards: DataFrame) -> DataFrame:
    """(shard, name) of the different words in each shard."""

    def run(key: tuple, docs: pa.Table) -> pa.Table:
        names = _distinct(docs.column("text"), 1)[0].view(np.int64)
        return pa.table({"shard": pa.array(np.full(len(names), key[0].as_py()), pa.int32()), "name": names})

    return shards.groupBy("shard").applyInArrow(run, "shard int, name long")


def _wanted_pairs(shards: DataFrame, parts: int) -> DataFrame:
    """(shard, part, names) with the sorted hashes of the shard's different pairs in that part."""

    def run(key: tuple, docs: pa.Table) -> pa.Table:
        name = _distinct(docs.column("text"), 2)[0]
        order, used, starts = _by_part(name, parts)
        names = [x.tobytes() for x in np.split(name[order], starts[1:])] if len(used) else []
        shard = pa.array(np.full(len(used), key[0].as_py()), pa.int32())
        return pa.table({"shard": shard, "part": pa.array(used, pa.int32()), "names": pa.array(names, pa.binary())})

    return shards.groupBy("shard").applyInArrow(run, "shard int, part int, names binary")


def _probed(wanted: pa.Table, part: pa.Table) -> pa.Table:
    """The level of every wanted pair in one part of the filter, one byte each."""
    names = wanted.column("names").to_pylist()
    levels = np.zeros(sum(map(len, names)) // 8, np.uint8)
    if part.num_rows and len(levels):
        own = LogBloom.restored(*(part.column(c)[0].as_py() for c in ("bits", "size", "top")))
        levels = own.levels(np.frombuffer(b"".join(names), np.uint64))
    ends = np.cumsum([len(x) // 8 for x in names]).astype(int)
    answers = [x.tobytes() for x in np.split(levels, ends[:-1])] if names else []
    return wanted.select(["shard", "part"]).append_column("levels", pa.array(answers, pa.binary()))


def _looked_up(name: np.ndarray, n: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """n of each of `keys`, from sorted names; 0 for those not found."""
    name, n = np.append(name, np.uint64(2**64 - 1)), np.append(n, 0)
    at = np.searchsorted(name, keys)
    return np.where(name[at] == keys, n[at], 0)


ADDED = "n_tokens long, n_known long, train_tokens long, base_score double, score double"


def scored(docs: DataFrame, training: DataFrame, carry: list[str]) -> DataFrame:
    """Score the text of every row of `docs` under a model of the texts of `training`.

    Words are folded to lower case and each text has one end. base_score is the sum over tokens of
    log10((c + 1) / (N + V + 1)), c being a token's training count, N all and V
    the different training tokens. score is the model's log10 probability: what
    followed the previous word, smoothed by the words' own shares. What Good and Turing
    leave for unseen words is shared among as many of them as Chao's estimate expects. Null texts count as empty: one
    end. Returns the columns `carry`, then n_tokens, n_known (c > 0),
    train_tokens (N), base_score and score.
    """
    counts = saved(_word_counts(training))
    total, kinds, once, twice = (x or 0 for x in counts.agg(F.sum("n"), F.count("*"), *(F.count_if(F.col("n") == i) for i in (1, 2))).first())
    # a word and the space after it take six bytes or so
    asked = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 6
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-(total + asked) // PART_TOKENS))
    filters = saved(_filters(training, parts))

    shards = dealt(docs)
    words = _wanted_words(shards).join(counts, "name").selectExpr("shard", "name", "n", "-1 as part", "cast(null as binary) as levels")
    seen = _wanted_pairs(shards, parts).groupBy("part").cogroup(filters.groupBy("part"))
    seen = seen.applyInArrow(_probed, "shard int, part int, levels binary")
    found = words.union(seen.selectExpr("shard", "cast(null as long)", "cast(null as long)", "part", "levels"))
    new = T._parse_datatype_string(ADDED)
    carry = [c for c in carry if c not in new.names]
    schema = T.StructType([*(docs.schema[c] for c in carry), *new.fields])
    unseen = max(once, 1) / (total + 1)
    kinds_unseen = max(1.0, once * (once - 1) / (2 * (twice + 1)))

    def score(docs: pa.Table, found: pa.Table) -> pa.Table:
        # all texts at once, one after the other; pairs across two texts are left out
        sequences = [tokens(text.as_py()) for text in docs.column("text")]
        own = np.concatenate([np.zeros(0, np.uint64), *sequences])
        words = found.filter(pc.equal(found.column("part"), -1))
        name, n = words.column("name").to_numpy().view(np.uint64), words.column("n").to_numpy()
        order = np.argsort(name)
        c = _looked_up(name[order], n[order], own)
        base = np.log10((c + 1) / (total + kinds + 1))
        p = np.where(c > 0, (1 - unseen) * c / max(total, 1), unseen / kinds_unseen)
        if len(own) > 1:
            pairs = _distinct(docs.column("text"), 2)[0]
            answers = found.filter(pc.greater_equal(found.column("part"), 0)).sort_by("part").column("levels").to_pylist()
            levels = np.zeros(len(pairs), np.uint8)
            levels[_by_part(pairs, parts)[0]] = np.frombuffer(b"".join(answers), np.uint8)
            seen = np.minimum(_looked_up(pairs, rounded(levels), windows(own, 2)), np.minimum(c[:-1], c[1:]))
            p[1:] = np.where(own[:-1] != END, (PRIOR * p[1:] + seen) / (c[:-1] + PRIOR), p[1:])
        sizes = np.array([len(x) for x in sequences], np.int64)
        starts = np.cumsum(sizes) - sizes
        if len(sequences):
            sums = [np.add.reduceat(x, starts) for x in ((c > 0).astype(np.int64), base, np.log10(p))]
            rows = list(zip(sizes.tolist(), sums[0].tolist(), [total] * len(sequences), sums[1].tolist(), sums[2].tolist()))
        else:
            rows = []
        added = [pa.array(x, t) for x, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.float64()] * 2)]
        if not rows:
            added = [pa.array([], t) for t in [pa.int64()] * 3 + [pa.float64()] * 2]
        return pa.Table.from_arrays([*(docs.column(c) for c in carry), *added], schema.names)

    return shards.groupBy("shard").cogroup(found.groupBy("shard")).applyInArrow(score, schema)

"""Byte-level BPE: texts to token ids and back.

A text is split into pre-tokens. A minimal perfect hash over the vocabulary
answers for pre-tokens that are one token; all others are merged pair by pair,
lowest rank first, with a heap over a linked list of their bytes. Ranks come
from a file in tiktoken's format: one base64 token and its rank a line.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: The vocabularies' own split pattern; white space is Unicode's property of that name.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Distinct pre-tokens that a task remembers before it starts afresh.
REMEMBERED = 500_000


class PerfectHash:
    """Minimal perfect hash: n distinct byte strings to n slots without a gap."""

    def __init__(self, keys: list[bytes]):
        self.size = n = len(keys)
        self.shift = [0] * max(1, n // 3)
        buckets: list[list[int]] = [[] for _ in self.shift]
        hashes = [xxhash.xxh3_64_intdigest(k) for k in keys]
        for h in hashes:
            buckets[h % len(buckets)].append(h)
        taken = bytearray(n)
        free = n - 1
        for b in sorted(range(len(buckets)), key=lambda b: -len(buckets[b])):
            members = buckets[b]
            if len(members) == 1:  # any free slot will do: it is stored as such
                while taken[free]:
                    free -= 1
                taken[free] = 1
                self.shift[b] = -free - 1
            elif members:
                d = 0
                while len(slots := {self._slot(h, d) for h in members}) < len(members) or any(taken[s] for s in slots):
                    d += 1
                for s in slots:
                    taken[s] = 1
                self.shift[b] = d

    def _slot(self, h: int, d: int) -> int:
        return ((h >> 32) + d * (h >> 7 & 0xFFFFFF | 1) + d * d) % self.size

    def __getitem__(self, key: bytes) -> int:
        """The key's slot; any slot for a string that is no key."""
        h = xxhash.xxh3_64_intdigest(key)
        d = self.shift[h % len(self.shift)]
        return -d - 1 if d < 0 else self._slot(h, d)


class Vocabulary:
    """Ranks of byte strings, with both tiers of the lookup."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.slots = PerfectHash(list(ranks)) if ranks else None
        self.by_slot: list[tuple[bytes, int]] = [(b"", 0)] * len(ranks)
        for token, rank in ranks.items():
            self.by_slot[self.slots[token]] = (token, rank)

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)})

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one pre-token."""
        token, rank = self.by_slot[self.slots[piece]]
        return [rank] if token == piece else self.merge(piece)

    def merge(self, piece: bytes) -> list[int]:
        """Merge neighbours, lowest rank and then leftmost first, until none can be."""
        get, n = self.ranks.get, len(piece)
        after = [*range(1, n + 1), n]  # where the part that starts here ends
        before = [*range(-1, n)]
        pair = [get(piece[i : i + 2], -1) for i in range(n - 1)] + [-1]  # rank of this part joined with the next
        heap = [r << 32 | i for i, r in enumerate(pair) if r >= 0]
        heapq.heapify(heap)
        while heap:
            top = heapq.heappop(heap)
            i = top & 0xFFFFFFFF
            if pair[i] != top >> 32:
                continue
            mid = after[i]
            end = after[i] = after[mid]
            pair[mid] = pair[i] = -1
            before[end] = i
            if end < n and (r := get(piece[i : after[end]])) is not None:
                pair[i] = r
                heapq.heappush(heap, r << 32 | i)
            if i:
                j = before[i]
                pair[j] = r = get(piece[j:end], -1)
                if r >= 0:
                    heapq.heappush(heap, r << 32 | j)
        out, i = [], 0
        while i < n:
            out.append(self.ranks[piece[i : after[i]]])
            i = after[i]
        return out


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Read a rank file on the driver and send it to every worker (a few MB)."""
    return spark.sparkContext.broadcast(Vocabulary.read(path))


def encode(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Add `ids`, the token ids of column text, to every row.

    Null and empty texts get no ids; a column already called ids is replaced.
    """
    docs = docs.drop("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, own, known = regex.compile(SPLIT).findall, vocabulary.value, {}
        for batch in batches:
            flat, ends = [], [0]
            for text in batch.column("text"):
                pieces = split(text.as_py() or "")
                if len(known) > REMEMBERED:
                    known = {}
                for new in set(pieces).difference(known):
                    known[new] = array("i", own.encode(new.encode("utf-8", "surrogatepass"))).tobytes()
                ids = np.frombuffer(b"".join(map(known.__getitem__, pieces)), np.int32)
                flat.append(ids)
                ends.append(ends[-1] + len(ids))
            values = pa.array(np.concatenate([np.zeros(0, np.int32), *flat]))
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, "ids"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode(tokens: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Replace column ids by `decoded`, the bytes that the ids stand for; null ids give no bytes."""
    kept = [f for f in tokens.schema.fields if f.name not in ("ids", "decoded")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = vocabulary.value.ranks
        table: list[bytes] = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            table[rank] = token
        table = pa.array(table, pa.large_binary())
        for batch in batches:
            ids = pc.fill_null(batch.column("ids"), []) if batch.column("ids").null_count else batch.column("ids")
            tokens = pc.take(table, ids.flatten())  # their bytes lie one after the other
            starts = np.frombuffer(tokens.buffers()[1], np.int64)[: len(tokens) + 1] if len(tokens) else np.zeros(1, np.int64)
            ends = starts[np.append(0, np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False)))]
            decoded = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), tokens.buffers()[2]])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), decoded.cast(pa.binary())],
                [*(f.name for f in kept), "decoded"],
            )

    return tokens.mapInArrow(run, T.StructType([*kept, T.StructField("decoded", T.BinaryType())]))

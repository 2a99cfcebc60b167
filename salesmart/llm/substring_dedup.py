"""Removal of long strings that occur more than once in a corpus.

Every 200-byte string has an anchor: the run of 96 bytes in it whose hash is
smallest. Equal strings have equal anchors, so only stretches around an anchor that
occurs twice or more can repeat. Those stretches, once per different content, are
sorted by a suffix array; the common prefixes of neighbours tell which strings
repeat. Stretches whose anchor always comes with the same content need no sorting.

A passage that very many texts share in different surroundings gives one anchor more
stretches than a suffix array should hold. They are cut into narrower ones, each
named by all the bytes that its strings have in common, until few enough share a name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.scratch import saved
from salesmart.llm.shards import dealt
from salesmart.llm.suffixes import common_prefixes, suffix_array
from salesmart.llm.words import distinct, mix, utf8

LENGTH = 200
ANCHOR = 96
#: Bytes of text that one suffix array covers, about.
ARRAY_BYTES = 1 << 20
#: Most strings in a stretch, and in the narrower ones that a hot anchor's are cut into.
WIDTHS = (LENGTH - ANCHOR + 1, 15, 1)
#: A stretch: its anchor, a hash of its bytes, how often it occurs, where the anchor is in it, and its bytes.
PIECE = ("anchor", "content", "n", "place", "piece")

_POSITION = np.uint64((1 << 28) - 1)
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_ODD = mix(np.arange(300, 310, dtype=np.uint64)) | np.uint64(1)


def stretches(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First start, end of starts, anchor and its place for each run of strings with the same anchor."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h, size, half = np.take(_BYTES, np.frombuffer(data, np.uint8)), 1, None
    for odd in _ODD[:6]:
        half, h = h, h[:-size] * odd + h[size:]
        size *= 2
    h = mix(h[: len(data) - ANCHOR + 1] * _ODD[6] + half[64 : 64 + len(data) - ANCHOR + 1])
    least = (h & ~_POSITION) | np.arange(len(h), dtype=np.uint64)
    for step in (1, 2, 4, 8, 16, 32, LENGTH - ANCHOR + 1 - 64):
        least = np.minimum(least[:-step], least[step:])
    at = (least & _POSITION).astype(np.int64)
    first = np.append(0, np.flatnonzero(at[1:] != at[:-1]) + 1)
    return first, np.append(first[1:], len(at)), h[at[first]], at[first]


def _anchors(key: tuple, docs: pa.Table) -> pa.Table:
    found = [stretches(utf8(t.as_py()))[2] for t in docs.column("text")]
    anchor, n = distinct(np.concatenate([np.zeros(0, np.uint64), *found]))
    return pa.table({"shard": pa.array(np.full(len(n), key[0].as_py()), pa.int32()), "anchor": anchor.view(np.int64), "n": n.astype(np.int32)})


def _known(data: bytes, anchors: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """Start, end, anchor, its place and content hash of the stretches whose anchor is in the sorted array."""
    first, end, anchor, place = stretches(data)
    if len(first) and len(anchors):
        at = np.minimum(np.searchsorted(anchors, anchor), len(anchors) - 1)
        known = anchors[at] == anchor
        for a, b, name, at in zip(*(x[known].tolist() for x in (first, end, anchor.view(np.int64), place))):
            yield a, b, name, at, xxhash.xxh3_64_intdigest(data[a : b + LENGTH - 1]) - 2**63


def _pieces(docs: pa.Table, repeated: pa.Table) -> pa.Table:
    anchors, found = np.sort(repeated.column("anchor").to_numpy().view(np.uint64)), {}
    for text in docs.column("text"):
        data = utf8(text.as_py())
        for a, b, anchor, place, content in _known(data, anchors):
            own = found.setdefault((anchor, content), [data[a : b + LENGTH - 1], place - a, 0])
            own[2] += 1
    shard = docs.column("shard")[0].as_py() if docs.num_rows else 0
    rows = [(shard, *k, n, place, piece) for k, (piece, place, n) in found.items()]
    types = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
    columns = list(zip(*rows)) or [[]] * 6
    names = ["shard", "anchor", "content", "n", "place", "piece"]
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def repeated_runs(pieces: list[bytes], places: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """For each piece, first start and end of each run of strings of LENGTH bytes that occur again in any piece.

    All strings of a piece that itself occurs more than once are repeated. Every string of a
    piece holds the whole anchor at its place, so two symbols that number the different
    anchors stand for its bytes.
    """
    numbers: dict[bytes, int] = {}
    number = np.array([numbers.setdefault(p[a : a + ANCHOR], len(numbers)) for p, a in zip(pieces, places)])
    text = b"".join(p[:a] + b"\0\0" + p[a + ANCHOR :] + b"\0" for p, a in zip(pieces, places))
    text = np.frombuffer(text, np.uint8).astype(np.int64) + 1
    sizes = np.array([len(p) for p in pieces])
    ends = np.cumsum(sizes - ANCHOR + 3)
    starts = np.append(0, ends[:-1])
    text[ends - 1] = 0
    digits = np.divmod(number, int(np.sqrt(len(numbers))) + 1)
    text[starts + places], text[starts + places + 1] = digits[0] + 257, digits[1] + 257
    order = suffix_array(text)
    long = common_prefixes(text, order)[order] >= LENGTH - ANCHOR + 2
    again = np.zeros(len(text), bool)
    again[order[long]] = True
    again[order[np.flatnonzero(long) - 1]] = True

    def strings(chosen: np.ndarray) -> np.ndarray:
        """Whether a string of a chosen piece starts at each symbol."""
        first, end = starts[chosen], (starts + sizes - LENGTH + 1)[chosen]
        return np.cumsum(np.bincount(first, minlength=len(text)) - np.bincount(end, minlength=len(text))) > 0

    # no string starts at the end of a piece, so no run goes on in the next one
    again = again & strings(counts > 0) | strings(counts > 1)
    edges = np.flatnonzero(np.diff(again, prepend=False))
    of_piece = np.append(np.searchsorted(edges, starts), len(edges))
    runs = edges - np.repeat(starts, np.diff(of_piece))
    return pa.ListArray.from_arrays(pa.array(of_piece, pa.int32()), pa.array(runs, pa.int32()))


def _sorted(group: pa.Table) -> pa.Table:
    places, counts = (group.column(c).to_numpy() for c in ("place", "n"))
    runs = repeated_runs(group.column("piece").to_pylist(), places, counts)
    out = pa.table({"anchor": group.column("anchor"), "content": group.column("content"), "runs": runs})
    return out.filter(pc.greater(pc.list_value_length(runs), 0))


def _narrower(width: int):
    """Cut stretches into parts of up to `width` strings: (anchor, content, n, place, first, end, name).

    Equal strings have their anchor at the same place, so parts go by that place, and
    a part's name is a hash of the bytes that all strings with the anchor there share.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for anchor, content, n, place, piece in zip(*(batch.column(c).to_pylist() for c in PIECE)):
                strings = len(piece) - LENGTH + 1
                for low in range((place - strings + 1) // width * width, place + 1, width):
                    high = low + width - 1
                    first, end = max(0, place - high), min(strings, place - low + 1)
                    shared = piece[max(0, place - low) : place - high + LENGTH]
                    name = xxhash.xxh3_64_intdigest(shared, seed=low) - 2**63
                    rows.append((anchor, content, n, place - first, first, end, name))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64()]
            columns = list(zip(*rows)) or [[]] * 7
            names = ["anchor", "content", "n", "place", "first", "end", "name"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return run


def _repeated_runs(pieces: DataFrame, widths: tuple[int, ...] = WIDTHS) -> DataFrame:
    """Where repeated strings start in each different stretch: (anchor, content, runs).

    `pieces` holds the columns PIECE, with up to widths[0] strings in a
    piece, and only anchors that occur twice or more.
    """
    kinds = pieces.groupBy("anchor", "content").agg(F.sum("n").alias("n"), *(F.min(c).alias(c) for c in ("place", "piece")))
    # copies in several shards count each time, which can only cut an anchor's stretches earlier
    of_anchor = pieces.groupBy("anchor").agg(
        (F.min("content") != F.max("content")).alias("varied"), (F.sum(F.octet_length("piece")) > ARRAY_BYTES).alias("hot")
    )
    kinds = saved(kinds.join(of_anchor, "anchor"))
    few, many = kinds.where("varied and not hot"), kinds.where("varied and hot")
    size = few.agg(F.sum(F.octet_length("piece"))).first()[0] or 0
    arrays = F.expr(f"pmod(xxhash64(anchor), {max(1, -(-size // ARRAY_BYTES))})").alias("array")
    compared = few.select(arrays, *PIECE).groupBy("array")
    compared = compared.applyInArrow(_sorted, "anchor long, content long, runs array<int>")
    whole = F.array(F.lit(0), F.octet_length("piece") - LENGTH + 1).alias("runs")
    answers = compared.union(kinds.where("not varied").select("anchor", "content", whole))
    if len(widths) == 1 or many.isEmpty():
        return answers
    parts = many.select(*PIECE).mapInArrow(
        _narrower(widths[1]), "anchor long, content long, n long, place int, first int, end int, name long"
    )
    parts = saved(parts)
    shared = parts.groupBy("name").agg(F.sum("n").alias("all")).where("all > 1").select("name")
    cut = F.expr(f"substring(piece, first + 1, end - first + {LENGTH - 1})").alias("piece")
    parts = parts.join(shared, "name").join(many.select("anchor", "content", "piece"), ["anchor", "content"])
    parts = parts.select("anchor", "content", "n", "place", "first", "name", cut).withColumn("part", F.xxhash64("piece"))
    parts = saved(parts)
    found = _repeated_runs(parts.select(F.col("name").alias("anchor"), F.col("part").alias("content"), "n", "place", "piece"), widths[1:])
    found = found.select(F.col("anchor").alias("name"), F.col("content").alias("part"), "runs")
    moved = F.transform("runs", lambda start: start + F.col("first"))
    # a stretch has at most WIDTHS[0] strings, so these lists are short
    found = parts.join(found, ["name", "part"]).groupBy("anchor", "content").agg(F.flatten(F.collect_list(moved)).alias("runs"))
    return answers.union(found)


def without_repeats(docs: DataFrame, carry: list[str]) -> DataFrame:
    """Cut every byte that a repeated 200-byte string covers out of every text.

    A string is repeated if it starts anywhere else, in the same text or
    another; all its occurrences go, and strings are judged on the texts as
    they came. Texts count as UTF-8, null as empty. Returns the columns
    `carry`, then n_bytes, spans (start and end of each removed run, one after
    the other) and kept (the remaining bytes).
    """
    shards = dealt(docs)
    anchors = shards.groupBy("shard").applyInArrow(_anchors, "shard int, anchor long, n int")
    anchors = saved(anchors)
    repeated = anchors.join(anchors.groupBy("anchor").agg(F.sum("n").alias("all")).where("all > 1").drop("all"), "anchor")
    pieces = shards.groupBy("shard").cogroup(repeated.select("shard", "anchor").groupBy("shard"))
    pieces = saved(pieces.applyInArrow(_pieces, "shard int, anchor long, content long, n int, place int, piece binary"))
    answers = _repeated_runs(pieces.select(*PIECE))
    answers = pieces.select("shard", "anchor", "content").join(answers, ["anchor", "content"])
    schema = T.StructType([*(docs.schema[c] for c in carry), *T._parse_datatype_string("n_bytes long, spans array<long>, kept binary").fields])

    def cut(docs: pa.Table, answers: pa.Table) -> pa.Table:
        names = zip(answers.column("anchor").to_pylist(), answers.column("content").to_pylist())
        runs = dict(zip(names, answers.column("runs").to_pylist()))
        anchors = np.unique(answers.column("anchor").to_numpy().view(np.uint64))
        sizes, spans, kept = [], [], []
        for text in docs.column("text"):
            data = utf8(text.as_py())
            opened, closed = [], []
            for a, _, anchor, _, content in _known(data, anchors):
                found = runs.get((anchor, content), ())
                opened += [a + x for x in found[::2]]
                closed += [a + x + LENGTH - 1 for x in found[1::2]]
            edges = np.bincount(np.array(opened, np.int64), minlength=len(data) + 1)
            edges -= np.bincount(np.array(closed, np.int64), minlength=len(data) + 1)
            gone = np.cumsum(edges) > 0
            sizes.append(len(data))
            spans.append(np.flatnonzero(np.diff(gone, prepend=False)))
            kept.append(np.frombuffer(data, np.uint8)[~gone[:-1]].tobytes())
        added = [pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(pa.int64())), pa.array(kept, pa.binary())]
        return pa.Table.from_arrays([*(docs.column(c) for c in carry), *added], schema.names)

    return shards.groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(cut, schema)

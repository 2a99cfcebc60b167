"""Near-duplicate documents by compressed minimum-hash registers.

Every document becomes the set of its five-word shingles. A sketch deals the
shingle hashes into 128 buckets and keeps each bucket's smallest hash as a
16-bit register: its count of leading zeros and ten mantissa bits. Buckets
that no shingle falls into take the smallest of all shingles under a hash of
their own, so that equal registers stay as likely as the sets are similar for
short texts too. Four registers make a band; documents that share a band are
compared, first by the estimate from their registers, corrected for registers
that agree by chance, then on their full shingle sets.

Equal sets are folded into one node before any comparison, and a band's members
meet one pivot each instead of one another, then further pivots while they are in
different groups. Members still apart afterwards are compared only if they share one of their
rarest shingles: sets that are 75 % alike must share one of the rarest quarter plus one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.counters import counted
from salesmart.llm.scratch import only_result_stays, saved
from salesmart.llm.words import mix, shingle_set, utf8

BUCKETS = 128
BANDS = 32
MANTISSA_BITS = 10
#: Share of unequal buckets whose registers agree by chance, times 2 ** MANTISSA_BITS, for sets of equal size.
CHANCE = 0.16992
#: Five standard deviations of an estimate from 128 registers at a similarity of 0.75.
ESTIMATE_SLACK = 0.19
#: Times that members of a band still apart meet a new pivot before they meet one another.
PIVOT_TURNS = 2
#: Counters that tell rare shingles from frequent ones.
COUNTERS = 1 << 18

_SALT = mix(np.arange(1, BUCKETS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def registers(shingles: np.ndarray) -> np.ndarray:
    """128 registers of 16 bits for a non-empty set of shingle hashes."""
    bucket = (shingles >> np.uint64(57)).astype(np.int64)
    smallest = np.full(BUCKETS, np.uint64(2**64 - 1))
    # shingles are sorted, so the first of a bucket is its smallest
    first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
    used = bucket[first]
    smallest[used] = shingles[first] << np.uint64(7)
    empty = np.setdiff1d(np.arange(BUCKETS), used, assume_unique=True)
    for i in range(0, len(empty), 16):
        some = empty[i : i + 16]
        smallest[some] = mix(shingles[None, :] ^ _SALT[some][:, None]).min(axis=1)
    zeros = 53 - np.frexp((smallest >> np.uint64(11)).astype(np.float64))[1]
    mantissa = (smallest << (zeros + 1).astype(np.uint64)) >> np.uint64(64 - MANTISSA_BITS)
    return (zeros.astype(np.uint16) << np.uint16(MANTISSA_BITS)) | mantissa.astype(np.uint16)


def similarity_estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity of rows of registers, without chance agreements."""
    chance = CHANCE / 2**MANTISSA_BITS
    return ((a == b).mean(axis=-1) - chance) / (1 - chance)


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, names, bands = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(utf8(text.as_py()), size)
                counts.append(len(shingles))
                if len(shingles):
                    name = (mix(shingles).sum(), mix(shingles ^ _SALT[0]).sum())
                    names.append(np.array(name, np.uint64).tobytes())
                    bands.append(registers(shingles).view(np.int64))
                else:
                    names.append(None)
                    bands.append(None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_key"),
                    pa.array(counts, pa.int64()),
                    pa.array(names, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                ["doc_id", "text_key", "n_shingles", "node", "bands"],
            )

    return run


def _likely(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (
                    batch.column(c).flatten().to_numpy(zero_copy_only=False).view(np.uint16).reshape(-1, BUCKETS)
                    for c in ("bands_a", "bands_b")
                )
                likely = pa.array(similarity_estimate(a, b) >= threshold - ESTIMATE_SLACK)
                yield batch.select(["a", "b"]).filter(likely)

    return run


def _confirm(percent: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = lru_cache(maxsize=64)(lambda text: shingle_set(utf8(text), size))
        for batch in batches:
            same = []
            for x, y in zip(batch.column("text_a"), batch.column("text_b")):
                x, y = shingles(x.as_py()), shingles(y.as_py())
                common = len(np.intersect1d(x, y, assume_unique=True))
                same.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    return run


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(COUNTERS)).astype(np.int64)


def _shingle_counts(texts: DataFrame, size: int) -> np.ndarray:
    """About how many texts hold the shingles of each counter."""
    return counted(texts, lambda text: _counter(shingle_set(utf8(text), size)), COUNTERS)


def rarest(shingles: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The rarest shingles of a set, one of which every set at least `percent` % similar shares.

    Such a set shares percent % of these shingles or more, so it can't miss more than the others.
    All sets must be ordered by the same counts; how exact these are doesn't matter.
    """
    needed = -(-len(shingles) * percent // 100)
    return shingles[np.lexsort((shingles, counts[_counter(shingles)]))[: len(shingles) - needed + 1]]


def _rare(percent: int, size: int, counts: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(utf8(text.as_py()), size) for text in batch.column("text")]
            rare = [rarest(x, counts, percent).view(np.int64) for x in sets]
            columns = [batch.column("node"), batch.column("root"), pa.array(map(len, sets), pa.int32()), pa.array(rare, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["node", "root", "size", "rare"])

    return run


def _sharing_rare(apart: DataFrame, texts: DataFrame, percent: int, size: int) -> DataFrame:
    """Pairs (a, b) of nodes in different groups that share one of their rarest shingles."""
    found = saved(texts.join(apart.select("node", "root").distinct(), "node").select("node", "root", "text"))
    counts = _shingle_counts(found, size)
    found = found.mapInArrow(_rare(percent, size, counts), "node binary, root binary, size int, rare array<long>")
    entries = saved(found.select("node", "root", "size", F.posexplode("rare").alias("place", "shingle")))
    # the largest group of a list is never compared with itself: one side of each pair lies outside it
    largest = entries.groupBy("shingle", "root").agg(F.count("*").alias("n")).groupBy("shingle")
    largest = largest.agg(F.max_by("root", "n").alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    shared = saved(entries.join(largest, "shingle"))
    # the first shingle that two sets share, rarest first, leaves room for all others they must share
    pairs = shared.where("root <> largest").alias("x").join(
        shared.alias("y"),
        F.expr(
            "x.shingle = y.shingle and x.root <> y.root and (y.root = y.largest or x.node < y.node)"
            f" and 100 * least(x.size, y.size) >= {percent} * greatest(x.size, y.size)"
            f" and {100 + percent} * least(x.size - x.place, y.size - y.place) >= {percent} * (x.size + y.size)"
        ),
    )
    return pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


@only_result_stays
def near_duplicates(docs: DataFrame, percent: int = 75, shingle_words: int = 5) -> DataFrame:
    """Group documents whose shingle sets are at least `percent` % similar.

    Similarity is intersection over union of the sets. Returns one row per row
    of `docs` (columns doc_id and text; others are ignored) with doc_id,
    text_key (hash of the text), n_shingles, component_id (the smallest doc_id
    links lead to), kept (doc_id is component_id) and chosen (the row stands
    for its group; unlike kept, true for one text only when a doc_id repeats).
    Rows without words have no links and are kept. Rows with a null doc_id take
    part in links but never name a group; they are kept only if no row of their
    group has an id. Repeated rows are copies and share one answer.
    """
    sketches = saved(
        docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
            _sketch(shingle_words),
            "doc_id long, text_key long, n_shingles long, node binary, bands array<long>",
        )
    )
    # exact copies: one node for each distinct set, with one text to stand for it
    nodes = sketches.where("node is not null").groupBy("node").agg(
        F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_key")).alias("one"), F.first("bands").alias("bands")
    )
    nodes = saved(nodes)
    bands = nodes.select("node", F.posexplode("bands").alias("band", "key"))
    shared = bands.groupBy("band", "key").agg(F.min("node").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    members = saved(bands.join(shared, ["band", "key"]).select("band", "key", "node", "pivot"))
    met = members.select("node").distinct()
    ones = nodes.join(met, "node", "left_semi").select("node", "one.doc_id", "one.text_key")
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).alias("d").join(
        ones.alias("o"), F.expr("d.text_key = o.text_key and d.doc_id <=> o.doc_id")
    )
    texts = saved(texts.select("node", "text").dropDuplicates(["node"]))

    def confirmed(pairs: DataFrame) -> DataFrame:
        sides = [nodes.select(F.col("node").alias(x), F.col("bands").alias(f"bands_{x}")) for x in "ab"]
        likely = pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "bands_a", "bands_b")
        likely = likely.mapInArrow(_likely(percent / 100), "a binary, b binary")
        sides = [texts.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab"]
        full = likely.join(sides[1], "b").join(sides[0], "a").select("a", "b", "text_a", "text_b")
        return full.mapInArrow(_confirm(percent, shingle_words), "a binary, b binary")

    first = members.where("node <> pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
    links = saved(confirmed(first))
    groups = connected_components(links)

    def still_apart() -> DataFrame:
        """Members of bands that hold more than one group."""
        found = members.join(groups, "node", "left").select("band", "key", "node", F.coalesce("root", "node").alias("root"))
        split = found.groupBy("band", "key").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo <> hi")
        return found.join(split, ["band", "key"], "left_semi")

    for turn in range(PIVOT_TURNS):
        apart = still_apart()
        # every band takes a pivot of its own, so a member meets many different ones
        pivot = F.min_by(F.struct("node", "root"), F.xxhash64("node", "band", F.lit(turn))).alias("other")
        met = apart.join(apart.groupBy("band", "key").agg(pivot), ["band", "key"]).where("root <> other.root")
        met = met.select(F.least("node", "other.node").alias("a"), F.greatest("node", "other.node").alias("b")).distinct()
        links = saved(links.union(confirmed(met)))
        groups = connected_components(links)
    rest = confirmed(_sharing_rare(still_apart(), texts, percent, shingle_words))
    groups = connected_components(links.union(rest))
    members_of = nodes.join(groups, "node", "left").select("node", "one", F.coalesce("root", "node").alias("root"))
    least = members_of.groupBy("root").agg(F.min("one").alias("first"))
    named = members_of.join(least, "root").select("node", "first")
    return (
        sketches.drop("bands")
        .join(named, "node", "left")
        .select(
            "doc_id",
            "text_key",
            "n_shingles",
            F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
            F.expr("node is null or (doc_id <=> first.doc_id and text_key = first.text_key)").alias("chosen"),
        )
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def without_near_duplicates(docs: DataFrame, percent: int = 75, shingle_words: int = 5) -> DataFrame:
    """One document of each group of near-duplicates, with the columns of `docs`.

    Documents without words stay; exact repeats of a row are dropped.
    """
    found = near_duplicates(docs, percent, shingle_words)
    chosen = found.where("chosen").select(F.col("doc_id").alias("chosen_id"), F.col("text_key").alias("chosen_key")).distinct()
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    return (
        keyed.join(chosen, F.expr("_text_key = chosen_key and doc_id <=> chosen_id"), "left_semi")
        .dropDuplicates(["_text_key", "doc_id"])
        .drop("_text_key")
    )

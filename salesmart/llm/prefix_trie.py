"""The tree of prefixes that conversations share, without writing out rebuilt conversations.

A conversation may start with the head of another one and go on with its own
turns. The fingerprint of a run of turns is a polynomial over their hashes:
those of a head and of what follows combine into that of the whole from the two
values and the head's length alone. So the turns are fingerprinted
once, as stored, and every prefix of every rebuilt conversation follows by arithmetic.
Prefixes of equal length and fingerprint form a node. All members of a node must
agree in the digest of their last stored turn and in their parent; if any
differ, everything is fingerprinted anew with other multipliers.

Every node belongs to its smallest conversation. Subtree totals are then sums over a
node's conversations, so no pass over the tree level by level is needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.ordering import sequence
from salesmart.llm.scratch import saved

#: Fingerprints are four numbers below this prime, kept as two longs.
PRIME = np.uint64(2**31 - 1)
#: Conversation ids that are joined at a time before hashing.
PIECE = 500
NODE = ["depth", "f1", "f2"]


def multipliers(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1 << 20, int(PRIME) - 1, 4, dtype=np.uint64)


def powers(base: np.ndarray, exponents: np.ndarray) -> np.ndarray:
    """base ** exponents modulo PRIME, one row per multiplier; the group's order makes negative exponents inverses."""
    left = np.mod(exponents, int(PRIME) - 1).astype(np.uint64)
    out, square = np.ones((4, len(left)), np.uint64), base.copy()
    while left.any():
        out = np.where(left & np.uint64(1), out * square[:, None] % PRIME, out)
        square, left = square * square % PRIME, left >> np.uint64(1)
    return out


def packed(lanes: np.ndarray) -> list[pa.Array]:
    return [pa.array((lanes[i] << np.uint64(31) | lanes[i + 1]).astype(np.int64)) for i in (0, 2)]


def unpacked(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    pair = np.stack([first, second]).astype(np.uint64)
    return np.stack([pair >> np.uint64(31), pair & PRIME], axis=1).reshape(4, -1)


def _numbers(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch.column(name).to_numpy() for name in names]


def _digest_lanes(i1: np.ndarray, i2: np.ndarray) -> np.ndarray:
    halves = np.stack([i1, i2], axis=1).copy().view(np.uint32).astype(np.uint64)
    return halves.T % PRIME


RUNS = "slice int, conv_id long, pos long, f1 long, f2 long, i1 long, i2 long, chars long"


def _runs(turns: DataFrame, base: np.ndarray) -> DataFrame:
    """Every turn's place in its conversation and the fingerprint up to it, counted within each slice of the sorted turns."""
    digest = F.unhex(F.sha2(F.concat(F.octet_length("role"), F.lit(":"), "role", "text"), 256))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    dealt = turns.repartitionByRange(*order[:2], F.substring("role", 1, 20), F.substring("text", 1, 20)).sortWithinPartitions(*order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, count, total = None, 0, np.zeros((4, 1), np.uint64)
        for batch in batches:
            (conv,) = _numbers(batch, "conv_id")
            if not len(conv):
                continue
            ids = np.frombuffer(b"".join(batch.column("digest").to_pylist()), np.int64).reshape(-1, 4)
            at = np.arange(len(conv))
            start = np.maximum.accumulate(np.where(np.append(True, conv[1:] != conv[:-1]), at, 0))
            goes_on = (start == 0) & (conv[0] == last)
            pos = at - start + 1 + goes_on * count
            sums = np.cumsum(_digest_lanes(ids[:, 0], ids[:, 1]) * powers(base, pos) % PRIME, axis=1)
            sums = np.concatenate([np.zeros((4, 1), np.uint64), sums], axis=1)
            lanes = (sums[:, 1:] - sums[:, start] + goes_on * total) % PRIME
            last, count, total = conv[-1], pos[-1], lanes[:, -1:]
            slice_ = pa.array(np.full(len(conv), TaskContext.get().partitionId(), np.int32))
            columns = [slice_, conv, pos, *packed(lanes), ids[:, 0].copy(), ids[:, 1].copy(), batch.column("chars")]
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], RUN_NAMES)

    return dealt.select("conv_id", digest.alias("digest"), F.length("text").cast("long").alias("chars")).mapInArrow(run, RUNS)


RUN_NAMES = [field.split()[0] for field in RUNS.split(", ")]


def _joined_runs(runs: DataFrame, base: np.ndarray) -> DataFrame:
    """The same for whole conversations: one that goes on in the next slice takes along what came before."""
    last = F.max_by(F.struct("conv_id", "pos", "f1", "f2"), F.struct("conv_id", "pos"))
    slices = sorted(runs.groupBy("slice").agg(F.min("conv_id").alias("first"), last.alias("last")).collect())  # one per slice
    n = max((s.slice for s in slices), default=-1) + 1
    conv, count, before = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros((4, n), np.uint64)
    carried = None
    for s in slices:
        own = (s.last.conv_id, s.last.pos, unpacked(np.array([s.last.f1]), np.array([s.last.f2])))
        if carried and carried[0] == s.first:
            conv[s.slice], count[s.slice], before[:, s.slice] = s.first, carried[1], carried[2][:, 0]
            if own[0] == s.first:
                own = (own[0], own[1] + carried[1], (carried[2] + powers(base, np.array([carried[1]])) * own[2]) % PRIME)
        carried = own

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, own, pos, f1, f2 = _numbers(batch, "slice", "conv_id", "pos", "f1", "f2")
            add = np.where(conv[at] == own, count[at], 0)
            lanes = (unpacked(f1, f2) * powers(base, add) + before[:, at] * (add > 0)) % PRIME
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(pos + add), *packed(lanes), *batch.columns[5:]], RUN_NAMES)

    return runs.mapInArrow(run, RUNS).drop("slice")


MEMBERS = "conv_id long, depth long, f1 long, f2 long, p1 long, p2 long, i1 long, i2 long, chars long, is_end boolean"


def _members(runs: DataFrame, base: np.ndarray, other: Column, head: Column, longest: int) -> DataFrame:
    """(conversation, prefix) of every rebuilt conversation, from the root on, with the prefix's parent and last turn."""
    early = F.when(F.col("pos") <= longest, F.struct("pos", "f1", "f2", "i1", "i2", "chars"))
    convs = saved(runs.groupBy("conv_id").agg(F.max("pos").alias("n"), F.sort_array(F.collect_list(early)).alias("own")))
    heads = convs.select(F.col("conv_id").alias("other"), F.col("own").alias("head"))
    plans = convs.withColumns({"h": head.cast("int"), "other": other}).join(heads, "other", "left")
    plans = plans.withColumn("head", F.expr("slice(coalesce(head, array()), 1, h)")).withColumn("b", F.size("head"))
    plans = saved(plans.withColumn("total", F.expr("b + greatest(n - h, 0)")))

    none = F.lit(0).cast("long")
    root = plans.select("conv_id", *(none.alias(c) for c in ("depth", "f1", "f2", "p1", "p2", "i1", "i2", "chars")), (F.col("total") == 0).alias("is_end"))
    turn = plans.select("conv_id", "total", "head", F.posexplode("head").alias("at", "t"))
    parent = [F.expr(f"if(at = 0, 0L, get(head, at - 1).{f})").alias(p) for f, p in (("f1", "p1"), ("f2", "p2"))]
    early_turns = turn.select("conv_id", (F.col("at") + 1).cast("long").alias("depth"), "t.f1", "t.f2", *parent, "t.i1", "t.i2", "t.chars", (F.col("total") == F.col("at") + 1).alias("is_end"))

    ends = [F.expr(f"coalesce(get({a}, {i} - 1).{f}, 0L)").alias(n) for a, i, f, n in (("own", "h", "f1", "o1"), ("own", "h", "f2", "o2"), ("head", "b", "f1", "b1"), ("head", "b", "f2", "b2"))]
    late = runs.join(plans.where("n > h").select("conv_id", "h", "b", "total", *ends), "conv_id").where("pos > h")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pos, h, b, total, i1, i2 = _numbers(batch, "pos", "h", "b", "total", "i1", "i2")
            whole, skipped, start = (unpacked(*_numbers(batch, *names)) for names in (("f1", "f2"), ("o1", "o2"), ("b1", "b2")))
            depth = pos + b - h
            lanes = (start + powers(base, b.astype(np.int64) - h) * ((whole + PRIME - skipped) % PRIME)) % PRIME
            parent = (lanes + PRIME - _digest_lanes(i1, i2) * powers(base, depth) % PRIME) % PRIME
            columns = [batch.column("conv_id"), pa.array(depth), *packed(lanes), *packed(parent), *(batch.column(c) for c in ("i1", "i2", "chars")), pa.array(depth == total)]
            yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in MEMBERS.split(", ")])

    return root.union(early_turns).union(late.mapInArrow(run, MEMBERS))


def _end_digests(members: DataFrame) -> DataFrame:
    """Per node where conversations end: SHA-256 of their ids, ascending and joined by commas."""
    ends = members.where("is_end").select(*NODE, "conv_id")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(zip(*(c.to_pylist() for c in batch.columns)))
            starts = [0]
            for i in range(1, len(rows)):
                if rows[i][:3] != rows[i - 1][:3] or i - starts[-1] == PIECE:
                    starts.append(i)
            found = [(*rows[a], ",".join(str(r[3]) for r in rows[a:b])) for a, b in zip(starts, [*starts[1:], len(rows)]) if b > a]
            yield pa.RecordBatch.from_pylist([dict(zip([*NODE, "conv_id", "ids"], r)) for r in found], schema=piece_schema)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *key, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if key == node:
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(digest_schema.names, r)) for r in done], schema=digest_schema)
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip(digest_schema.names, (*node, state.hexdigest())))], schema=digest_schema)

    key_fields = [(c, pa.int64()) for c in NODE]
    piece_schema = pa.schema([*key_fields, ("conv_id", pa.int64()), ("ids", pa.string())])
    digest_schema = pa.schema([*key_fields, ("ends_sha256", pa.string())])
    ordered = ends.repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
    parts = ordered.mapInArrow(pieces, "depth long, f1 long, f2 long, conv_id long, ids string")
    parts = parts.repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    return parts.mapInArrow(digests, "depth long, f1 long, f2 long, ends_sha256 string")


def _grouped(turns: DataFrame, other: Column, head: Column, longest: int, draws: Iterator[np.ndarray]) -> tuple[DataFrame, DataFrame]:
    """Members and nodes, under the first multipliers that tell all different prefixes apart."""
    for base in draws:
        members = saved(_members(_joined_runs(saved(_runs(turns, base)), base), base, other, head, longest))
        same = [f(c).alias(f"{f.__name__}_{c}") for c in ("p1", "p2", "i1", "i2") for f in (F.min, F.max)]
        nodes = saved(members.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"), *same))
        if nodes.where(" or ".join(f"min_{c} <> max_{c}" for c in ("p1", "p2", "i1", "i2"))).isEmpty():
            return members, nodes.select(*NODE, "conv_id", "n_convs", "chars", F.col("min_p1").alias("p1"), F.col("min_p2").alias("p2"))
    raise ValueError("no multipliers left to try")


def prefix_tree(
    conversations: DataFrame,
    other: Column | None = None,
    head: Column | None = None,
    longest: int = 5,
    draws: Iterator[np.ndarray] | None = None,
) -> DataFrame:
    """One row per different prefix of the rebuilt conversations of `conversations` (conv_id, turn, role, text).

    A rebuilt conversation has the first `head` turns (`longest` at most) of conversation `other`, as stored, then its own
    turns after its first `head`; both are expressions of conv_id, and by default every
    conversation stays as it is. Turns are ordered by turn, null first, then role and text.
    Null roles and texts count as empty; rows without a conv_id are left out; an empty table gives no rows.

    Returns conv_id (smallest member), depth, parent_conv_id (null for the root), n_convs, n_children,
    n_leaves, saved_tokens (characters that need not be stored again in the subtree) and
    ends_sha256 (digest of the ids of conversations that end here).
    """
    other = F.col("conv_id") if other is None else other
    head = F.lit(0) if head is None else head
    clean = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    turns = conversations.where("conv_id is not null").select("conv_id", "turn", *clean)
    members, nodes = _grouped(turns, other, head, longest, draws or map(multipliers, range(1, 9)))

    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("p1").alias("f1"), F.col("p2").alias("f2"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("f1").alias("p1"), F.col("f2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    tree = nodes.join(children.agg(F.count("*").alias("n_children")), NODE, "left").join(parents, ["depth", "p1", "p2"], "left")
    saving = ((F.col("n_convs") - 1) * F.col("chars")).alias("saving")
    tree = saved(tree.select(*NODE, "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), saving))

    owned = tree.groupBy("conv_id").agg(F.count_if(F.col("n_children") == 0).alias("leaves"), F.sum("saving").alias("savings"))
    below = members.join(owned, "conv_id").groupBy(*NODE).agg(F.sum("leaves").alias("n_leaves"), F.sum("savings").alias("savings"))
    # what a node's owner saves nearer to the root is not part of the node's subtree
    shared = tree.where("n_convs > 1").select("conv_id", "depth", "saving")
    above = sequence(shared, [F.col("depth")], "place", within=("conv_id",), running=("saving", "so_far"))
    above = above.select("conv_id", "depth", (F.col("so_far") - F.col("saving")).alias("above"))

    facts = tree.join(below, NODE).join(above, ["conv_id", "depth"], "left").join(_end_digests(members), NODE, "left")
    return facts.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.when(F.col("n_convs") > 1, F.col("savings") - F.col("above")).otherwise(0).cast("long").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )

"""Near-duplicate vectors by a pivot-permutation index.

Vectors that lie far apart serve as reference points, so that a large group of
near vectors shares its points instead of taking many. Each vector is
described by its nearest reference points in order. Vectors that share two of
them are in one inverted list, whose members are compared exactly, block by
block. Equal vectors are one entry with a count.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.scratch import saved

#: Members of an inverted list that are compared at once.
BLOCK = 1000
#: Vectors from which each reference point is chosen, on average.
CANDIDATES = 8


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Rows of equal length as unit vectors in double precision."""
    x = np.array(vectors.to_pylist(), np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True) if len(x) else x


def spread(x: np.ndarray, most: int, threshold: float) -> np.ndarray:
    """Up to `most` rows of `x`, each the farthest from those before it; none within `threshold` of another."""
    taken, closest = [0], x @ x[0]
    while len(taken) < most and closest.min() < threshold:
        taken.append(int(closest.argmin()))
        closest = np.maximum(closest, x @ x[taken[-1]])
    return x[taken]


def nearest(x: np.ndarray, pivots: np.ndarray, depth: int) -> np.ndarray:
    """Numbers of the `depth` nearest pivots of each row, nearest first."""
    return np.argsort(-(x @ pivots.T), axis=1, kind="stable")[:, :depth].astype(np.int32)


def _smallest_reachable(near: np.ndarray) -> np.ndarray:
    """Smallest row number that links lead to, for each row of a symmetric link matrix."""
    label = np.arange(len(near))
    while True:
        least = np.minimum(label, np.where(near, label[None, :], len(near)).min(axis=1, initial=len(near)))
        least = least[least]
        if (least == label).all():
            return label
        label = least


def near_vectors(
    rows: DataFrame, threshold: float = 0.95, pivots: int = 256, depth: int = 5, vector: str = "embedding", key: str = "vec_id"
) -> DataFrame:
    """Links between vectors with a cosine of at least `threshold`, found through the index.

    Every row is indexed; up to `pivots` reference points that lie apart are chosen
    among the vectors with the smallest hashes. A pair is found if it shares two of its `depth` nearest
    points. Returns one row per row: the key, n_links (other rows linked
    directly), component_id (smallest key that links lead to) and kept
    (component_id is the key). Vectors that are null, zero or hold null or
    non-finite parts have no links; vectors of different lengths never link.
    """
    parts = F.col("_v")
    fine = F.forall(parts, lambda p: p.isNotNull() & ~F.isnan(p) & (F.abs(p) < float("inf"))) & F.exists(parts, lambda p: p != 0)
    rows = rows.select(F.col(key).alias("_id"), F.col(vector).cast("array<double>").alias("_v"))
    name = F.unhex(F.md5(F.to_json(F.struct("_v"))))
    rows = saved(rows.withColumn("node", F.when(F.coalesce(fine, F.lit(False)), name)))
    nodes = rows.where("node is not null").groupBy("node").agg(F.min("_id").alias("id"), F.count("*").alias("n"), F.first("_v").alias("v"))
    nodes = saved(nodes.withColumn("size", F.size("v")))
    points: dict[int, list] = {}
    for r in nodes.orderBy("node").limit(CANDIDATES * pivots).collect():
        points.setdefault(r["size"], []).append(r["v"])
    # lengths that no reference point has share one list each
    points = {k: spread(unit_rows(pa.array(v)), pivots, threshold) for k, v in points.items()}

    def describe(batches):
        for batch in batches:
            sizes, order, lists = batch.column("size").to_numpy(), [None] * batch.num_rows, [None] * batch.num_rows
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                if size in points:
                    found = nearest(unit_rows(batch.column("v").take(pa.array(at))), points[size], depth)
                else:
                    found = np.zeros((len(at), 1), np.int32)
                for i, o in zip(at, found):
                    o = order[i] = sorted(o.tolist())
                    lists[i] = [a * pivots + b for a, b in combinations(o, 2)] or [o[0] * pivots + o[0]]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("node", "n", "v", "size")), *(pa.array(x, pa.list_(pa.int32())) for x in (order, lists))],
                ["node", "n", "v", "size", "points", "lists"],
            )

    described = nodes.select("node", "n", "v", "size").mapInArrow(describe, "node binary, n long, v array<double>, size int, points array<int>, lists array<int>")
    entries = saved(described.withColumn("list", F.explode("lists")).drop("lists"))
    blocks = entries.groupBy("size", "list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("m")).where("m > 1")
    dealt = entries.join(blocks.drop("m"), ["size", "list"]).withColumn("own", F.expr("cast(pmod(xxhash64(node), blocks) as int)"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = dealt.select("*", other).withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})

    def compare(group: pa.Table) -> pa.Table:
        x, own = unit_rows(group.column("v")), group.column("own").to_numpy()
        i, j, here = (group.column(c)[0].as_py() for c in ("i", "j", "list"))
        near = x @ x.T >= threshold
        np.fill_diagonal(near, False)
        if i != j:
            near &= own[:, None] != own[None, :]
        # a pair counts in the first list that both are in: that of the two smallest points they share
        low, high = divmod(here, pivots)
        has = np.zeros((len(x), pivots), np.float32)
        for row, own_points in zip(has, group.column("points").to_pylist()):
            row[[p for p in own_points if p < high and p != low]] = 1
        first = near & (has @ has.T == 0)
        n = (first @ group.column("n").to_numpy().astype(float)).astype(np.int64)
        root = _smallest_reachable(near)
        linked = near.any(axis=1)
        out = pa.table({"node": group.column("node"), "n": n, "root": group.column("node").take(pa.array(root))})
        return out.filter(pa.array(linked))

    found = dealt.select("node", "n", "v", "points", "size", "list", "i", "j", "own").groupBy("size", "list", "i", "j")
    found = saved(found.applyInArrow(compare, "node binary, n long, root binary"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("n").alias("links"))
    named = nodes.select("node", "id", "n").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = named.groupBy("root").agg(F.min("id").alias("component_id"))
    named = named.join(least, "root").join(links, "node", "left")
    named = named.select("node", "component_id", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    joined = rows.select("_id", "node").join(named, "node", "left")
    component = F.when(F.isnull("node"), F.col("_id")).otherwise(F.col("component_id"))
    return joined.select(
        F.col("_id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("_id")).alias("kept")
    )

"""Group vectors around centroids, with distances read from lookup tables.

Components are scaled to whole numbers, so few different values occur. In every
round each task tabulates, for one dimension after another, the squared difference between the
values that occur and all centroids; a vector's distances are sums of table rows.
All sums are exact, so the result doesn't depend on how rows are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.scratch import saved

#: Scaled components beyond this count as this, so that sums stay exact in 64 bits.
LARGEST = 1 << 24
#: Vectors whose distances are summed at a time.
BLOCK = 4096


def whole_vectors(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """(vec_id, codes) of the vectors with `width` finite components, each floor(scale * x)."""
    usable = F.expr(f"size(embedding) = {width} and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
    code = F.expr(f"transform(embedding, x -> cast(floor(least(greatest({scale} * cast(x as double), -{LARGEST}), {LARGEST})) as int))")
    return vectors.where(usable).select("vec_id", code.alias("codes"))


def distances(codes: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every row of `codes` to every centroid, by table lookup."""
    total = np.zeros((len(codes), len(centroids)), np.int64)
    for column, centres in zip(codes.T, centroids.T):
        values, at = np.unique(column, return_inverse=True)
        total += ((values[:, None] - centres) ** 2)[at]
    return total


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            yield part, part.column("codes").flatten().to_numpy().astype(np.int64).reshape(-1, width)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's mean over its vectors, rounded down; without any it stays."""
    k, width = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = np.zeros(k, np.int64), np.zeros((k, width), np.int64)
        for _, codes in _blocks(batches, width):
            nearest = distances(codes, centroids).argmin(axis=1)
            n += np.bincount(nearest, minlength=k)
            np.add.at(sums, nearest, codes)
        used = np.flatnonzero(n)
        columns = [pa.array(used.astype(np.int32)), pa.array(n[used]), pa.array(sums[used].tolist(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", "sums"])

    parts = vectors.mapInArrow(run, "cluster int, n long, sums array<long>")
    totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(width))).alias("sums"))
    moved = centroids.copy()
    for row in totals.collect():  # one per centroid
        moved[row.cluster] = np.array(row.sums) // row.n
    return moved


ADDED = "cluster int, distance long"


def clustered(vectors: DataFrame, k: int = 40, rounds: int = 5, width: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """Nearest centroid of every vector of `vectors` (vec_id, embedding) after `rounds` rounds.

    The first centroids are the k vectors with the smallest SHA-256 of
    "seed:vec_id", repeated ids in the order of their components; ties between centroids go to the smaller number. Returns vec_id,
    cluster, distance (squared), cluster_inertia, inertia (distances summed over
    the cluster and over all) and centroid (whole numbers). Vectors of another
    width, or with null or non-finite components, are left out; with fewer than
    k vectors there are fewer centroids, and an empty table gives an empty one.
    """
    table = saved(whole_vectors(vectors, width, scale))
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = table.orderBy(key.asc_nulls_last(), "codes").limit(k).collect()
    centroids = np.array([r.codes for r in first], np.int64).reshape(-1, width)
    for _ in range(rounds if first else 0):
        centroids = _moved(table, centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, codes in _blocks(batches, width):
            found = distances(codes, centroids)
            nearest = found.argmin(axis=1)
            columns = [part.column("vec_id"), pa.array(nearest.astype(np.int32)), pa.array(found[np.arange(len(found)), nearest])]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    schema = T.StructType([table.schema["vec_id"], *T._parse_datatype_string(ADDED).fields])
    nearest = saved(table.mapInArrow(run, schema))
    sums = {r.cluster: r.n for r in nearest.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}  # one per centroid
    rows = [(i, sums.get(i, 0), sum(sums.values()), c.tolist()) for i, c in enumerate(centroids)]
    facts = vectors.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return nearest.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")

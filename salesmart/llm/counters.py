"""Counts over all texts in a fixed number of counters."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Parts that the counters are added up in, each by one task.
PARTS = 16


def counted(texts: DataFrame, places: Callable[[str | None], np.ndarray], counters: int) -> np.ndarray:
    """How often `places` names each counter, over column text; `counters` is a multiple of PARTS.

    Each task packs its counts into one row per part, so rows grow neither with
    the texts nor with the counters in use.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(counters, np.int64)
        for batch in batches:
            for i in range(0, batch.num_rows, 100):
                found = [places(text.as_py()) for text in batch.column("text")[i : i + 100]]
                total += np.bincount(np.concatenate(found), minlength=counters)
        if total.any():
            packed = [part.tobytes() for part in np.split(total, PARTS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array(packed, pa.binary())], ["part", "counts"])

    def add(key: tuple, rows: pa.Table) -> pa.Table:
        total = np.zeros(counters // PARTS, np.int64)
        for counts in rows.column("counts"):
            total += np.frombuffer(counts.as_py(), np.int64)
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "part int, counts binary"
    rows = texts.select("text").mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect()  # PARTS at most
    packed = b"".join(bytes(row.counts) for row in sorted(rows, key=lambda row: row.part))
    return np.frombuffer(packed, np.int64) if rows else np.zeros(counters, np.int64)

"""Interleave sources so that every stretch of the corpus holds its target mix.

Each source's documents are shuffled and cut into blocks of equal size. Block j
of a source with share w may be placed from slot floor(j / w) on and must be
placed before slot ceil((j + 1) / w); the earliest deadline goes first. Until a
source runs out, every source is then less than one block away from its share
at any point. When one has run out, the others share its part. Every document
is used exactly once.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from salesmart.llm.scratch import saved

#: Shares are whole multiples of 1 / UNITS, so after every UNITS slots each
#: source has exactly its share, and the next UNITS can be filled on their own.
UNITS = 1 << 16
#: Documents of a source that are put in order together.
CHUNK_ROWS = 1000

Phase = tuple[list[tuple[int, int, int]], int, int]


def shares(weights: dict[int, float]) -> dict[int, int]:
    """Weights as whole units that sum to UNITS, each at least one."""
    total = sum(weights.values())
    units = {k: max(1, int(UNITS * w / total)) for k, w in weights.items()}
    units[max(units, key=units.get)] += UNITS - sum(units.values())
    return units


def phases(blocks: dict[int, int], weights: dict[int, float]) -> list[Phase]:
    """Stretches of slots with the same sources: ([(source, units, first block)], first slot, length)."""
    done, start, out = dict.fromkeys(blocks, 0), 0, []
    while live := {k: blocks[k] - done[k] for k in blocks if done[k] < blocks[k]}:
        units = shares({k: weights[k] for k in live})
        length = min(-(-left * UNITS // units[k]) for k, left in live.items())
        out.append(([(k, units[k], done[k]) for k in live], start, length))
        at_end = allocated(out[-1][0], length)
        for k in live:
            done[k] = min(blocks[k], done[k] + at_end[k])
        start += length
    return out


def allocated(sources: list[tuple[int, int, int]], slots: int) -> dict[int, int]:
    """Blocks of each source placed in the first `slots` slots of a phase."""
    rounds = slots // UNITS
    rest = Counter(k for k, _, _ in placed(sources, rounds * UNITS, slots))
    return {k: rounds * u + rest[k] for k, u, _ in sources}


def placed(sources: list[tuple[int, int, int]], low: int, high: int) -> Iterator[tuple[int, int, int]]:
    """(source, block, slot) for slots low (a multiple of UNITS) to high - 1 of a phase, earliest deadline first."""
    units, first = {k: u for k, u, _ in sources}, {k: b for k, _, b in sources}
    done = {k: low // UNITS * u for k, u, _ in sources}
    waiting = [(done[k] * UNITS // units[k], k) for k in units]  # by release
    ready: list[tuple[int, int]] = []  # by deadline
    heapq.heapify(waiting)
    for slot in range(low, high):
        while waiting and waiting[0][0] <= slot:
            k = heapq.heappop(waiting)[1]
            heapq.heappush(ready, (-(-(done[k] + 1) * UNITS // units[k]), k))
        if ready:
            k = heapq.heappop(ready)[1]
            yield k, first[k] + done[k], slot
            done[k] += 1
            heapq.heappush(waiting, (done[k] * UNITS // units[k], k))


def schedule(spark: SparkSession, blocks: dict[int, int], weights: dict[int, float]) -> DataFrame:
    """Slot of every block: (source_no, block, slot). Each task fills its own stretch of slots."""
    plan = phases(blocks, weights)
    parts = [(i, low) for i, (_, _, length) in enumerate(plan) for low in range(0, length, UNITS)]

    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i, low in zip(frame["phase"], frame["low"]):
                sources, start, length = plan[i]
                rows = [(k, b, start + s) for k, b, s in placed(sources, low, min(length, low + UNITS)) if b < blocks[k]]
                yield pd.DataFrame(rows, columns=["source_no", "block", "slot"])

    tasks = spark.createDataFrame(parts, "phase int, low long").repartition(max(1, min(len(parts), 1000)))
    return tasks.mapInPandas(fill, "source_no int, block long, slot long")


def mixed(
    docs: DataFrame, weights: dict[str | None, float] | None = None, temperature: float = 0.5, block_bytes: int = 1 << 20
) -> DataFrame:
    """Add source_no, block, slot and position to every row of `docs`.

    Reading rows by (slot, position) gives the mix. `weights` maps sources to
    target shares of the bytes (any positive numbers; a source that is missing counts 1). Without
    it a source weighs its size to the power `temperature`: 1 keeps the natural
    mix, 0 makes all equal. A null source is a source of its own; null and
    empty texts count one byte. Repeated rows all stay. A document longer than
    a block takes the place of several. The sources, not the documents, are
    listed on the driver.
    """
    added = ("source_no", "block", "slot", "position")
    rows = docs.drop(*added).withColumn("_size", F.greatest(F.octet_length("text"), F.lit(1)).cast("long"))
    sizes = rows.groupBy("source").agg(F.count("*").alias("n"), F.sum("_size").alias("size")).collect()
    spark = docs.sparkSession
    sizes.sort(key=lambda r: (r.source is None, r.source))
    listed = T.StructType([T.StructField("_source", docs.schema["source"].dataType), *T._parse_datatype_string("source_no int, _chunks long").fields])
    sources = F.broadcast(spark.createDataFrame([(r.source, i, -(-r.n // CHUNK_ROWS)) for i, r in enumerate(sizes)], listed))
    if weights is None:
        shares_of = {i: float(r["size"]) ** temperature for i, r in enumerate(sizes)}
    else:
        shares_of = {i: float(weights.get(r.source, 1)) for i, r in enumerate(sizes)}
    slots = saved(schedule(spark, {i: -(-r["size"] // block_bytes) for i, r in enumerate(sizes)}, shares_of))

    rows = rows.join(sources, F.expr("source <=> _source")).withColumn("position", F.xxhash64("doc_id", "text"))
    rows = rows.withColumn("_chunk", F.expr("pmod(position, _chunks)")).drop("_source", "_chunks")
    chunks = rows.groupBy("source_no", "_chunk").agg(F.sum("_size").alias("_before"))
    before = Window.partitionBy("source_no").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_before", F.coalesce(F.sum("_before").over(before), F.lit(0)))
    inside = Window.partitionBy("source_no", "_chunk").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("_before") + F.coalesce(F.sum("_size").over(inside), F.lit(0))
    blocks = rows.join(chunks, ["source_no", "_chunk"]).withColumn("block", F.floor(start / F.lit(block_bytes)).cast("long"))
    # a chunk's number comes first in the order of a source, the hash second
    blocks = blocks.join(slots, ["source_no", "block"])
    return blocks.select(*docs.drop(*added).columns, *added)


def in_order(mix: DataFrame) -> DataFrame:
    """Rows of mixed() in the order of the mix, without its added columns."""
    ordered = mix.repartitionByRange("slot", "position").sortWithinPartitions("slot", "position")
    return ordered.drop("source_no", "block", "slot", "position")

"""Texts chosen by id, without moving the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter for each chosen id, and in all (32 MB).
BITS_PER_ID = 16
MOST_BITS = 1 << 28
#: Bits in one of the bitmaps that Spark builds.
BITMAP_BITS = 1 << 15


def chosen_texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Column text of the rows of `docs` whose doc_id is in the only column of `ids`.

    A filter of bounded size, broadcast as bitmaps, first drops nearly all other rows
    where they are read; only the rest is shuffled for the exact join. With more ids
    than the filter can tell apart it drops fewer rows, and the result stays the same.
    Rows with a null doc_id are never chosen.
    """
    docs = docs.select("doc_id", "text")
    ids = ids.select(F.col(ids.columns[0]).cast(docs.schema["doc_id"].dataType).alias("chosen")).where("chosen is not null").distinct()
    bitmaps = min(max(1, -(-ids.count() * BITS_PER_ID // BITMAP_BITS)), MOST_BITS // BITMAP_BITS)

    def place(column: str) -> F.Column:
        return F.expr(f"pmod(xxhash64({column}), {bitmaps * BITMAP_BITS}L)")

    placed = ids.select(place("chosen").alias("place"))
    bits = placed.groupBy(F.expr(f"place div {BITMAP_BITS}").alias("bitmap")).agg(
        F.bitmap_construct_agg(F.col("place") % BITMAP_BITS).alias("bits")
    )
    near = docs.withColumn("place", place("doc_id")).join(F.broadcast(bits), F.expr(f"place div {BITMAP_BITS} = bitmap"))
    byte = f"cast(conv(hex(substring(bits, cast(place % {BITMAP_BITS} div 8 + 1 as int), 1)), 16, 10) as bigint)"
    near = near.where(f"getbit({byte}, cast(place % 8 as int)) = 1")
    # a semi join would be moved below the filter, and all texts shuffled
    return near.join(ids.hint("merge"), F.expr("doc_id = chosen")).select("text")

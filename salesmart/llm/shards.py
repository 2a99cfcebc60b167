"""Documents in groups of bounded size, for lookups shared by a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dealt(docs: DataFrame, shard_bytes: int = 16 << 20, least: int | None = None) -> DataFrame:
    """Add `shard`: groups of about `shard_bytes` of text, at least `least` (default: one per shuffle partition).

    Rows are dealt by a hash of doc_id and text, so that no key, source or
    group of copies decides how much a group holds.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    least = least or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = max(least, -(-size // shard_bytes))
    return docs.withColumn("shard", F.expr(f"cast(pmod(xxhash64(doc_id, text), {shards}) as int)"))

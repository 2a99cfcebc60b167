"""Readers for the till feed, the product catalogue and the supplier master.

Every reader declares its schema, so no job depends on schema inference and
Parquet column pruning and filter pushdown apply from the first operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schema import POS_LINES, PRODUCT_LIST, PROVIDERS


#: Feed lines that one task sorts or moves, about; a line takes some 200 bytes while it is sorted.
LINES_PER_TASK = 1_000_000
#: Bytes of a feed file that hold so many lines.
SPLIT_BYTES = 32 << 20


def session_for(spark: SparkSession, lines: int) -> SparkSession:
    """A session with the settings of `spark` that cuts a feed of so many lines into tasks of bounded size.

    Only jobs planned in it have more shuffle partitions and smaller input splits.
    """
    own = spark.newSession()
    settings = dict(spark.conf.getAll)
    partitions = max(int(settings.get("spark.sql.shuffle.partitions", "200")), -(-lines // LINES_PER_TASK))
    settings |= {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES)}
    for name, value in settings.items():
        if own.conf.get(name, None) != value:
            own.conf.set(name, value)
    return own


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_pos_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(POS_LINES).parquet(table_path(data_dir, "pos_lines"))


def read_large_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed for jobs that move whole lines, in a session made for its length (see session_for)."""
    return read_pos_lines(session_for(spark, read_pos_lines(spark, data_dir).count()), data_dir)


def read_product_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(PRODUCT_LIST).parquet(table_path(data_dir, "product_list"))


def read_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(PROVIDERS).parquet(table_path(data_dir, "providers"))

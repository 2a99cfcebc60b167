"""Tables kept current from new feed lines, batch by batch.

A batch is a range of feed_seq. It writes folders of its own and then one commit
that covers all tables of a store; readers see committed batches only. A
batch that stopped halfway is written again as a whole, and running a
committed one again changes nothing.

Which sale ids were seen before is looked up in folders of neighbouring ids. Tills number
their sales upwards, so a batch reads the few folders around its own ids, whatever
the length of the history.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from ..functions.ordering import sequence
from ..operators import cleaning, star
from ..schema import CLEAN_COLUMNS, CLEAN_SALES, DIM_PRODUCT, DIM_SUPPLIER, FACT_COLUMNS, FACT_SALES
from ..sources.commits import CommitLog
from ..sources.feed import read_large_feed, read_providers
from ..sources.storage import run_dir

SEEN_IDS = StructType([StructField("sale_id", LongType()), StructField("id_range", LongType())])


class BatchStore:
    """Parquet tables under `path`, each with one folder per batch, and a log of committed batches."""

    def __init__(self, spark: SparkSession, path: str, ids_per_folder: int = 1 << 20):
        self.spark = spark
        self.path = path.rstrip("/")
        self.ids_per_folder = ids_per_folder
        self.commits = CommitLog(spark, f"{self.path}/commits")

    def _write(self, df: DataFrame, table: str, batch: int, *partition_by: str) -> None:
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{self.path}/{table}/batch={batch}")

    def _read(self, table: str, schema: StructType, last: int | None) -> DataFrame:
        """Rows of the batches up to `last`."""
        schema = StructType([*schema.fields, StructField("batch", IntegerType())])
        if last is None or last < 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{table}").filter(F.col("batch") <= last)

    def last_commit(self) -> tuple[int, int] | None:
        """The last committed batch and the feed_seq it reached."""
        last = self.commits.last()
        return (last[0], last[1]["high"]) if last else None

    def commit(self, batch: int, high: int) -> None:
        """Make the batch part of every table; it holds the feed up to `high`."""
        self.commits.add(batch, {"high": high})

    def _last_batch(self) -> int | None:
        return (self.commits.numbers() or [None])[-1]

    def seen_near(self, lines: DataFrame, batch: int) -> DataFrame:
        """Ids of batches before `batch`, from the folders that hold the ids of `lines`."""
        ranges = [r[0] for r in lines.select(self._id_range()).distinct().collect()]
        return self._read("seen", SEEN_IDS, batch - 1).filter(F.col("id_range").isin(ranges)).select("sale_id")

    def _id_range(self):
        return F.coalesce(F.floor(F.col("sale_id") / self.ids_per_folder), F.lit(-1)).alias("id_range")

    def merge_batch(self, lines: DataFrame, batch: int, in_order: Callable[[DataFrame], None] | None = None) -> None:
        """Clean one batch of feed lines against every id seen before and write it; a committed batch stays as it is.

        Only the first copy of each id in the batch is looked up, and before the whole lines are moved.
        `in_order` sees the flagged lines before anything is written, and may raise an error.
        """
        last = self._last_batch()
        if last is not None and batch <= last:
            return
        flagged = cleaning.flag_lines(lines.drop("received_at"), self.seen_near(lines, batch) if batch else None)
        flagged = cleaning.texts_of_rejected(flagged).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if in_order is not None:
                in_order(flagged)
            self._write_tables(flagged, batch)
            # one file for each range of ids, however many tasks hold lines of it
            new = flagged.filter("is_first").select("sale_id", self._id_range()).repartition("id_range")
            self._write(new, "seen", batch, "id_range")
        finally:
            flagged.unpersist()

    def _write_tables(self, flagged: DataFrame, batch: int) -> None:
        raise NotImplementedError


class CleanStore(BatchStore):
    """The clean sales table and its quarantine."""

    def _write_tables(self, flagged: DataFrame, batch: int) -> None:
        self._write(cleaning.clean_from_flags(flagged), "clean", batch)
        self._write(cleaning.rejected_from_flags(flagged), "rejected", batch)

    def clean(self) -> DataFrame:
        """Every clean line of the committed batches."""
        return self._read("clean", CLEAN_SALES, self._last_batch()).select(*CLEAN_COLUMNS)

    def clean_batch(self, batch: int) -> DataFrame:
        """The clean lines of one batch, committed or not."""
        return self._read("clean", CLEAN_SALES, batch).filter(F.col("batch") == batch).select(*CLEAN_COLUMNS)


class StarStore(BatchStore):
    """The star schema: fact and product rows never change once committed, the suppliers are those of the last batch.

    Product ids go on from the highest one stored, in the order of first sale, so
    any split into batches numbers products as one run over the whole feed does.
    """

    def __init__(self, spark: SparkSession, path: str, providers: DataFrame, ids_per_folder: int = 1 << 20):
        super().__init__(spark, path, ids_per_folder)
        self.providers = providers

    def _write_tables(self, flagged: DataFrame, batch: int) -> None:
        clean = cleaning.clean_from_flags(flagged)
        known = self._read("dim_product", DIM_PRODUCT, batch - 1)
        highest = known.agg(F.max("product_id")).first()[0] or 0
        new = star.product_attributes(clean).join(known.select("product"), "product", "left_anti")
        new = sequence(new, [F.col("first_seq").asc()], "place").withColumn("product_id", F.col("place") + highest)
        self._write(new.select(*DIM_PRODUCT.names), "dim_product", batch)
        self._write(star.fact_sales(clean, self._read("dim_product", DIM_PRODUCT, batch)), "fact_sales", batch)
        self._write(star.dim_supplier(self.providers), "dim_supplier", batch)

    def tables(self) -> dict[str, DataFrame]:
        """fact_sales, dim_product and dim_supplier, all as of the last committed batch."""
        last = self._last_batch()
        suppliers = self._read("dim_supplier", DIM_SUPPLIER, last)
        return {
            "fact_sales": self._read("fact_sales", FACT_SALES, last).select(*FACT_COLUMNS),
            "dim_product": self._read("dim_product", DIM_PRODUCT, last).drop("batch"),
            "dim_supplier": suppliers.filter(F.col("batch") == (-1 if last is None else last)).drop("batch"),
        }


def load_increments(raw: DataFrame, store: BatchStore, batch_span: int) -> int:
    """Load every feed line after the last committed batch, `batch_span` feed_seq values per batch.

    Restarts resume after the last commit; a batch that was written but not
    committed is simply written again. Returns the last committed batch.
    """
    last = store.last_commit()
    batch, high = last if last else (-1, None)
    pending = raw if high is None else raw.filter(F.col("feed_seq") > high)
    start, top = pending.agg(F.min("feed_seq"), F.max("feed_seq")).first()
    while start is not None and start <= top:
        end = min(start + batch_span - 1, top)
        batch += 1
        store.merge_batch(pending.filter(F.col("feed_seq").between(start, end)), batch)
        store.commit(batch, end)
        start = end + 1
    return batch


def _span(raw: DataFrame, batches: int) -> int:
    low, high = raw.agg(F.min("feed_seq"), F.max("feed_seq")).first()
    return 1 if low is None else max(1, math.ceil((high - low + 1) / batches))


def incremental_refresh(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Bring the stored clean table up to date with the feed in `batches` feed_seq ranges."""
    raw = read_large_feed(spark, data_dir)
    store = CleanStore(spark, run_dir(spark, "incremental", data_dir))
    load_increments(raw, store, _span(raw, batches))
    return store.clean()


def incremental_star(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Bring the stored star up to date with the feed in `batches` feed_seq ranges; return its fact table."""
    raw = read_large_feed(spark, data_dir)
    store = StarStore(spark, run_dir(spark, "incremental_star", data_dir), read_providers(spark, data_dir))
    load_increments(raw, store, _span(raw, batches))
    return store.tables()["fact_sales"]

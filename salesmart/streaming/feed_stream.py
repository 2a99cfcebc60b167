"""Structured Streaming over the till feed.

The feed folder is read as a stream of Parquet files with a declared
schema; each micro-batch is cleaned against every sale id seen in earlier
batches (`CleanStore.merge_batch`) and appended to the clean and quarantine
tables. Outputs are partitioned by batch id and a rerun batch replaces its
own partitions, so together with the stream checkpoint every line is
written exactly once across stops and restarts.

Rollups (daily summary, hourly traffic) keep one partial aggregate per
batch and re-add the partials into the stored summary after each batch, so
a late line updates the day or hour it was sold in, however late it comes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import MONEY, money_sum, ratio
from ..operators.cleaning import CLEAN_SALES_SQL
from ..plans.incremental import CleanStore
from ..schema import POS_LINES
from ..sources.feed import session_for, table_path
from ..sources.storage import run_dir, write_table

Rollup = Callable[[DataFrame], DataFrame]


def read_feed_stream(spark: SparkSession, source: str) -> DataFrame:
    """The Parquet files at `source` (a folder or a glob) as a stream of feed lines.

    All waiting files form one batch: file times say nothing about feed order,
    which only feed_seq decides.
    """
    return spark.readStream.schema(POS_LINES).parquet(source)


def run_clean_stream(
    spark: SparkSession,
    source: str,
    state_dir: str,
    rollups: dict[str, Rollup] | None = None,
    merged: dict[str, Rollup] | None = None,
) -> CleanStore:
    """Consume every available feed file, then stop; resume from `state_dir` on rerun.

    `rollups` maps a table name to a function of a batch's clean lines giving
    additive partial sums; each is stored per batch under `state_dir`. `merged`
    maps some of these names to functions that turn all partial sums into a
    table, stored anew under that name with every batch. Lines that come after a later
    line was already committed raise an error, since the first copy of a sale
    could then no longer be told.
    """
    store = CleanStore(spark, f"{state_dir}/store")
    rollups = rollups or {}

    def each_batch(lines: DataFrame, batch_id: int) -> None:
        high = None

        def in_order(flagged: DataFrame) -> None:
            nonlocal high
            low, high = flagged.agg(F.min("feed_seq"), F.max("feed_seq")).first()
            last = store.last_commit()
            if last and low is not None and low <= last[1]:
                raise ValueError(f"feed_seq {low} arrived after feed_seq {last[1]} was committed")

        # a batch hands out whole lines, whichever columns are asked for, so it is read as seldom as possible
        store.merge_batch(lines, batch_id, in_order)
        batch_clean = store.clean_batch(batch_id)
        for name, rollup in rollups.items():
            write_table(rollup(batch_clean), f"{state_dir}/{name}_partials/batch={batch_id}")
        for name, merge in (merged or {}).items():
            write_table(merge(spark.read.parquet(f"{state_dir}/{name}_partials")), f"{state_dir}/{name}")
        if high is not None:
            store.commit(batch_id, high)

    session = session_for(spark, spark.read.schema(POS_LINES).parquet(source).count())
    # whole lines are then looked up, not sorted, by their first copies; tasks hold a bounded number of these
    session.conf.set("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "64MB")
    query = (
        read_feed_stream(session, source)
        .drop("received_at")
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store


def _feed_source(data_dir: str) -> str:
    # A glob, because the stream source lists files; the feed table is one file here.
    path = table_path(data_dir, "pos_lines")
    return path[: -len(".parquet")] + "*.parquet"


def stream_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed as a stream; return the clean lines emitted so far."""
    store = run_clean_stream(spark, _feed_source(data_dir), run_dir(spark, "stream_clean", data_dir))
    return store.clean()


# Daily summary -----------------------------------------------------------------------------------


def daily_partials(clean: DataFrame) -> DataFrame:
    return clean.groupBy("sale_date").agg(
        F.count("sale_id").alias("transactions"),
        F.count(F.lit(1)).alias("lines"),
        money_sum("total").alias("revenue"),
        F.sum("quantity").cast("long").alias("units_sold"),
    )


def daily_summary_from_partials(partials: DataFrame) -> DataFrame:
    per_day = partials.groupBy("sale_date").agg(
        F.sum("transactions").cast("long").alias("transactions"),
        F.sum("lines").cast("long").alias("_lines"),
        money_sum("revenue").alias("revenue"),
        F.sum("units_sold").cast("long").alias("units_sold"),
    )
    return per_day.select(
        "sale_date",
        "transactions",
        "revenue",
        ratio(F.col("revenue"), F.col("_lines"), 2).cast(MONEY).alias("avg_ticket"),
        "units_sold",
    )


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the daily summary current from the feed stream; return the stored summary."""
    state = run_dir(spark, "stream_daily", data_dir)
    merged = {"daily": daily_summary_from_partials}
    run_clean_stream(spark, _feed_source(data_dir), state, {"daily": daily_partials}, merged)
    return spark.read.parquet(f"{state}/daily").orderBy("sale_date")


# Hourly traffic -----------------------------------------------------------------------------------


def hourly_partials(clean: DataFrame) -> DataFrame:
    return clean.groupBy("sale_date", "hour_of_day").agg(
        F.count(F.lit(1)).alias("transactions"),
        money_sum("total").alias("revenue"),
        F.sum("quantity").cast("long").alias("units_sold"),
    )


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, revenue and units per calendar hour from the feed stream."""
    state = run_dir(spark, "stream_hourly", data_dir)
    run_clean_stream(spark, _feed_source(data_dir), state, {"hourly": hourly_partials})
    partials = spark.read.parquet(f"{state}/hourly_partials")
    traffic = partials.groupBy("sale_date", "hour_of_day").agg(
        F.sum("transactions").cast("long").alias("transactions"),
        money_sum("revenue").alias("revenue"),
        F.sum("units_sold").cast("long").alias("units_sold"),
    )
    write_table(traffic, f"{state}/hourly_traffic")
    return spark.read.parquet(f"{state}/hourly_traffic").orderBy("sale_date", "hour_of_day")


STREAM_HOURLY_TRAFFIC_SQL = f"""
    SELECT sale_date, hour_of_day, count(*) AS transactions, CAST(sum(total) AS DECIMAL(38,2)) AS revenue,
        CAST(sum(quantity) AS BIGINT) AS units_sold
    FROM ({CLEAN_SALES_SQL}) GROUP BY sale_date, hour_of_day
"""

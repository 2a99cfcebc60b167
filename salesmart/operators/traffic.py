"""Till traffic by hour of day and day of week, for staffing and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import PEAK_HOURS, time_segment, weekday_order
from ..functions.measures import line_count
from ..functions.money import MONEY, SHARE, money_sum, percent, ratio, sql_percent, sql_ratio
from .cleaning import CLEAN_SALES_SQL


def _all() -> Window:
    # Share windows run over the few aggregated rows (hours, weekdays, segments, suppliers).
    return Window.partitionBy()


def hourly_traffic(clean: DataFrame) -> DataFrame:
    """Per hour of day: lines, revenue, share of lines and time segment."""
    per = clean.groupBy("hour_of_day").agg(
        line_count(clean).alias("transactions"), money_sum("total").alias("revenue")
    )
    return per.select(
        "hour_of_day",
        "transactions",
        "revenue",
        percent(F.col("transactions"), F.sum("transactions").over(_all()), 2).cast(SHARE).alias("txn_share_pct"),
        time_segment(F.col("hour_of_day")).alias("time_segment"),
    ).orderBy("hour_of_day")


def weekday_performance(clean: DataFrame) -> DataFrame:
    """Per day of week, Monday first: lines, revenue, average ticket, revenue share."""
    per = clean.groupBy("weekday_name").agg(
        line_count(clean).alias("transactions"), money_sum("total").alias("revenue")
    )
    return per.select(
        "weekday_name",
        "transactions",
        "revenue",
        ratio(F.col("revenue"), F.col("transactions"), 2).cast(MONEY).alias("avg_ticket"),
        percent(F.col("revenue"), F.sum("revenue").over(_all()), 2).cast(SHARE).alias("revenue_share_pct"),
    ).orderBy(weekday_order(F.col("weekday_name")))


def hourly_heatmap(clean: DataFrame) -> DataFrame:
    """Lines and revenue per weekday and hour of day."""
    return (
        clean.groupBy("weekday_name", "hour_of_day")
        .agg(F.count(F.lit(1)).alias("transactions"), money_sum("total").alias("revenue"))
        .orderBy(weekday_order(F.col("weekday_name")), "hour_of_day")
    )


def time_segment_totals(clean: DataFrame) -> DataFrame:
    """Lines, revenue and share of lines per time-of-day segment."""
    per = clean.groupBy(time_segment(F.col("hour_of_day")).alias("time_segment")).agg(
        F.count(F.lit(1)).alias("transactions"), money_sum("total").alias("revenue")
    )
    return per.select(
        "time_segment",
        "transactions",
        "revenue",
        percent(F.col("transactions"), F.sum("transactions").over(_all()), 2).cast(SHARE).alias("txn_share_pct"),
    ).orderBy(F.desc("transactions"))


def peak_hour_by_weekday(clean: DataFrame) -> DataFrame:
    """The busiest hour of each weekday (ties to the earlier hour)."""
    per = clean.groupBy("weekday_name", "hour_of_day").agg(F.count(F.lit(1)).alias("transactions"))
    day = Window.partitionBy("weekday_name")
    best = day.orderBy(F.desc("transactions"), F.asc("hour_of_day"))
    return (
        per.withColumn("_pos", F.row_number().over(best))
        .withColumn("weekday_transactions", F.sum("transactions").over(day))
        .filter(F.col("_pos") == 1)
        .select(
            "weekday_name",
            F.col("hour_of_day").alias("peak_hour"),
            "transactions",
            "weekday_transactions",
        )
        .orderBy(weekday_order(F.col("weekday_name")))
    )


def peak_share(clean: DataFrame, hours: tuple[int, ...] = PEAK_HOURS) -> DataFrame:
    """Share of clean lines sold in the peak hours."""
    return clean.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("hour_of_day").isin(*hours)).alias("peak_lines"),
    ).withColumn(
        "peak_share",
        F.when(F.col("lines") > 0, F.col("peak_lines").cast("double") / F.col("lines").cast("double")),
    )


# The same results as DuckDB SQL over pos_lines, product_list and providers; the tests compare them.

_CLEAN = f"({CLEAN_SALES_SQL})"
_SEGMENT = """CASE WHEN hour_of_day BETWEEN 7 AND 9 THEN 'morning_peak'
    WHEN hour_of_day BETWEEN 20 AND 21 THEN 'evening_peak'
    WHEN hour_of_day BETWEEN 10 AND 19 THEN 'mid_day' ELSE 'off_peak' END"""

HOURLY_TRAFFIC_SQL = f"""
    WITH h AS (SELECT hour_of_day, count(*) AS transactions, CAST(sum(total) AS DECIMAL(38,2)) AS revenue
               FROM {_CLEAN} GROUP BY hour_of_day),
    g AS (SELECT *, sum(transactions) OVER () AS n FROM h)
    SELECT hour_of_day, transactions, revenue,
        CAST({sql_percent("transactions", "n", 2)} AS DECIMAL(10,2)) AS txn_share_pct,
        {_SEGMENT} AS time_segment
    FROM g
"""

WEEKDAY_PERFORMANCE_SQL = f"""
    WITH h AS (SELECT weekday_name, count(*) AS transactions, CAST(sum(total) AS DECIMAL(38,2)) AS revenue
               FROM {_CLEAN} GROUP BY weekday_name),
    g AS (SELECT *, sum(revenue) OVER () AS grand FROM h)
    SELECT weekday_name, transactions, revenue,
        CAST({sql_ratio("revenue", "transactions", 2)} AS DECIMAL(18,2)) AS avg_ticket,
        CAST({sql_percent("revenue", "grand", 2)} AS DECIMAL(10,2)) AS revenue_share_pct
    FROM g
"""

HOURLY_HEATMAP_SQL = f"""
    SELECT weekday_name, hour_of_day, count(*) AS transactions, CAST(sum(total) AS DECIMAL(38,2)) AS revenue
    FROM {_CLEAN} GROUP BY weekday_name, hour_of_day
"""

TIME_SEGMENT_TOTALS_SQL = f"""
    WITH h AS (SELECT {_SEGMENT} AS time_segment, count(*) AS transactions,
                   CAST(sum(total) AS DECIMAL(38,2)) AS revenue FROM {_CLEAN} GROUP BY 1),
    g AS (SELECT *, sum(transactions) OVER () AS n FROM h)
    SELECT time_segment, transactions, revenue,
        CAST({sql_percent("transactions", "n", 2)} AS DECIMAL(10,2)) AS txn_share_pct
    FROM g
"""

PEAK_HOUR_BY_WEEKDAY_SQL = f"""
    WITH h AS (SELECT weekday_name, hour_of_day, count(*) AS transactions FROM {_CLEAN} GROUP BY ALL)
    SELECT weekday_name, hour_of_day AS peak_hour, transactions, weekday_transactions
    FROM (SELECT *, row_number() OVER (PARTITION BY weekday_name ORDER BY transactions DESC, hour_of_day) AS pos,
                 sum(transactions) OVER (PARTITION BY weekday_name) AS weekday_transactions FROM h)
    WHERE pos = 1
"""

PEAK_SHARE_SQL = f"""
    SELECT count(*) AS lines, count(*) FILTER (WHERE hour_of_day IN (7, 8, 9, 20, 21)) AS peak_lines,
        CASE WHEN count(*) > 0 THEN
            CAST(count(*) FILTER (WHERE hour_of_day IN (7, 8, 9, 20, 21)) AS DOUBLE) / count(*) END AS peak_share
    FROM {_CLEAN}
"""

"""Revenue over time: KPIs, monthly growth, rolling averages, best days, milestones.

Every report first aggregates the lines to one row per calendar period (day,
ISO week or month) with partial, map-side combined aggregates. The ordered
windows that follow (lag, running sums, trailing means) then run over one row
per period - a few hundred rows per year of trading, whatever the line count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import iso_year, sale_year
from ..functions.measures import largest_total, line_count, smallest_total
from ..functions.money import GROWTH, MONEY, money_sum, percent, ratio, sql_percent, sql_ratio
from .cleaning import CLEAN_SALES_SQL


def revenue_kpis(clean: DataFrame) -> DataFrame:
    """One row: lines, revenue, average, smallest and largest ticket, trading days."""
    return clean.agg(
        line_count(clean).alias("total_transactions"),
        money_sum("total").alias("total_revenue"),
        smallest_total(clean).cast(MONEY).alias("min_ticket"),
        largest_total(clean).cast(MONEY).alias("max_ticket"),
        F.count_distinct("sale_date").alias("trading_days"),
    ).select(
        "total_transactions",
        "total_revenue",
        ratio(F.col("total_revenue"), F.col("total_transactions"), 2).cast(MONEY).alias("avg_ticket"),
        "min_ticket",
        "max_ticket",
        "trading_days",
    )


def growth_columns(revenue: Column, w: Window) -> dict[str, Column]:
    """prev_month and mom_growth_pct against the previous row of window `w`."""
    prev = F.lag(revenue).over(w)
    return {
        "prev_month": prev.alias("prev_month"),
        "mom_growth_pct": ratio((revenue - prev) * F.lit(100), prev, 1).cast(GROWTH).alias("mom_growth_pct"),
    }


def trend(revenue: Column, prev: Column) -> Column:
    """'growth', 'decline' or 'flat' (also when there is no previous value)."""
    return F.when(revenue > prev, "growth").when(revenue < prev, "decline").otherwise("flat")


def _monthly(clean: DataFrame, keys: list[str]) -> DataFrame:
    per = clean.groupBy(*keys).agg(
        money_sum("total").alias("revenue"), line_count(clean).alias("transactions")
    )
    w = Window.orderBy(*keys)
    g = growth_columns(F.col("revenue"), w)
    running = F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(38,2)")
    return per.select(
        *keys,
        "revenue",
        "transactions",
        g["mom_growth_pct"].alias("mom_growth_pct"),
        running.alias("cumulative_revenue"),
    ).orderBy(*keys)


def monthly_growth(clean: DataFrame) -> DataFrame:
    """Revenue per month number (years folded) with growth and running revenue."""
    return _monthly(clean, ["month_num"])


def monthly_growth_by_year(clean: DataFrame) -> DataFrame:
    """Revenue per calendar year and month with growth and running revenue."""
    return _monthly(clean.withColumn("sale_year", sale_year(F.col("ts"))), ["sale_year", "month_num"])


def _weekly(clean: DataFrame, keys: list[str], weeks: int) -> DataFrame:
    per = clean.groupBy(*keys).agg(money_sum("total").alias("revenue"))
    frame = Window.orderBy(*keys).rowsBetween(-(weeks - 1), 0)
    avg = ratio(F.sum("revenue").over(frame), F.count(F.lit(1)).over(frame), 2)
    return per.select(*keys, "revenue", avg.alias(f"rolling_{weeks}w_avg")).orderBy(*keys)


def weekly_rolling(clean: DataFrame, weeks: int = 4) -> DataFrame:
    """Revenue per ISO week number (years folded) with a trailing mean of `weeks` rows."""
    return _weekly(clean, ["iso_week"], weeks)


def weekly_rolling_by_year(clean: DataFrame, weeks: int = 4) -> DataFrame:
    """Revenue per ISO week-year and week with a trailing mean of `weeks` rows."""
    return _weekly(clean.withColumn("iso_year", iso_year(F.col("ts"))), ["iso_year", "iso_week"], weeks)


def daily_revenue(clean: DataFrame) -> DataFrame:
    """sale_date, revenue, transactions: the base of the daily reports."""
    return clean.groupBy("sale_date").agg(
        money_sum("total").alias("revenue"), line_count(clean).alias("transactions")
    )


def daily_rolling(clean: DataFrame, days: int = 7) -> DataFrame:
    """Daily revenue with a trailing mean over `days` rows and the deviation from it."""
    frame = Window.orderBy("sale_date").rowsBetween(-(days - 1), 0)
    s, n = F.sum("revenue").over(frame), F.count(F.lit(1)).over(frame)
    return daily_revenue(clean).select(
        "sale_date",
        "revenue",
        "transactions",
        ratio(s, n, 2).alias(f"rolling_{days}d_avg"),
        ratio(F.col("revenue") * n - s, n, 2).alias("deviation_from_avg"),
    ).orderBy("sale_date")


def best_worst_days(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k dates with the highest revenue and the k with the lowest."""
    daily = daily_revenue(clean)
    top = daily.orderBy(F.desc("revenue"), F.asc("sale_date")).limit(k)
    bottom = daily.orderBy(F.asc("revenue"), F.asc("sale_date")).limit(k)
    return (
        top.withColumn("segment", F.lit(f"top_{k}"))
        .unionByName(bottom.withColumn("segment", F.lit(f"bottom_{k}")))
        .select("segment", "sale_date", "transactions", "revenue")
        .orderBy(F.col("segment") != F.lit(f"bottom_{k}"), F.desc("revenue"), F.asc("sale_date"))
    )


def revenue_milestones(clean: DataFrame, marks: tuple[int, ...] = (25, 50, 75, 100)) -> DataFrame:
    """Dates whose running revenue is at a whole-percent mark of the total, plus the first date."""
    ordered = Window.orderBy("sale_date")
    everything = Window.partitionBy()
    daily = daily_revenue(clean).select(
        "sale_date",
        "revenue",
        F.sum("revenue").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.sum("revenue").over(everything).alias("grand"),
        F.min("sale_date").over(everything).alias("first_date"),
    )
    whole_pct = percent(F.col("cum"), F.col("grand"), 0)
    return (
        daily.filter(whole_pct.isin(*marks) | (F.col("sale_date") == F.col("first_date")))
        .select(
            "sale_date",
            "revenue",
            F.col("cum").cast("decimal(38,2)").alias("cumulative_revenue"),
            percent(F.col("cum"), F.col("grand"), 1).cast("decimal(10,1)").alias("cumulative_pct"),
        )
        .orderBy("sale_date")
    )


def revenue_restatements(received: DataFrame) -> DataFrame:
    """Each date after a sale day on which more of its lines arrived, and what that did to the day's revenue.

    `received` holds clean lines with their received_at.
    """
    arrived = received.groupBy("sale_date", F.to_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("late_lines"), money_sum("total").alias("late")
    )
    # One row per sale day and date of arrival.
    so_far = Window.partitionBy("sale_date").orderBy("received_date").rowsBetween(Window.unboundedPreceding, 0)
    after = F.sum("late").over(so_far).cast("decimal(38,2)")
    before = (F.col("revenue_after") - F.col("late")).cast("decimal(38,2)")
    return (
        arrived.withColumn("revenue_after", after)
        .withColumn("revenue_before", before)
        .filter("received_date > sale_date")
        .select(
            "sale_date",
            "received_date",
            "late_lines",
            "revenue_before",
            "revenue_after",
            percent(F.col("late"), F.col("revenue_before"), 2).cast("decimal(20,2)").alias("change_pct"),
        )
        .orderBy("sale_date", "received_date")
    )


def monthly_kpis(clean: DataFrame) -> DataFrame:
    """Per calendar year and month: lines, revenue, average ticket, units, days, products."""
    return (
        clean.withColumn("sale_year", sale_year(F.col("ts")))
        .groupBy("sale_year", "month_num")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            money_sum("total").alias("revenue"),
            F.sum("quantity").cast("long").alias("units_sold"),
            F.count_distinct("sale_date").alias("trading_days"),
            F.count_distinct("product").alias("distinct_products"),
        )
        .select(
            "sale_year",
            "month_num",
            "transactions",
            "revenue",
            ratio(F.col("revenue"), F.col("transactions"), 2).cast(MONEY).alias("avg_ticket"),
            "units_sold",
            "trading_days",
            "distinct_products",
        )
        .orderBy("sale_year", "month_num")
    )


# The same results as DuckDB SQL over pos_lines, product_list and providers; the tests compare them.

_CLEAN = f"({CLEAN_SALES_SQL})"

REVENUE_KPIS_SQL = f"""
    SELECT count(*) AS total_transactions, CAST(sum(total) AS DECIMAL(38,2)) AS total_revenue,
        CAST({sql_ratio("sum(total)", "count(*)", 2)} AS DECIMAL(18,2)) AS avg_ticket,
        min(total) AS min_ticket, max(total) AS max_ticket,
        count(DISTINCT sale_date) AS trading_days
    FROM {_CLEAN}
"""


def _monthly_sql(keys: str) -> str:
    return f"""
    WITH m AS (
        SELECT {keys}, CAST(sum(total) AS DECIMAL(38,2)) AS revenue, count(*) AS transactions
        FROM (SELECT *, CAST(year(ts) AS INTEGER) AS sale_year FROM {_CLEAN}) GROUP BY {keys}
    ), g AS (SELECT *, lag(revenue) OVER (ORDER BY {keys}) AS prev FROM m)
    SELECT {keys}, revenue, transactions,
        CAST({sql_ratio("(revenue - prev) * 100", "prev", 1)} AS DECIMAL(20,1)) AS mom_growth_pct,
        CAST(sum(revenue) OVER (ORDER BY {keys} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
             AS DECIMAL(38,2)) AS cumulative_revenue
    FROM g
"""


MONTHLY_GROWTH_SQL = _monthly_sql("month_num")
MONTHLY_GROWTH_BY_YEAR_SQL = _monthly_sql("sale_year, month_num")


def _weekly_sql(keys: str) -> str:
    frame = f"OVER (ORDER BY {keys} ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)"
    return f"""
    WITH w AS (
        SELECT {keys}, CAST(sum(total) AS DECIMAL(38,2)) AS revenue
        FROM (SELECT *, CAST(isoyear(ts) AS INTEGER) AS iso_year FROM {_CLEAN}) GROUP BY {keys}
    )
    SELECT {keys}, revenue,
        {sql_ratio(f"sum(revenue) {frame}", f"count(*) {frame}", 2)} AS rolling_4w_avg
    FROM w
"""


WEEKLY_ROLLING_SQL = _weekly_sql("iso_week")
WEEKLY_ROLLING_BY_YEAR_SQL = _weekly_sql("iso_year, iso_week")

_DAILY_SQL = f"""
    SELECT sale_date, CAST(sum(total) AS DECIMAL(38,2)) AS revenue, count(*) AS transactions
    FROM {_CLEAN} GROUP BY sale_date
"""

_FRAME7 = "OVER (ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"
DAILY_ROLLING_SQL = f"""
    WITH d AS ({_DAILY_SQL}),
    f AS (SELECT *, sum(revenue) {_FRAME7} AS s, count(*) {_FRAME7} AS n FROM d)
    SELECT sale_date, revenue, transactions,
        {sql_ratio("s", "n", 2)} AS rolling_7d_avg,
        {sql_ratio("revenue * n - s", "n", 2)} AS deviation_from_avg
    FROM f
"""

BEST_WORST_DAYS_SQL = f"""
    WITH d AS ({_DAILY_SQL})
    SELECT * FROM (SELECT 'top_10' AS segment, sale_date, transactions, revenue
                   FROM d ORDER BY revenue DESC, sale_date LIMIT 10)
    UNION ALL
    SELECT * FROM (SELECT 'bottom_10' AS segment, sale_date, transactions, revenue
                   FROM d ORDER BY revenue, sale_date LIMIT 10)
"""

REVENUE_MILESTONES_SQL = f"""
    WITH d AS ({_DAILY_SQL}),
    c AS (SELECT sale_date, revenue,
            sum(revenue) OVER (ORDER BY sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
            sum(revenue) OVER () AS grand, min(sale_date) OVER () AS first_date FROM d)
    SELECT sale_date, revenue, CAST(cum AS DECIMAL(38,2)) AS cumulative_revenue,
        CAST({sql_percent("cum", "grand", 1)} AS DECIMAL(10,1)) AS cumulative_pct
    FROM c
    WHERE {sql_percent("cum", "grand", 0)} IN (25, 50, 75, 100) OR sale_date = first_date
"""

REVENUE_RESTATEMENTS_SQL = f"""
    WITH lines AS (
        SELECT c.sale_date, CAST(p.received_at AS DATE) AS received_date, c.total
        FROM {_CLEAN} c JOIN pos_lines p USING (feed_seq)
    ), late AS (SELECT sale_date, received_date, count(*) AS late_lines FROM lines WHERE received_date > sale_date GROUP BY ALL),
    r AS (
        SELECT l.sale_date, l.received_date, l.late_lines,
            coalesce(sum(x.total) FILTER (WHERE x.received_date < l.received_date), 0) AS before, sum(x.total) AS after
        FROM late l JOIN lines x ON x.sale_date = l.sale_date AND x.received_date <= l.received_date GROUP BY ALL
    )
    SELECT sale_date, received_date, late_lines, CAST(before AS DECIMAL(38,2)) AS revenue_before,
        CAST(after AS DECIMAL(38,2)) AS revenue_after,
        CAST({sql_percent("after - before", "before", 2)} AS DECIMAL(20,2)) AS change_pct
    FROM r
"""

MONTHLY_KPIS_SQL = f"""
    SELECT CAST(year(ts) AS INTEGER) AS sale_year, month_num, count(*) AS transactions,
        CAST(sum(total) AS DECIMAL(38,2)) AS revenue,
        CAST({sql_ratio("sum(total)", "count(*)", 2)} AS DECIMAL(18,2)) AS avg_ticket,
        CAST(sum(quantity) AS BIGINT) AS units_sold, count(DISTINCT sale_date) AS trading_days,
        count(DISTINCT product) AS distinct_products
    FROM {_CLEAN} GROUP BY ALL
"""

"""Category reports. The category of a line is its product's dimension category.

Lines are first aggregated per product (and period); the small per-product
result is joined to the product attributes and regrouped by category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import sale_year
from ..functions.measures import line_count
from ..functions.money import MONEY, SHARE, money_sum, percent, ratio, sql_percent, sql_ratio
from .revenue import growth_columns, trend
from .star import STAR_LINES_SQL
from .views import per_product

# Month columns of the category pivot: January to August.
PIVOT_MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug")


def category_kpis(clean: DataFrame) -> DataFrame:
    """Per category: lines, units, revenue, average ticket, revenue share, products sold."""
    per = per_product(
        clean,
        lines=line_count(clean),
        units=F.sum("quantity").cast("long"),
        revenue=money_sum("total"),
    )
    cats = per.groupBy("category").agg(
        F.sum("lines").cast("long").alias("transactions"),
        F.sum("units").cast("long").alias("units_sold"),
        money_sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("distinct_skus"),
    )
    # One row per category: the share window covers a handful of rows.
    grand = F.sum("revenue").over(Window.partitionBy())
    return cats.select(
        "category",
        "transactions",
        "units_sold",
        "revenue",
        ratio(F.col("revenue"), F.col("transactions"), 2).cast(MONEY).alias("avg_ticket"),
        percent(F.col("revenue"), grand, 2).cast(SHARE).alias("revenue_share_pct"),
        "distinct_skus",
    ).orderBy(F.desc("revenue"), F.asc_nulls_first("category"))


def category_month_pivot(clean: DataFrame) -> DataFrame:
    """Category revenue for January..August as columns, plus the all-month total."""
    per = per_product(clean, "month_num", revenue=money_sum("total"))
    months = [
        money_sum(F.when(F.col("month_num") == i + 1, F.col("revenue")).otherwise(F.lit(0))).alias(name)
        for i, name in enumerate(PIVOT_MONTHS)
    ]
    return (
        per.groupBy("category")
        .agg(*months, money_sum("revenue").alias("total"))
        .orderBy(F.desc("total"), F.asc_nulls_first("category"))
    )


def _category_growth(per: DataFrame, keys: list[str]) -> DataFrame:
    cat = per.groupBy("category", *keys).agg(money_sum("revenue").alias("revenue"))
    w = Window.partitionBy("category").orderBy(*keys)
    g = growth_columns(F.col("revenue"), w)
    return (
        cat.select("category", *keys, "revenue", g["prev_month"], g["mom_growth_pct"])
        .withColumn("trend", trend(F.col("revenue"), F.col("prev_month")))
        .orderBy(F.asc_nulls_first("category"), *keys)
    )


def category_growth(clean: DataFrame) -> DataFrame:
    """Month-over-month revenue per category (month numbers, years folded) with trend."""
    per = per_product(clean, "month_num", revenue=money_sum("total"))
    return _category_growth(per, ["month_num"])


def category_growth_by_year(clean: DataFrame) -> DataFrame:
    """Month-over-month revenue per category and calendar year-month with trend."""
    with_year = clean.withColumn("sale_year", sale_year(F.col("ts")))
    per = per_product(with_year, "sale_year", "month_num", revenue=money_sum("total"))
    return _category_growth(per, ["sale_year", "month_num"])


def daily_category_revenue(clean: DataFrame) -> DataFrame:
    """Lines and revenue per sale date and category."""
    per = per_product(clean, "sale_date", lines=F.count(F.lit(1)), revenue=money_sum("total"))
    return per.groupBy("sale_date", "category").agg(
        F.sum("lines").cast("long").alias("transactions"), money_sum("revenue").alias("revenue")
    )


# The same results as DuckDB SQL over pos_lines, product_list and providers; the tests compare them.

_STAR = f"({STAR_LINES_SQL})"

CATEGORY_KPIS_SQL = f"""
    WITH c AS (
        SELECT dim_category AS category, count(*) AS transactions,
            CAST(sum(quantity) AS BIGINT) AS units_sold, CAST(sum(total) AS DECIMAL(38,2)) AS revenue,
            count(DISTINCT product) AS distinct_skus
        FROM {_STAR} GROUP BY dim_category
    ), g AS (SELECT *, sum(revenue) OVER () AS grand FROM c)
    SELECT category, transactions, units_sold, revenue,
        CAST({sql_ratio("revenue", "transactions", 2)} AS DECIMAL(18,2)) AS avg_ticket,
        CAST({sql_percent("revenue", "grand", 2)} AS DECIMAL(10,2)) AS revenue_share_pct,
        distinct_skus
    FROM g
"""

CATEGORY_MONTH_PIVOT_SQL = (
    "SELECT dim_category AS category, "
    + ", ".join(
        f"CAST(sum(CASE WHEN month_num = {i + 1} THEN total ELSE 0 END) AS DECIMAL(38,2)) AS {m}"
        for i, m in enumerate(PIVOT_MONTHS)
    )
    + f", CAST(sum(total) AS DECIMAL(38,2)) AS total FROM {_STAR} GROUP BY dim_category"
)


def _category_growth_sql(keys: str) -> str:
    return f"""
    WITH m AS (
        SELECT dim_category AS category, {keys}, CAST(sum(total) AS DECIMAL(38,2)) AS revenue
        FROM (SELECT *, CAST(year(ts) AS INTEGER) AS sale_year FROM {_STAR}) GROUP BY ALL
    ), g AS (SELECT *, lag(revenue) OVER (PARTITION BY category ORDER BY {keys}) AS prev_month FROM m)
    SELECT category, {keys}, revenue, prev_month,
        CAST({sql_ratio("(revenue - prev_month) * 100", "prev_month", 1)} AS DECIMAL(20,1)) AS mom_growth_pct,
        CASE WHEN revenue > prev_month THEN 'growth' WHEN revenue < prev_month THEN 'decline'
             ELSE 'flat' END AS trend
    FROM g
"""


CATEGORY_GROWTH_SQL = _category_growth_sql("month_num")
CATEGORY_GROWTH_BY_YEAR_SQL = _category_growth_sql("sale_year, month_num")

DAILY_CATEGORY_REVENUE_SQL = f"""
    SELECT sale_date, dim_category AS category, count(*) AS transactions,
        CAST(sum(total) AS DECIMAL(38,2)) AS revenue
    FROM {_STAR} GROUP BY sale_date, dim_category
"""

"""Standard views and summary tables over the clean sales lines.

`clean` is the clean sales table (one row per kept line). Product and
category views aggregate lines per product, taking the product's first-line
attributes along, so the lines are read and shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import MONEY, money_sum, ratio, sql_ratio
from .cleaning import CLEAN_SALES_SQL
from .star import STAR_LINES_SQL


def per_product(clean: DataFrame, *grain: str, **aggs) -> DataFrame:
    """Aggregate clean lines with a product by (product, *grain), with the
    category and supplier_id of the product's first line.

    One aggregation of the lines gives both; with a finer grain, the first line
    is then chosen among the product's few aggregated rows.
    """
    first = F.min(F.struct("feed_seq", "category", "supplier_id"))
    per = clean.filter(F.col("product").isNotNull()).groupBy("product", *grain).agg(
        *[c.alias(n) for n, c in aggs.items()], first.alias("_first")
    )
    if grain:
        per = per.withColumn("_first", F.min("_first").over(Window.partitionBy("product")))
    return per.select("product", *grain, *aggs, "_first.category", "_first.supplier_id")


def daily_sales(clean: DataFrame) -> DataFrame:
    """Lines, revenue and unrounded average ticket per sale date."""
    return clean.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("transactions"),
        money_sum("total").alias("revenue"),
    ).withColumn("avg_ticket", F.col("revenue").cast("double") / F.col("transactions"))


def product_totals(clean: DataFrame) -> DataFrame:
    """Revenue and units per product, highest revenue first (every product)."""
    per = per_product(
        clean, revenue=money_sum("total"), units_sold=F.sum("quantity").cast("long")
    )
    return per.select("product", "category", "revenue", "units_sold").orderBy(
        F.desc("revenue"), F.asc("product")
    )


def category_totals(clean: DataFrame) -> DataFrame:
    """Revenue, lines and unrounded average ticket per product-dimension category."""
    per = per_product(clean, revenue=money_sum("total"), lines=F.count(F.lit(1)))
    return (
        per.groupBy("category")
        .agg(money_sum("revenue").alias("revenue"), F.sum("lines").cast("long").alias("transactions"))
        .withColumn("avg_ticket", F.col("revenue").cast("double") / F.col("transactions"))
        .orderBy(F.desc("revenue"), F.asc_nulls_first("category"))
    )


def daily_summary(clean: DataFrame) -> DataFrame:
    """Per sale date: lines with an id, revenue, average ticket and units."""
    return (
        clean.groupBy("sale_date")
        .agg(
            F.count("sale_id").alias("transactions"),
            money_sum("total").alias("revenue"),
            F.count(F.lit(1)).alias("_lines"),
            F.sum("quantity").cast("long").alias("units_sold"),
        )
        .select(
            "sale_date",
            "transactions",
            "revenue",
            ratio(F.col("revenue"), F.col("_lines"), 2).cast(MONEY).alias("avg_ticket"),
            "units_sold",
        )
        .orderBy("sale_date")
    )


def headline_totals(clean: DataFrame) -> DataFrame:
    """One row: lines, revenue and average ticket of the whole period."""
    return clean.agg(
        F.count(F.lit(1)).alias("transactions"), money_sum("total").alias("revenue")
    ).withColumn("avg_ticket", ratio(F.col("revenue"), F.col("transactions"), 2).cast(MONEY))


def _ranked(df: DataFrame, k: int, order) -> DataFrame:
    # The window runs over the k rows left after the top-k limit.
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_products(clean: DataFrame, k: int = 5) -> DataFrame:
    """The k products with the highest revenue, ranked 1..k."""
    per = (
        clean.filter(F.col("product").isNotNull())
        .groupBy("product")
        .agg(money_sum("total").alias("revenue"))
    )
    return _ranked(per, k, [F.desc("revenue"), F.asc("product")]).select(
        "rank", "product", "revenue"
    )


def category_revenue(clean: DataFrame) -> DataFrame:
    """Revenue per category as recorded on each line, highest first."""
    return (
        clean.filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(money_sum("total").alias("revenue"))
        .orderBy(F.desc("revenue"), F.asc("category"))
    )


def peak_hours(clean: DataFrame, k: int = 5) -> DataFrame:
    """The k hours of the day with the most lines (lines with an id), ranked."""
    per = clean.groupBy("hour_of_day").agg(F.count("sale_id").alias("transactions"))
    return _ranked(per, k, [F.desc("transactions"), F.asc("hour_of_day")]).select(
        "rank", "hour_of_day", "transactions"
    )


# The three standard views of a stored star, over its tables {fact_sales} and {dim_product}.

STAR_VIEWS = {
    "daily_sales": """
        SELECT to_date(ts) AS sale_date, count(*) AS transactions, CAST(sum(total) AS DECIMAL(38,2)) AS revenue,
            CAST(sum(total) AS DOUBLE) / count(*) AS avg_ticket
        FROM {fact_sales} GROUP BY to_date(ts)
    """,
    "product_totals": """
        SELECT product, category, CAST(sum(total) AS DECIMAL(38,2)) AS revenue, sum(quantity) AS units_sold
        FROM {fact_sales} JOIN {dim_product} USING (product_id)
        GROUP BY product, category ORDER BY revenue DESC, product
    """,
    "category_totals": """
        SELECT category, CAST(sum(total) AS DECIMAL(38,2)) AS revenue, count(*) AS transactions,
            CAST(sum(total) AS DOUBLE) / count(*) AS avg_ticket
        FROM {fact_sales} JOIN {dim_product} USING (product_id)
        GROUP BY category ORDER BY revenue DESC, category NULLS FIRST
    """,
}


# The same results as DuckDB SQL over pos_lines, product_list and providers; the tests compare them.

DAILY_SALES_SQL = f"""
    SELECT sale_date, count(*) AS transactions, CAST(sum(total) AS DECIMAL(38,2)) AS revenue,
        CAST(sum(total) AS DOUBLE) / count(*) AS avg_ticket
    FROM ({CLEAN_SALES_SQL}) GROUP BY sale_date
"""

PRODUCT_TOTALS_SQL = f"""
    SELECT product, dim_category AS category, CAST(sum(total) AS DECIMAL(38,2)) AS revenue,
        CAST(sum(quantity) AS BIGINT) AS units_sold
    FROM ({STAR_LINES_SQL}) GROUP BY product, dim_category
"""

CATEGORY_TOTALS_SQL = f"""
    SELECT dim_category AS category, CAST(sum(total) AS DECIMAL(38,2)) AS revenue,
        count(*) AS transactions, CAST(sum(total) AS DOUBLE) / count(*) AS avg_ticket
    FROM ({STAR_LINES_SQL}) GROUP BY dim_category
"""

DAILY_SUMMARY_SQL = f"""
    SELECT sale_date, count(sale_id) AS transactions, CAST(sum(total) AS DECIMAL(38,2)) AS revenue,
        CAST({sql_ratio("sum(total)", "count(*)", 2)} AS DECIMAL(18,2)) AS avg_ticket,
        CAST(sum(quantity) AS BIGINT) AS units_sold
    FROM ({CLEAN_SALES_SQL}) GROUP BY sale_date
"""

HEADLINE_TOTALS_SQL = f"""
    SELECT count(*) AS transactions, CAST(sum(total) AS DECIMAL(38,2)) AS revenue,
        CAST({sql_ratio("sum(total)", "count(*)", 2)} AS DECIMAL(18,2)) AS avg_ticket
    FROM ({CLEAN_SALES_SQL})
"""

TOP_PRODUCTS_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product) AS INTEGER) AS rank, product, revenue
    FROM (SELECT product, CAST(sum(total) AS DECIMAL(38,2)) AS revenue
          FROM ({CLEAN_SALES_SQL}) WHERE product IS NOT NULL GROUP BY product)
    ORDER BY revenue DESC, product LIMIT 5
"""

CATEGORY_REVENUE_SQL = f"""
    SELECT category, CAST(sum(total) AS DECIMAL(38,2)) AS revenue
    FROM ({CLEAN_SALES_SQL}) WHERE category IS NOT NULL GROUP BY category
"""

PEAK_HOURS_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY transactions DESC, hour_of_day) AS INTEGER) AS rank,
        hour_of_day, transactions
    FROM (SELECT hour_of_day, count(sale_id) AS transactions
          FROM ({CLEAN_SALES_SQL}) GROUP BY hour_of_day)
    ORDER BY transactions DESC, hour_of_day LIMIT 5
"""

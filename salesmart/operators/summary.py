"""A summary of the sales fact by product and hour, from which most reports follow.

It has the columns of the clean sales table that reports group by, with the
product's own category and supplier, so the report operators take it in place
of sales lines. Its size follows products and opening hours, not the number of sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import calendar_columns, time_segment
from ..functions.money import money_sum
from .cleaning import CLEAN_SALES_SQL
from .star import DIM_PRODUCT_SQL


def product_hours(fact: DataFrame, products: DataFrame) -> DataFrame:
    """One row per product (null for lines without one), date and hour of day.

    total and quantity are sums over the row's lines; `lines` counts them.
    """
    sums = fact.groupBy("product_id", F.to_date("ts").alias("sale_date"), "hour_of_day").agg(
        money_sum("total").alias("total"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.count(F.lit(1)).alias("lines"),
        F.count("sale_id").alias("lines_with_id"),
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total"),
    )
    days = {n: c for n, c in calendar_columns(F.col("sale_date")).items() if n not in ("sale_date", "hour_of_day")}
    attributes = products.select("product_id", "product", "category", "supplier_id")
    # All rows of a product carry the same attributes, so any of them may count as its first line.
    return sums.join(attributes, "product_id", "left").withColumns({**days, "feed_seq": F.col("product_id")})


CUBE_DIMENSIONS = ("month", "category", "city", "weekday_name", "time_segment")


def sales_cube(fact: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Totals for every combination of values of every subset of CUBE_DIMENSIONS.

    grouped_by names the subset; dimensions outside it are null. Sales are first summed per product,
    day and time segment, so that the 32 subsets multiply this summary and not the sales.
    """
    cells = (
        product_hours(fact, products)
        .groupBy("product_id", "category", "supplier_id", "sale_date", "weekday_name", time_segment(F.col("hour_of_day")).alias("time_segment"))
        .agg(F.sum("lines").alias("lines"), money_sum("total").alias("total"), F.sum("quantity").alias("quantity"))
        .join(suppliers.select("supplier_id", "city"), "supplier_id", "left")
        .withColumn("month", F.trunc("sale_date", "month"))
    )
    subset = F.concat_ws(",", *(F.when(F.grouping(d) == 0, F.lit(d)) for d in CUBE_DIMENSIONS))
    totals = cells.cube(*CUBE_DIMENSIONS).agg(
        subset.alias("grouped_by"),
        F.sum("lines").cast("long").alias("transactions"),
        money_sum("total").alias("revenue"),
        F.sum("quantity").cast("long").alias("units_sold"),
        F.count_distinct("product_id").alias("distinct_products"),
        F.count_distinct("sale_date").alias("trading_days"),
    )
    return totals.select("grouped_by", *CUBE_DIMENSIONS, "transactions", "revenue", "units_sold", "distinct_products", "trading_days")


# The same result as DuckDB SQL over pos_lines and providers; the tests compare them.

SALES_CUBE_SQL = f"""
    WITH lines AS (
        SELECT CAST(date_trunc('month', c.ts) AS DATE) AS month, d.category, p.city, c.weekday_name,
            CASE WHEN hour_of_day BETWEEN 7 AND 9 THEN 'morning_peak' WHEN hour_of_day BETWEEN 20 AND 21 THEN 'evening_peak'
                WHEN hour_of_day BETWEEN 10 AND 19 THEN 'mid_day' ELSE 'off_peak' END AS time_segment,
            c.total, c.quantity, d.product_id, c.sale_date
        FROM ({CLEAN_SALES_SQL}) c LEFT JOIN ({DIM_PRODUCT_SQL}) d ON c.product = d.product
        LEFT JOIN providers p ON d.supplier_id = p.supplier_id
    )
    SELECT concat_ws(',', {", ".join(f"CASE WHEN grouping({d}) = 0 THEN '{d}' END" for d in CUBE_DIMENSIONS)}) AS grouped_by,
        {", ".join(CUBE_DIMENSIONS)}, count(*) AS transactions, CAST(sum(total) AS DECIMAL(38,2)) AS revenue,
        CAST(sum(quantity) AS BIGINT) AS units_sold, count(DISTINCT product_id) AS distinct_products,
        count(DISTINCT sale_date) AS trading_days
    FROM lines GROUP BY CUBE ({", ".join(CUBE_DIMENSIONS)}) HAVING count(*) > 0
"""

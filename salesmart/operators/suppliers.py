"""Supplier reports. Each product's sales are credited to the supplier of its
first clean line (through the product dimension), not to each line's own
supplier id; `unknown_suppliers` is the exception, checking the lines' ids.

The line-level work is one partial aggregate per product; Spark chooses how
to join its result with the supplier master by their sizes in bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import sale_year
from ..functions.measures import id_count, line_count
from ..functions.money import MONEY, SHARE, money_sum, percent, ratio, sql_percent, sql_ratio
from .cleaning import CLEAN_SALES_SQL
from .revenue import growth_columns
from .star import STAR_LINES_SQL, dim_supplier
from .views import per_product


def _all() -> Window:
    # Share windows run over the few aggregated rows (hours, weekdays, segments, suppliers).
    return Window.partitionBy()


def _credited(clean: DataFrame, providers: DataFrame, *grain: str, **aggs) -> DataFrame:
    per = per_product(clean, *grain, **aggs)
    suppliers = dim_supplier(providers)
    return per.join(suppliers, "supplier_id")


def supplier_revenue(clean: DataFrame, providers: DataFrame) -> DataFrame:
    """Per supplier (name, city): products sold, lines, revenue, share and average ticket."""
    per = _credited(
        clean,
        providers,
        lines=line_count(clean),
        with_id=id_count(clean),
        revenue=money_sum("total"),
    )
    grouped = per.groupBy("supplier", "city").agg(
        F.count(F.lit(1)).alias("skus_supplied"),
        F.sum("with_id").cast("long").alias("transactions"),
        F.sum("lines").cast("long").alias("_lines"),
        money_sum("revenue").alias("revenue"),
    )
    return grouped.select(
        "supplier",
        "city",
        "skus_supplied",
        "transactions",
        "revenue",
        percent(F.col("revenue"), F.sum("revenue").over(_all()), 2).cast(SHARE).alias("revenue_share_pct"),
        ratio(F.col("revenue"), F.col("_lines"), 2).cast(MONEY).alias("avg_ticket"),
    ).orderBy(F.desc("revenue"), "supplier", F.asc_nulls_first("city"))


def city_revenue(clean: DataFrame, providers: DataFrame) -> DataFrame:
    """Revenue and share per supplier city."""
    per = _credited(clean, providers, revenue=money_sum("total"))
    grouped = per.groupBy("city").agg(money_sum("revenue").alias("revenue"))
    return grouped.select(
        "city",
        "revenue",
        percent(F.col("revenue"), F.sum("revenue").over(_all()), 2).cast(SHARE).alias("revenue_share_pct"),
    ).orderBy(F.desc("revenue"), F.asc_nulls_first("city"))


def supplier_monthly_growth(clean: DataFrame, providers: DataFrame) -> DataFrame:
    """Month-over-month revenue per supplier and calendar year-month."""
    with_year = clean.withColumn("sale_year", sale_year(F.col("ts")))
    per = _credited(with_year, providers, "sale_year", "month_num", revenue=money_sum("total"))
    monthly = per.groupBy("supplier_id", "sale_year", "month_num", "supplier").agg(
        money_sum("revenue").alias("revenue")
    )
    w = Window.partitionBy("supplier_id").orderBy("sale_year", "month_num")
    g = growth_columns(F.col("revenue"), w)
    return monthly.select(
        "supplier_id", "sale_year", "month_num", "supplier", "revenue", g["prev_month"], g["mom_growth_pct"]
    ).orderBy("supplier_id", "sale_year", "month_num")


def supplier_price_drift(clean: DataFrame, catalogue: DataFrame, providers: DataFrame) -> DataFrame:
    """Per supplier and calendar month: mean unit price against the catalogue's, and how the difference moved.

    Each line of a catalogue product counts once, whatever its quantity. drift_pct is
    100 x (prices - list prices) / list prices; change_pts its change since the
    supplier's previous month with sales.
    """
    with_year = clean.withColumn("sale_year", sale_year(F.col("ts")))
    prices = {"lines": line_count(clean), "charged": money_sum("unit_price")}
    listed = catalogue.filter("product IS NOT NULL").groupBy("product").agg(F.min("list_price").alias("list_price"))
    per = _credited(with_year, providers, "sale_year", "month_num", **prices).join(listed, "product")
    monthly = per.groupBy("supplier_id", "sale_year", "month_num", "supplier").agg(
        F.sum("lines").cast("long").alias("lines"),
        money_sum("charged").alias("charged"),
        money_sum(F.col("list_price") * F.col("lines")).alias("listed"),
    )
    drift = percent(F.col("charged") - F.col("listed"), F.col("listed"), 2).cast("decimal(20,2)")
    before = F.lag("drift_pct").over(Window.partitionBy("supplier_id").orderBy("sale_year", "month_num"))
    return monthly.withColumn("drift_pct", drift).select(
        "supplier_id",
        "sale_year",
        "month_num",
        "supplier",
        "lines",
        ratio(F.col("charged"), F.col("lines"), 2).cast(MONEY).alias("avg_unit_price"),
        ratio(F.col("listed"), F.col("lines"), 2).cast(MONEY).alias("avg_list_price"),
        "drift_pct",
        (F.col("drift_pct") - before).cast("decimal(20,2)").alias("change_pts"),
    ).orderBy("supplier_id", "sale_year", "month_num")


def unknown_suppliers(clean: DataFrame, providers: DataFrame) -> DataFrame:
    """Supplier ids on clean lines that the supplier master lacks."""
    per = (
        clean.filter(F.col("supplier_id").isNotNull())
        .groupBy("supplier_id")
        .agg(F.count(F.lit(1)).alias("lines"), money_sum("total").alias("revenue"))
    )
    known = providers.select("supplier_id")
    return per.join(known, "supplier_id", "left_anti").orderBy("supplier_id")


# The same results as DuckDB SQL over pos_lines, product_list and providers; the tests compare them.

_CREDITED = f"""
    SELECT l.*, s.supplier_id AS credited_id, s.supplier, s.city
    FROM ({STAR_LINES_SQL}) l
    JOIN (SELECT supplier_id, name AS supplier, city FROM providers) s ON l.dim_supplier_id = s.supplier_id
"""

SUPPLIER_REVENUE_SQL = f"""
    WITH g AS (
        SELECT supplier, city, count(DISTINCT product_id) AS skus_supplied, count(sale_id) AS transactions,
            count(*) AS lines, CAST(sum(total) AS DECIMAL(38,2)) AS revenue
        FROM ({_CREDITED}) GROUP BY supplier, city
    ), t AS (SELECT *, sum(revenue) OVER () AS grand FROM g)
    SELECT supplier, city, skus_supplied, transactions, revenue,
        CAST({sql_percent("revenue", "grand", 2)} AS DECIMAL(10,2)) AS revenue_share_pct,
        CAST({sql_ratio("revenue", "lines", 2)} AS DECIMAL(18,2)) AS avg_ticket
    FROM t
"""

CITY_REVENUE_SQL = f"""
    WITH g AS (SELECT city, CAST(sum(total) AS DECIMAL(38,2)) AS revenue FROM ({_CREDITED}) GROUP BY city),
    t AS (SELECT *, sum(revenue) OVER () AS grand FROM g)
    SELECT city, revenue, CAST({sql_percent("revenue", "grand", 2)} AS DECIMAL(10,2)) AS revenue_share_pct
    FROM t
"""

SUPPLIER_MONTHLY_GROWTH_SQL = f"""
    WITH m AS (
        SELECT credited_id AS supplier_id, CAST(year(ts) AS INTEGER) AS sale_year, month_num, supplier,
            CAST(sum(total) AS DECIMAL(38,2)) AS revenue
        FROM ({_CREDITED}) GROUP BY ALL
    ), g AS (SELECT *, lag(revenue) OVER (PARTITION BY supplier_id ORDER BY sale_year, month_num) AS prev_month
             FROM m)
    SELECT supplier_id, sale_year, month_num, supplier, revenue, prev_month,
        CAST({sql_ratio("(revenue - prev_month) * 100", "prev_month", 1)} AS DECIMAL(20,1)) AS mom_growth_pct
    FROM g
"""

SUPPLIER_PRICE_DRIFT_SQL = f"""
    WITH m AS (
        SELECT credited_id AS supplier_id, CAST(year(ts) AS INTEGER) AS sale_year, month_num, supplier,
            count(*) AS lines, sum(unit_price) AS charged, sum(list_price) AS listed
        FROM ({_CREDITED}) JOIN (SELECT DISTINCT product, list_price FROM product_list) USING (product)
        GROUP BY ALL
    ), d AS (SELECT *, CAST({sql_percent("charged - listed", "listed", 2)} AS DECIMAL(20,2)) AS drift_pct FROM m)
    SELECT supplier_id, sale_year, month_num, supplier, lines,
        CAST({sql_ratio("charged", "lines", 2)} AS DECIMAL(18,2)) AS avg_unit_price,
        CAST({sql_ratio("listed", "lines", 2)} AS DECIMAL(18,2)) AS avg_list_price,
        drift_pct,
        CAST(drift_pct - lag(drift_pct) OVER (PARTITION BY supplier_id ORDER BY sale_year, month_num) AS DECIMAL(20,2)) AS change_pts
    FROM d
"""

UNKNOWN_SUPPLIERS_SQL = f"""
    SELECT supplier_id, count(*) AS lines, CAST(sum(total) AS DECIMAL(38,2)) AS revenue
    FROM ({CLEAN_SALES_SQL})
    WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM providers)
    GROUP BY supplier_id
"""

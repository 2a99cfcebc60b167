"""Data checks: rule violations of the clean table and the star, and
line-level exception lists (price deviations, total mismatches, unknown
names, late arrivals).

Every check is an aggregate with partial, map-side combining, so a check
costs one pass over its input whatever the key distribution. Spark
chooses how to join catalogue and supplier master by their sizes in bytes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import money_sum, percent, sql_percent
from .cleaning import CLEAN_SALES_SQL, FLAGGED_LINES_SQL
from .star import DIM_PRODUCT_SQL, FACT_SALES_SQL

# Trading period of the shops; sale dates outside it are flagged by the audit.
PERIOD_START = dt.date(2023, 9, 1)
PERIOD_END = dt.date(2024, 12, 31)

# Accepted band of total / (unit_price * quantity).
MISMATCH_LOW, MISMATCH_HIGH = "0.90", "1.10"


def _checks(counts: DataFrame, names: list[str]) -> DataFrame:
    rows = [F.struct(F.lit(n).alias("check"), F.col(n).cast("long").alias("violations")) for n in names]
    return counts.select(F.inline(F.array(*rows)))


def _outside_band(total: Column, price: Column, quantity: Column) -> Column:
    """True when total / (price * quantity) lies outside [0.90, 1.10], exactly.

    Compared by multiplication, so no rounded quotient decides a boundary
    case. NULL when the product is zero or an operand is missing.
    """
    p = price * quantity
    low, high = F.lit(MISMATCH_LOW).cast("decimal(3,2)"), F.lit(MISMATCH_HIGH).cast("decimal(3,2)")
    inside = F.when(p > 0, total.between(p * low, p * high)).when(p < 0, total.between(p * high, p * low))
    return F.when(p != 0, ~inside)


def sales_audit(
    clean: DataFrame,
    catalogue: DataFrame,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
) -> DataFrame:
    """Violations per data rule of the clean sales table (0 where a rule holds)."""
    known = catalogue.select(F.col("category").alias("_known")).distinct()
    lines = clean.join(known, clean["category"] == known["_known"], "left")
    per_line = lines.agg(
        F.count_if(F.col("unit_price").isNull() | F.col("total").isNull()).alias("missing_amount"),
        F.count_if(F.col("total") <= 0).alias("non_positive_total"),
        F.count_if(F.col("quantity") < 1).alias("quantity_below_one"),
        F.count_if(~F.col("sale_date").between(F.lit(start), F.lit(end))).alias("outside_period"),
        F.count_if(F.col("_known").isNull()).alias("unknown_category"),
        F.count_if(~F.coalesce(F.col("hour_of_day").between(0, 23), F.lit(False))).alias("hour_out_of_range"),
        F.count_if(~F.coalesce(F.col("month_num").between(1, 12), F.lit(False))).alias("month_out_of_range"),
        F.count_if(_outside_band(F.col("total"), F.col("unit_price"), F.col("quantity"))).alias("total_mismatch"),
    )
    # Lines whose id is NULL or shared: count per id first (partial aggregate).
    dup = (
        clean.groupBy("sale_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.when(F.col("sale_id").isNull() | (F.col("_n") > 1), F.col("_n"))), F.lit(0)).alias("duplicate_id"))
    )
    names = [
        "duplicate_id",
        "missing_amount",
        "non_positive_total",
        "quantity_below_one",
        "outside_period",
        "unknown_category",
        "hour_out_of_range",
        "month_out_of_range",
        "total_mismatch",
    ]
    # The id check is a scalar subquery next to the one-row line checks.
    return _checks(per_line.withColumn("duplicate_id", dup.scalar()), names)


def star_audit(clean: DataFrame, dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Key, measure and row-count integrity of the star schema."""
    dims = (
        dim.groupBy("product")
        .agg(F.count(F.lit(1)).alias("_n"), F.count_if(~F.coalesce(F.col("reference_price") > 0, F.lit(False))).alias("_bad"))
        .agg(
            F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("duplicate_product_name"),
            F.coalesce(F.sum("_bad"), F.lit(0)).alias("non_positive_reference_price"),
        )
    )
    facts = fact.agg(
        F.count(F.lit(1)).alias("_fact_rows"),
        F.count_if(F.col("sale_id").isNull() | F.col("product_id").isNull()).alias("null_fact_key"),
        F.count_if(F.col("quantity").isNull() | F.col("unit_price").isNull() | F.col("total").isNull()).alias("null_measure"),
    )
    clean_rows = clean.agg(F.count(F.lit(1))).scalar()
    one = facts.withColumns(
        {
            "duplicate_product_name": dims.select("duplicate_product_name").scalar(),
            "non_positive_reference_price": dims.select("non_positive_reference_price").scalar(),
            "fact_row_mismatch": F.abs(F.col("_fact_rows") - clean_rows),
        }
    )
    return _checks(
        one,
        ["duplicate_product_name", "non_positive_reference_price", "fact_row_mismatch", "null_fact_key", "null_measure"],
    )


def price_deviation_lines(clean: DataFrame, catalogue: DataFrame, tolerance: str = "0.03") -> DataFrame:
    """Clean lines sold more than `tolerance` (a fraction) away from the list price."""
    prices = catalogue.select("product", "list_price").distinct()
    joined = clean.join(prices, "product").filter(F.col("list_price") != 0)
    off = F.abs(F.col("unit_price") - F.col("list_price")) > F.col("list_price") * F.lit(tolerance).cast("decimal(4,2)")
    return joined.filter(off).select(
        "feed_seq",
        "sale_id",
        "product",
        "unit_price",
        "list_price",
        percent(F.col("unit_price") - F.col("list_price"), F.col("list_price"), 2)
        .cast("decimal(20,2)")
        .alias("deviation_pct"),
    )


def total_mismatch_lines(clean: DataFrame) -> DataFrame:
    """Clean lines whose total is outside 90-110% of unit price times quantity."""
    p = F.col("unit_price") * F.col("quantity")
    return clean.filter(_outside_band(F.col("total"), F.col("unit_price"), F.col("quantity"))).select(
        "feed_seq",
        "sale_id",
        "unit_price",
        "quantity",
        "total",
        (F.col("total").cast("double") / p.cast("double")).alias("ratio"),
    )


def unknown_products(clean: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Till product names with no exactly equal catalogue name, with lines and revenue."""
    per = (
        clean.filter(F.col("product").isNotNull())
        .groupBy("product")
        .agg(F.count(F.lit(1)).alias("lines"), money_sum("total").alias("revenue"))
    )
    names = catalogue.select("product").distinct()
    return per.join(names, "product", "left_anti").orderBy(F.desc("lines"), "product")


def late_arrivals(clean_with_received: DataFrame, late_after_seconds: int = 86_400) -> DataFrame:
    """Per sale date: clean lines, lines stored more than a day after the sale, largest delay."""
    micros = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("received_at"))
    delay_seconds = F.call_function("div", micros, F.lit(1_000_000))
    return (
        clean_with_received.groupBy("sale_date")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(micros > F.lit(late_after_seconds * 1_000_000)).alias("late_lines"),
            F.max(delay_seconds).cast("long").alias("max_delay_seconds"),
        )
        .orderBy("sale_date")
    )


# The same results as DuckDB SQL over pos_lines, product_list and providers; the tests compare them.

_CLEAN = f"({CLEAN_SALES_SQL})"


def _band_sql(total: str, price: str, qty: str) -> str:
    p = f"({price} * {qty})"
    return (
        f"(CASE WHEN {p} > 0 THEN NOT ({total} BETWEEN {p} * 0.90 AND {p} * 1.10) "
        f"WHEN {p} < 0 THEN NOT ({total} BETWEEN {p} * 1.10 AND {p} * 0.90) END)"
    )


SALES_AUDIT_SQL = f"""
    WITH c AS ({_CLEAN}),
    ids AS (SELECT sale_id, count(*) AS n FROM c GROUP BY sale_id),
    known AS (SELECT DISTINCT category FROM product_list)
    SELECT 'duplicate_id' AS "check",
        CAST(coalesce(sum(n) FILTER (WHERE sale_id IS NULL OR n > 1), 0) AS BIGINT) AS violations FROM ids
    UNION ALL SELECT 'missing_amount', count(*) FILTER (WHERE unit_price IS NULL OR total IS NULL) FROM c
    UNION ALL SELECT 'non_positive_total', count(*) FILTER (WHERE total <= 0) FROM c
    UNION ALL SELECT 'quantity_below_one', count(*) FILTER (WHERE quantity < 1) FROM c
    UNION ALL SELECT 'outside_period',
        count(*) FILTER (WHERE NOT (sale_date BETWEEN DATE '2023-09-01' AND DATE '2024-12-31')) FROM c
    UNION ALL SELECT 'unknown_category',
        count(*) FILTER (WHERE category IS NULL OR category NOT IN (SELECT category FROM known)) FROM c
    UNION ALL SELECT 'hour_out_of_range', count(*) FILTER (WHERE NOT coalesce(hour_of_day BETWEEN 0 AND 23, false)) FROM c
    UNION ALL SELECT 'month_out_of_range', count(*) FILTER (WHERE NOT coalesce(month_num BETWEEN 1 AND 12, false)) FROM c
    UNION ALL SELECT 'total_mismatch', count(*) FILTER (WHERE {_band_sql("total", "unit_price", "quantity")}) FROM c
"""

STAR_AUDIT_SQL = f"""
    WITH d AS ({DIM_PRODUCT_SQL}), f AS ({FACT_SALES_SQL}), c AS ({_CLEAN}),
    names AS (SELECT product, count(*) AS n FROM d GROUP BY product)
    SELECT 'duplicate_product_name' AS "check",
        CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS violations FROM names
    UNION ALL SELECT 'non_positive_reference_price',
        count(*) FILTER (WHERE reference_price IS NULL OR reference_price <= 0) FROM d
    UNION ALL SELECT 'fact_row_mismatch', abs((SELECT count(*) FROM f) - (SELECT count(*) FROM c))
    UNION ALL SELECT 'null_fact_key', count(*) FILTER (WHERE sale_id IS NULL OR product_id IS NULL) FROM f
    UNION ALL SELECT 'null_measure',
        count(*) FILTER (WHERE quantity IS NULL OR unit_price IS NULL OR total IS NULL) FROM f
"""

PRICE_DEVIATION_LINES_SQL = f"""
    SELECT c.feed_seq, c.sale_id, c.product, c.unit_price, p.list_price,
        CAST({sql_percent("c.unit_price - p.list_price", "p.list_price", 2)} AS DECIMAL(20,2)) AS deviation_pct
    FROM {_CLEAN} c JOIN (SELECT DISTINCT product, list_price FROM product_list) p ON c.product = p.product
    WHERE p.list_price <> 0 AND abs(c.unit_price - p.list_price) > p.list_price * 0.03
"""

TOTAL_MISMATCH_LINES_SQL = f"""
    SELECT feed_seq, sale_id, unit_price, quantity, total,
        CAST(total AS DOUBLE) / CAST(unit_price * quantity AS DOUBLE) AS ratio
    FROM {_CLEAN} WHERE {_band_sql("total", "unit_price", "quantity")}
"""

UNKNOWN_PRODUCTS_SQL = f"""
    SELECT product, count(*) AS lines, CAST(sum(total) AS DECIMAL(38,2)) AS revenue
    FROM {_CLEAN}
    WHERE product IS NOT NULL AND product NOT IN (SELECT product FROM product_list)
    GROUP BY product
"""

LATE_ARRIVALS_SQL = f"""
    WITH c AS (
        SELECT f.ts_v AS ts, CAST(f.ts_v AS DATE) AS sale_date, f.received_at
        FROM ({FLAGGED_LINES_SQL}) f WHERE f.reason IS NULL
    )
    SELECT sale_date, count(*) AS lines,
        count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 86400000000) AS late_lines,
        CAST(max((epoch_us(received_at) - epoch_us(ts)) // 1000000) AS BIGINT) AS max_delay_seconds
    FROM c GROUP BY sale_date
"""


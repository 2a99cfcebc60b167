"""Product reports: ABC classes, performance, ranks, scorecard, demand, delisting.

A product is its exact name text, with the category of its first clean
line. Lines are aggregated per product (or per product and period) before
any join or window, so the per-line work is one partial aggregate and
everything after it scales with the catalogue, not with the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import sale_year
from ..functions.measures import line_count
from ..functions.money import MONEY, SHARE, money_sum, percent, ratio, sql_percent, sql_ratio
from ..functions.ordering import sequence
from .cleaning import CLEAN_SALES_SQL
from .revenue import growth_columns, trend
from .star import STAR_LINES_SQL
from .views import per_product

A_LIMIT, B_LIMIT = 80, 95


def _abc(revenue_per_product: DataFrame, within: tuple[str, ...], share_name: str) -> DataFrame:
    ranked = sequence(
        revenue_per_product,
        [F.desc("revenue"), F.asc("product")],
        "_position",
        within=within,
        running=("revenue", "_running"),
        total="_grand",
    )
    cumulative = percent(F.col("_running"), F.col("_grand"), 2).cast(SHARE)
    return ranked.select(
        *within,
        "product",
        *(["category"] if "category" not in within else []),
        "revenue",
        percent(F.col("revenue"), F.col("_grand"), 2).cast(SHARE).alias(share_name),
        cumulative.alias("cumulative_pct"),
        F.when(cumulative <= A_LIMIT, "A").when(cumulative <= B_LIMIT, "B").otherwise("C").alias("abc_class"),
        "_position",
    )


def abc_classes(clean: DataFrame) -> DataFrame:
    """ABC class of each product by its cumulative share of all revenue."""
    per = per_product(clean, revenue=money_sum("total")).select("product", "category", "revenue")
    return _abc(per, (), "pct_of_total").orderBy("_position").drop("_position")


def abc_by_category(clean: DataFrame) -> DataFrame:
    """ABC class of each product by its cumulative share of its category's revenue."""
    per = per_product(clean, revenue=money_sum("total")).select("product", "category", "revenue")
    return (
        _abc(per, ("category",), "pct_of_category")
        .orderBy(F.asc_nulls_first("category"), "_position")
        .drop("_position")
    )


def category_abc_drift(clean: DataFrame) -> DataFrame:
    """Products whose ABC class differs from that of the calendar quarter before."""
    quarters = clean.withColumns({"sale_year": sale_year(F.col("ts")), "quarter_num": F.quarter("ts")})
    per = per_product(quarters, "sale_year", "quarter_num", revenue=money_sum("total"))
    classes = _abc(per, ("sale_year", "quarter_num"), "pct_of_quarter")
    number = (F.col("sale_year") * 4 + F.col("quarter_num")).alias("number")
    # One row per quarter in which the product sold.
    before = F.lag(F.struct(number, "abc_class", "revenue")).over(Window.partitionBy("product").orderBy("sale_year", "quarter_num"))
    moved = (F.col("before.number") == number - 1) & (F.col("before.abc_class") != F.col("abc_class"))
    return (
        classes.withColumn("before", before)
        .filter(moved)
        .select(
            "product",
            "sale_year",
            "quarter_num",
            "category",
            F.col("before.abc_class").alias("prev_class"),
            "abc_class",
            F.col("before.revenue").alias("prev_revenue"),
            "revenue",
        )
        .orderBy("product", "sale_year", "quarter_num")
    )


def abc_matrix(clean: DataFrame) -> DataFrame:
    """Product count and revenue per category and ABC class."""
    return (
        abc_classes(clean)
        .groupBy("category", "abc_class")
        .agg(F.count(F.lit(1)).alias("products"), money_sum("revenue").alias("revenue"))
        .orderBy(F.asc_nulls_first("category"), "abc_class")
    )


def _product_metrics(clean: DataFrame) -> DataFrame:
    return per_product(
        clean,
        lines=line_count(clean),
        units_sold=F.sum("quantity").cast("long"),
        revenue=money_sum("total"),
        days_sold=F.count_distinct("sale_date"),
        first_sale_date=F.min("sale_date"),
        last_sale_date=F.max("sale_date"),
    )


def product_performance(clean: DataFrame) -> DataFrame:
    """Per product: lines, units, revenue, average ticket, units per line, revenue per day sold."""
    m = _product_metrics(clean)
    return m.select(
        "product",
        "category",
        F.col("lines").alias("num_transactions"),
        "units_sold",
        F.col("revenue").alias("total_revenue"),
        ratio(F.col("revenue"), F.col("lines"), 2).cast(MONEY).alias("avg_ticket"),
        ratio(F.col("units_sold"), F.col("lines"), 2).cast(MONEY).alias("avg_units_per_txn"),
        ratio(F.col("revenue"), F.col("days_sold"), 2).cast(MONEY).alias("revenue_per_trading_day"),
    ).orderBy(F.desc("total_revenue"), F.asc("product"))


def _category_rank(per: DataFrame) -> DataFrame:
    # Partitioned by category: each window holds one category's products.
    w = Window.partitionBy("category").orderBy(F.desc("revenue"))
    return per.withColumn("rank_in_category", F.rank().over(w).cast("int"))


def rank_in_category(clean: DataFrame) -> DataFrame:
    """Rank of each product by revenue within its category (ties share a rank)."""
    per = per_product(clean, revenue=money_sum("total")).select("product", "category", "revenue")
    return (
        _category_rank(per)
        .select("category", "product", "revenue", "rank_in_category")
        .orderBy(F.asc_nulls_first("category"), "rank_in_category", "product")
    )


def product_scorecard(clean: DataFrame) -> DataFrame:
    """One row per product: revenue, units, lines, ABC class, rank, days sold, first and last sale."""
    m = _category_rank(_product_metrics(clean))
    classes = abc_classes(clean).select("product", "abc_class")
    return m.join(classes, "product").select(
        "product",
        "category",
        "revenue",
        "units_sold",
        "lines",
        "abc_class",
        "rank_in_category",
        "days_sold",
        "first_sale_date",
        "last_sale_date",
    ).orderBy(F.desc("revenue"), F.asc("product"))


def product_monthly_growth(clean: DataFrame) -> DataFrame:
    """Revenue per product and calendar month, with the previous month, growth and trend."""
    per = per_product(
        clean.withColumn("sale_year", sale_year(F.col("ts"))),
        "sale_year",
        "month_num",
        revenue=money_sum("total"),
    )
    w = Window.partitionBy("product").orderBy("sale_year", "month_num")
    g = growth_columns(F.col("revenue"), w)
    return (
        per.select(
            "product", "sale_year", "month_num", "revenue", g["prev_month"], g["mom_growth_pct"]
        )
        .withColumn("trend", trend(F.col("revenue"), F.col("prev_month")))
        .orderBy("product", "sale_year", "month_num")
    )


def product_daily_demand(clean: DataFrame) -> DataFrame:
    """Units, lines and revenue per product and sale date (days with sales only)."""
    return (
        clean.filter(F.col("product").isNotNull())
        .groupBy("product", "sale_date")
        .agg(
            F.sum("quantity").cast("long").alias("units_sold"),
            F.count(F.lit(1)).alias("lines"),
            money_sum("total").alias("revenue"),
        )
    )


def unsold_products(clean: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Catalogue products whose exact name never appears on a clean line."""
    sold = clean.filter(F.col("product").isNotNull()).select("product").distinct()
    listed = catalogue.select("product", "category", "list_price", "supplier_id").distinct()
    return listed.join(sold, "product", "left_anti").orderBy("product")


# The same results as DuckDB SQL over pos_lines, product_list and providers; the tests compare them.

_STAR = f"({STAR_LINES_SQL})"

_PRODUCT_REVENUE_SQL = f"""
    SELECT product, dim_category AS category, CAST(sum(total) AS DECIMAL(38,2)) AS revenue
    FROM {_STAR} GROUP BY product, dim_category
"""


def _abc_sql(partition: str, share_name: str, first_cols: str) -> str:
    over = f"PARTITION BY {partition}" if partition else ""
    return f"""
    WITH p AS ({_PRODUCT_REVENUE_SQL}),
    r AS (SELECT *,
            sum(revenue) OVER ({over} ORDER BY revenue DESC, product
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
            sum(revenue) OVER ({over}) AS grand FROM p),
    s AS (SELECT *, {sql_percent("revenue", "grand", 2)} AS share,
            {sql_percent("running", "grand", 2)} AS cumulative FROM r)
    SELECT {first_cols}, revenue, CAST(share AS DECIMAL(10,2)) AS {share_name},
        CAST(cumulative AS DECIMAL(10,2)) AS cumulative_pct,
        CASE WHEN cumulative <= 80 THEN 'A' WHEN cumulative <= 95 THEN 'B' ELSE 'C' END AS abc_class
    FROM s
"""


ABC_CLASSES_SQL = _abc_sql("", "pct_of_total", "product, category")
ABC_BY_CATEGORY_SQL = _abc_sql("category", "pct_of_category", "category, product")

CATEGORY_ABC_DRIFT_SQL = f"""
    WITH p AS (
        SELECT product, dim_category AS category, CAST(year(ts) AS INTEGER) AS sale_year, CAST(quarter(ts) AS INTEGER) AS quarter_num,
            CAST(sum(total) AS DECIMAL(38,2)) AS revenue FROM {_STAR} GROUP BY ALL
    ), r AS (
        SELECT *, sum(revenue) OVER (PARTITION BY sale_year, quarter_num ORDER BY revenue DESC, product
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
            sum(revenue) OVER (PARTITION BY sale_year, quarter_num) AS grand FROM p
    ), s AS (SELECT *, {sql_percent("running", "grand", 2)} AS cumulative FROM r),
    c AS (SELECT *, CASE WHEN cumulative <= 80 THEN 'A' WHEN cumulative <= 95 THEN 'B' ELSE 'C' END AS abc_class FROM s)
    SELECT n.product, n.sale_year, n.quarter_num, n.category, o.abc_class AS prev_class, n.abc_class, o.revenue AS prev_revenue, n.revenue
    FROM c n JOIN c o ON n.product = o.product AND n.sale_year * 4 + n.quarter_num = o.sale_year * 4 + o.quarter_num + 1
    WHERE n.abc_class <> o.abc_class
"""

ABC_MATRIX_SQL = f"""
    SELECT category, abc_class, count(*) AS products, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
    FROM ({ABC_CLASSES_SQL}) GROUP BY category, abc_class
"""

_PRODUCT_METRICS_SQL = f"""
    SELECT product, dim_category AS category, count(*) AS lines,
        CAST(sum(quantity) AS BIGINT) AS units_sold, CAST(sum(total) AS DECIMAL(38,2)) AS revenue,
        count(DISTINCT sale_date) AS days_sold, min(sale_date) AS first_sale_date,
        max(sale_date) AS last_sale_date
    FROM {_STAR} GROUP BY product, dim_category
"""

PRODUCT_PERFORMANCE_SQL = f"""
    SELECT product, category, lines AS num_transactions, units_sold, revenue AS total_revenue,
        CAST({sql_ratio("revenue", "lines", 2)} AS DECIMAL(18,2)) AS avg_ticket,
        CAST({sql_ratio("units_sold", "lines", 2)} AS DECIMAL(18,2)) AS avg_units_per_txn,
        CAST({sql_ratio("revenue", "days_sold", 2)} AS DECIMAL(18,2)) AS revenue_per_trading_day
    FROM ({_PRODUCT_METRICS_SQL})
"""

RANK_IN_CATEGORY_SQL = f"""
    SELECT category, product, revenue,
        CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS INTEGER) AS rank_in_category
    FROM ({_PRODUCT_REVENUE_SQL})
"""

PRODUCT_SCORECARD_SQL = f"""
    SELECT m.product, m.category, m.revenue, m.units_sold, m.lines, a.abc_class,
        CAST(rank() OVER (PARTITION BY m.category ORDER BY m.revenue DESC) AS INTEGER) AS rank_in_category,
        m.days_sold, m.first_sale_date, m.last_sale_date
    FROM ({_PRODUCT_METRICS_SQL}) m JOIN ({ABC_CLASSES_SQL}) a ON m.product = a.product
"""

PRODUCT_MONTHLY_GROWTH_SQL = f"""
    WITH m AS (
        SELECT product, CAST(year(ts) AS INTEGER) AS sale_year, month_num,
            CAST(sum(total) AS DECIMAL(38,2)) AS revenue
        FROM {_STAR} GROUP BY ALL
    ), g AS (SELECT *, lag(revenue) OVER (PARTITION BY product ORDER BY sale_year, month_num) AS prev_month FROM m)
    SELECT product, sale_year, month_num, revenue, prev_month,
        CAST({sql_ratio("(revenue - prev_month) * 100", "prev_month", 1)} AS DECIMAL(20,1)) AS mom_growth_pct,
        CASE WHEN revenue > prev_month THEN 'growth' WHEN revenue < prev_month THEN 'decline'
             ELSE 'flat' END AS trend
    FROM g
"""

PRODUCT_DAILY_DEMAND_SQL = f"""
    SELECT product, sale_date, CAST(sum(quantity) AS BIGINT) AS units_sold, count(*) AS lines,
        CAST(sum(total) AS DECIMAL(38,2)) AS revenue
    FROM {_STAR} GROUP BY product, sale_date
"""

UNSOLD_PRODUCTS_SQL = f"""
    SELECT DISTINCT product, category, list_price, supplier_id FROM product_list
    WHERE product NOT IN (SELECT product FROM ({CLEAN_SALES_SQL}) WHERE product IS NOT NULL)
"""


"""Report jobs: each reads the input folder and returns one result DataFrame.

Every job is a function of (spark, data_dir). `data_dir` holds the tables
pos_lines, product_list and providers as Parquet. Jobs build one lazy plan
from the raw feed - cleaning, star and report together - so Spark can prune
columns, push filters to the scan and reuse the deduplication shuffle
between branches of the same plan. Jobs that store tables live in
`salesmart.plans.refresh` and `salesmart.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import (
    approx,
    audit,
    basket,
    categories,
    cleaning,
    conform,
    demo,
    forecast,
    products,
    resends,
    revenue,
    star,
    suppliers,
    traffic,
    views,
)
from ..sources.feed import read_pos_lines, read_product_list, read_providers


def _clean(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return cleaning.clean_sales(read_pos_lines(spark, data_dir), extra)


# Cleaning and its diagnostics -------------------------------------------------


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_report(read_pos_lines(spark, data_dir))


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.raw_field_profile(read_pos_lines(spark, data_dir))


def duplicate_sale_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_pos_lines(spark, data_dir)
    return cleaning.duplicate_sale_ids(raw, cleaning.clean_sales(raw))


def conformed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    # The feed's names include those of the clean lines and cost one column to read.
    return conform.conformed_sales(_clean(spark, data_dir), read_pos_lines(spark, data_dir), read_product_list(spark, data_dir))


def resend_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return resends.resend_delay_profile(read_pos_lines(spark, data_dir))


def repaired_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return resends.repaired_sales(read_pos_lines(spark, data_dir))


def demo_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many made-up sales as the feed has lines."""
    return demo.demo_sales(read_product_list(spark, data_dir), read_pos_lines(spark, data_dir).count())


# Star schema --------------------------------------------------------------------


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_product(_clean(spark, data_dir))


def dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_supplier(read_providers(spark, data_dir))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir)
    return star.fact_sales(clean, star.dim_product(clean))


# Views and summaries -------------------------------------------------------------


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.daily_sales(_clean(spark, data_dir))


def product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.product_totals(_clean(spark, data_dir))


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.category_totals(_clean(spark, data_dir))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.daily_summary(_clean(spark, data_dir))


def headline_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.headline_totals(_clean(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.top_products(_clean(spark, data_dir), k=5)


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.category_revenue(_clean(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.peak_hours(_clean(spark, data_dir), k=5)


# Revenue over time ------------------------------------------------------------------


def revenue_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_kpis(_clean(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monthly_growth(_clean(spark, data_dir))


def monthly_growth_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monthly_growth_by_year(_clean(spark, data_dir))


def weekly_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.weekly_rolling(_clean(spark, data_dir))


def weekly_rolling_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.weekly_rolling_by_year(_clean(spark, data_dir))


def daily_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.daily_rolling(_clean(spark, data_dir))


def best_worst_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.best_worst_days(_clean(spark, data_dir))


def revenue_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_milestones(_clean(spark, data_dir))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_restatements(_clean(spark, data_dir, ("received_at",)))


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monthly_kpis(_clean(spark, data_dir))


# Products -------------------------------------------------------------------------------


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.abc_classes(_clean(spark, data_dir))


def abc_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.abc_by_category(_clean(spark, data_dir))


def category_abc_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.category_abc_drift(_clean(spark, data_dir))


def abc_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.abc_matrix(_clean(spark, data_dir))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_performance(_clean(spark, data_dir))


def rank_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.rank_in_category(_clean(spark, data_dir))


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_scorecard(_clean(spark, data_dir))


def product_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_monthly_growth(_clean(spark, data_dir))


def product_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_daily_demand(_clean(spark, data_dir))


def unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.unsold_products(_clean(spark, data_dir), read_product_list(spark, data_dir))


# Categories ---------------------------------------------------------------------------------


def category_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.category_kpis(_clean(spark, data_dir))


def category_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.category_month_pivot(_clean(spark, data_dir))


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.category_growth(_clean(spark, data_dir))


def category_growth_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.category_growth_by_year(_clean(spark, data_dir))


def daily_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.daily_category_revenue(_clean(spark, data_dir))


# Traffic ----------------------------------------------------------------------------------------


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.hourly_traffic(_clean(spark, data_dir))


def weekday_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.weekday_performance(_clean(spark, data_dir))


def hourly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.hourly_heatmap(_clean(spark, data_dir))


def time_segment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.time_segment_totals(_clean(spark, data_dir))


def peak_hour_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.peak_hour_by_weekday(_clean(spark, data_dir))


def peak_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.peak_share(_clean(spark, data_dir))


# Suppliers ------------------------------------------------------------------------------------------


def supplier_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return suppliers.supplier_revenue(_clean(spark, data_dir), read_providers(spark, data_dir))


def city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return suppliers.city_revenue(_clean(spark, data_dir), read_providers(spark, data_dir))


def supplier_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return suppliers.supplier_monthly_growth(_clean(spark, data_dir), read_providers(spark, data_dir))


def supplier_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    providers = read_providers(spark, data_dir)
    return suppliers.supplier_price_drift(_clean(spark, data_dir), read_product_list(spark, data_dir), providers)


def unknown_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return suppliers.unknown_suppliers(_clean(spark, data_dir), read_providers(spark, data_dir))


# Basket -----------------------------------------------------------------------------------------------


def cross_sell_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket.cross_sell_pairs(_clean(spark, data_dir))


def cross_sell_pairs_distinct_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket.cross_sell_pairs_distinct_days(_clean(spark, data_dir))


def basket_pairs_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket.pairs_by_weekday(_clean(spark, data_dir))


def cross_sell_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket.cross_sell_lift(_clean(spark, data_dir))


# Audits -------------------------------------------------------------------------------------------------


def sales_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.sales_audit(_clean(spark, data_dir), read_product_list(spark, data_dir))


def star_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir)
    dim = star.dim_product(clean)
    return audit.star_audit(clean, dim, star.fact_sales(clean, dim))


def price_deviation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.price_deviation_lines(_clean(spark, data_dir), read_product_list(spark, data_dir))


def total_mismatch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.total_mismatch_lines(_clean(spark, data_dir))


def unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.unknown_products(_clean(spark, data_dir), read_product_list(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.late_arrivals(_clean(spark, data_dir, extra=("received_at",)))


# Approximate answers --------------------------------------------------------------------------------------


def approx_distinct_products_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_products_daily(_clean(spark, data_dir))


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_ticket_quantiles(_clean(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_products(_clean(spark, data_dir))


# Forecasts ---------------------------------------------------------------------------------------------------


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.daily_revenue_forecast(_clean(spark, data_dir))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.product_demand_forecast(_clean(spark, data_dir))

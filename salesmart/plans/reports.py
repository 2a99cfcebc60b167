"""The whole analysis after a refresh: sixteen reports, each stored as a table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ..operators import basket, categories, products, revenue, summary, suppliers, traffic
from ..sources.storage import new_run_dir, register_table, write_table
from .refresh import publish_from_feed

REPORTS = {
    "revenue_kpis": revenue.revenue_kpis,
    "monthly_growth": revenue.monthly_growth,
    "weekly_rolling": revenue.weekly_rolling,
    "abc_classes": products.abc_classes,
    "product_performance": products.product_performance,
    "rank_in_category": products.rank_in_category,
    "category_kpis": categories.category_kpis,
    "category_month_pivot": categories.category_month_pivot,
    "hourly_traffic": traffic.hourly_traffic,
    "weekday_performance": traffic.weekday_performance,
    "best_worst_days": revenue.best_worst_days,
    "supplier_revenue": suppliers.supplier_revenue,
    "daily_rolling": revenue.daily_rolling,
    "cross_sell_pairs": basket.cross_sell_pairs,
    "category_growth": categories.category_growth,
    "revenue_milestones": revenue.revenue_milestones,
}


def store_reports(tables: dict[str, DataFrame], folder: str, at_once: int = 4) -> dict[str, DataFrame]:
    """Run every report over a stored star, write it under `folder` and publish it under its name.

    The fact table is read once, into a stored summary that answers all
    reports. `at_once` reports run side by side, since each is too small to fill a cluster.
    """
    spark = tables["fact_sales"].sparkSession
    write_table(summary.product_hours(tables["fact_sales"], tables["dim_product"]), f"{folder}/product_hours")
    sales = spark.read.parquet(f"{folder}/product_hours")
    providers = tables["dim_supplier"].withColumnRenamed("supplier", "name")

    def store(name: str) -> DataFrame:
        sources = (sales, providers) if name == "supplier_revenue" else (sales,)
        write_table(REPORTS[name](*sources), f"{folder}/{name}")
        return register_table(spark, name, f"{folder}/{name}")

    with ThreadPoolExecutor(at_once) as pool:
        return dict(zip(REPORTS, pool.map(store, REPORTS)))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star and, as the table sales_cube, its totals for every combination of dashboard filters."""
    _, tables = publish_from_feed(spark, data_dir)
    path = f"{new_run_dir(spark, 'reports', data_dir)}/sales_cube"
    write_table(summary.sales_cube(*tables.values()), path)
    return register_table(spark, "sales_cube", path)


def report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star, store all reports on it, and count each one's rows as read back by name."""
    _, tables = publish_from_feed(spark, data_dir)
    reports = store_reports(tables, new_run_dir(spark, "reports", data_dir))
    return spark.createDataFrame([(name, table.count()) for name, table in reports.items()], "report string, row_count long")

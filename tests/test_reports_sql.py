"""Every report job agrees with its DuckDB statement on the sample tables."""

import pytest

from salesmart.operators import (
    audit,
    basket,
    categories,
    cleaning,
    conform,
    products,
    resends,
    revenue,
    star,
    suppliers,
    traffic,
    views,
)
from salesmart.plans import jobs

from .compare import assert_same, duck

CASES = {
    "cleaning_report": cleaning.CLEANING_REPORT_SQL,
    "raw_field_profile": cleaning.RAW_FIELD_PROFILE_SQL,
    "duplicate_sale_ids": cleaning.DUPLICATE_SALE_IDS_SQL,
    "conformed_sales": conform.CONFORMED_SALES_SQL,
    "resend_delay_profile": resends.RESEND_DELAY_PROFILE_SQL,
    "supplier_price_drift": suppliers.SUPPLIER_PRICE_DRIFT_SQL,
    "dim_product": star.DIM_PRODUCT_SQL,
    "dim_supplier": star.DIM_SUPPLIER_SQL,
    "fact_sales": star.FACT_SALES_SQL,
    "daily_sales": views.DAILY_SALES_SQL,
    "product_totals": views.PRODUCT_TOTALS_SQL,
    "category_totals": views.CATEGORY_TOTALS_SQL,
    "daily_summary": views.DAILY_SUMMARY_SQL,
    "headline_totals": views.HEADLINE_TOTALS_SQL,
    "top_products": views.TOP_PRODUCTS_SQL,
    "category_revenue": views.CATEGORY_REVENUE_SQL,
    "peak_hours": views.PEAK_HOURS_SQL,
    "revenue_kpis": revenue.REVENUE_KPIS_SQL,
    "monthly_growth": revenue.MONTHLY_GROWTH_SQL,
    "monthly_growth_by_year": revenue.MONTHLY_GROWTH_BY_YEAR_SQL,
    "weekly_rolling": revenue.WEEKLY_ROLLING_SQL,
    "weekly_rolling_by_year": revenue.WEEKLY_ROLLING_BY_YEAR_SQL,
    "daily_rolling": revenue.DAILY_ROLLING_SQL,
    "best_worst_days": revenue.BEST_WORST_DAYS_SQL,
    "revenue_milestones": revenue.REVENUE_MILESTONES_SQL,
    "revenue_restatements": revenue.REVENUE_RESTATEMENTS_SQL,
    "category_abc_drift": products.CATEGORY_ABC_DRIFT_SQL,
    "monthly_kpis": revenue.MONTHLY_KPIS_SQL,
    "abc_classes": products.ABC_CLASSES_SQL,
    "abc_by_category": products.ABC_BY_CATEGORY_SQL,
    "abc_matrix": products.ABC_MATRIX_SQL,
    "product_performance": products.PRODUCT_PERFORMANCE_SQL,
    "rank_in_category": products.RANK_IN_CATEGORY_SQL,
    "product_scorecard": products.PRODUCT_SCORECARD_SQL,
    "product_monthly_growth": products.PRODUCT_MONTHLY_GROWTH_SQL,
    "product_daily_demand": products.PRODUCT_DAILY_DEMAND_SQL,
    "unsold_products": products.UNSOLD_PRODUCTS_SQL,
    "category_kpis": categories.CATEGORY_KPIS_SQL,
    "category_month_pivot": categories.CATEGORY_MONTH_PIVOT_SQL,
    "category_growth": categories.CATEGORY_GROWTH_SQL,
    "category_growth_by_year": categories.CATEGORY_GROWTH_BY_YEAR_SQL,
    "daily_category_revenue": categories.DAILY_CATEGORY_REVENUE_SQL,
    "hourly_traffic": traffic.HOURLY_TRAFFIC_SQL,
    "weekday_performance": traffic.WEEKDAY_PERFORMANCE_SQL,
    "hourly_heatmap": traffic.HOURLY_HEATMAP_SQL,
    "time_segment_totals": traffic.TIME_SEGMENT_TOTALS_SQL,
    "peak_hour_by_weekday": traffic.PEAK_HOUR_BY_WEEKDAY_SQL,
    "peak_share": traffic.PEAK_SHARE_SQL,
    "supplier_revenue": suppliers.SUPPLIER_REVENUE_SQL,
    "city_revenue": suppliers.CITY_REVENUE_SQL,
    "supplier_monthly_growth": suppliers.SUPPLIER_MONTHLY_GROWTH_SQL,
    "unknown_suppliers": suppliers.UNKNOWN_SUPPLIERS_SQL,
    "cross_sell_pairs": basket.CROSS_SELL_PAIRS_SQL,
    "cross_sell_pairs_distinct_days": basket.CROSS_SELL_PAIRS_DISTINCT_DAYS_SQL,
    "basket_pairs_by_weekday": basket.PAIRS_BY_WEEKDAY_SQL,
    "cross_sell_lift": basket.CROSS_SELL_LIFT_SQL,
    "sales_audit": audit.SALES_AUDIT_SQL,
    "star_audit": audit.STAR_AUDIT_SQL,
    "price_deviation_lines": audit.PRICE_DEVIATION_LINES_SQL,
    "total_mismatch_lines": audit.TOTAL_MISMATCH_LINES_SQL,
    "unknown_products": audit.UNKNOWN_PRODUCTS_SQL,
    "late_arrivals": audit.LATE_ARRIVALS_SQL,
}


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def source(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, duck(data_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb_sql(spark, source, name):
    data_dir, con = source
    assert_same(getattr(jobs, name)(spark, data_dir), con, CASES[name])

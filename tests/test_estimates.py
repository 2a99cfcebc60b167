"""Approximate answers stay within their stated bounds; forecasts beat the naive baseline."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from salesmart.operators import approx, forecast, products
from salesmart.operators.revenue import daily_revenue
from salesmart.operators.cleaning import clean_sales
from salesmart.plans import jobs
from salesmart.plans.jobs import _clean

from .fixtures import feed


def test_distinct_products_within_five_percent(spark, sf001):
    clean = _clean(spark, sf001)
    est = approx.approx_distinct_products_daily(clean)
    exact = clean.filter(F.col("product").isNotNull()).groupBy("sale_date").agg(F.count_distinct("product").alias("n"))
    bad = est.join(exact, "sale_date").filter(F.abs(F.col("distinct_products_est") - F.col("n")) > F.round(F.col("n") * 0.05)).count()
    assert bad == 0 and est.count() == exact.count()


def test_ticket_quantiles_within_rank_error(spark, sf001):
    clean = _clean(spark, sf001)
    q = {r.category: r for r in approx.approx_ticket_quantiles(clean).collect()}
    totals = clean.filter(F.col("category").isNotNull()).select("category", "total").toPandas()
    for cat, group in totals.groupby("category"):
        values = sorted(group["total"])
        n = len(values)
        for frac, got in ((0.5, q[cat].p50), (0.9, q[cat].p90), (0.99, q[cat].p99)):
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(r - frac * n) for r in positions) <= 0.01 * n + 1


def test_heavy_hitters(spark, sf001):
    clean = _clean(spark, sf001).filter(F.col("product").isNotNull())
    n = clean.count()
    exact = {r["product"]: r["count"] for r in clean.groupBy("product").count().collect()}
    got = {r.product: r.est_lines for r in approx.approx_top_products(clean).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.009 * n and abs(got[p] - exact[p]) <= 0.001 * n for p in got)


def test_daily_forecast_beats_trailing_mean(spark, sf001):
    clean = _clean(spark, sf001)
    fc = forecast.daily_revenue_forecast(clean).toPandas()
    daily = daily_revenue(clean).toPandas().sort_values("sale_date")
    daily["revenue"] = daily["revenue"].astype(float)
    held, train = daily.tail(28), daily.iloc[:-28]
    assert list(fc["sale_date"]) == list(held["sale_date"])
    actual = fc["actual_revenue"].astype(float)
    model = (abs(actual - fc["forecast_revenue"]) / actual).mean()
    naive = (abs(held["revenue"] - train.tail(7)["revenue"].mean()) / held["revenue"]).mean()
    assert model <= naive


def test_demand_forecast_backtest(spark, sf001):
    clean = _clean(spark, sf001)
    last = clean.agg(F.max("sale_date")).first()[0]
    cutoff = last - dt.timedelta(days=7)
    fc = forecast.product_demand_forecast(clean, as_of=cutoff).toPandas()
    demand = products.product_daily_demand(clean).toPandas()
    demand = demand[(demand["sale_date"] > cutoff) & (demand["sale_date"] <= last)]
    actual = demand.groupby("product")["units_sold"].sum()
    merged = fc.set_index("product").join(actual.rename("actual")).fillna({"actual": 0})
    model_err = (merged["forecast_units"] - merged["actual"]).abs().mean()
    naive_err = (merged["units_last_7d"] - merged["actual"]).abs().mean()
    assert model_err <= naive_err
    assert (fc["forecast_units"] >= 0).all() and isinstance(fc, pd.DataFrame)


def test_long_unsold_product_has_a_forecast(spark):
    lines = [
        (1, 1, "2024-01-01 09:00:00", "soap", "home", "3.00", "4", "12.00", 1),
        (2, 2, "2024-04-01 09:00:00", "tea", "drinks", "2.50", "1", "2.50", 1),
        (3, 3, "2024-04-01 09:00:00", "tea", "drinks", "2.50", "1", "2.50\n", 1),
    ]
    got = {r["product"]: r for r in forecast.product_demand_forecast(clean_sales(feed(spark, lines))).collect()}
    assert got["soap"].units_last_28d == 0 and got["soap"].forecast_units > 0
    assert got["tea"].units_last_7d == 1  # a total that ends in a line break is no number


def test_reports_read_the_feed_once(spark, sf001):
    for job in (jobs.category_kpis, jobs.product_totals):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("pos_lines.parquet") == 1

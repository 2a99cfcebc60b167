"""Physical plans of the reports: JVM-side, no cartesian joins, filters at the scan."""

import pytest

from salesmart.operators import star
from salesmart.plans import jobs

REPORTS = ["revenue_kpis", "daily_rolling", "category_kpis", "supplier_revenue", "sales_audit", "product_performance"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan_has_no_python_or_cartesian_steps(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.peak_share(spark, sf001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "received_at" not in scan


def test_first_copy_limit_runs_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.headline_totals(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_lines_are_typed_before_they_are_sorted(spark, sf001):
    plan = jobs._clean(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "RLIKE" not in plan[: plan.rindex("WindowGroupLimit")] and "RLIKE" in plan


def test_product_attributes_reduce_lines_without_sorting(spark, sf001):
    plan = star.product_attributes(jobs._clean(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    aggregates = [line for line in plan.splitlines() if "Aggregate(key" in line]
    assert "HashAggregate" in aggregates[-1] and "HashAggregate" in aggregates[-2]

"""Reports stored over the published star equal the same reports over the feed."""

import pytest

from salesmart.operators import basket, categories, products, revenue, suppliers, traffic
from salesmart.plans.refresh import publish_from_feed
from salesmart.operators.summary import SALES_CUBE_SQL
from salesmart.plans.reports import REPORTS, report_suite, sales_cube, store_reports
from salesmart.sources.storage import new_run_dir

from .compare import assert_same, duck


def _statement(name):
    return next(getattr(m, f"{name.upper()}_SQL") for m in (revenue, products, categories, traffic, suppliers, basket) if hasattr(m, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("source", ["sf001", "odd_dir"])
def test_every_stored_report_equals_its_statement(spark, request, source):
    data_dir = request.getfixturevalue(source)
    counts = {r.report: r.row_count for r in report_suite(spark, data_dir).collect()}
    assert list(counts) == list(REPORTS)
    con = duck(data_dir)
    for name, rows in counts.items():
        stored = spark.newSession().table(f"salesmart.{name}")
        assert_same(stored, con, _statement(name))
        assert stored.count() == rows


def test_cube_equals_its_statement(spark, odd_dir):
    assert_same(sales_cube(spark, odd_dir), duck(odd_dir), SALES_CUBE_SQL)


def test_reports_without_sales(spark, odd_dir):
    _, tables = publish_from_feed(spark, odd_dir)
    tables["fact_sales"] = tables["fact_sales"].limit(0)
    reports = store_reports(tables, new_run_dir(spark, "reports", "none"))
    assert {name: t.count() for name, t in reports.items()} == {name: int(name == "revenue_kpis") for name in REPORTS}

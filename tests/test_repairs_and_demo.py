"""Repaired lines worked out by hand, and made-up sales against their stated shares. All lines are made up for the tests."""

import math
from decimal import Decimal

from salesmart.operators import cleaning, demo, resends
from salesmart.schema import PRODUCT_LIST

from .fixtures import LINES_TO_REPAIR, feed


def test_lines_are_repaired_from_what_they_tell(spark):
    found = {r.sale_id: (r.repaired, str(r.ts), str(r.unit_price), r.quantity, str(r.total)) for r in resends.repaired_sales(feed(spark, LINES_TO_REPAIR)).collect()}
    at = "2024-05-24 07:40:00"
    assert found == {
        1: ("ts", at, "2.50", 2, "5.00"),
        2: ("unit_price,total", at, "2.50", 2, "5.00"),
        3: ("quantity", at, "2.50", 2, "5.00"),
        4: ("unit_price", at, "1.67", 3, "5.00"),
        5: ("total", at, "2.50", 2, "5.00"),
    }


def test_only_broken_lines_are_moved_whole(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/pos_lines.parquet")
    plan = resends.repaired_sales(raw)._jdf.queryExecution().executedPlan().toString()
    # sale ids are counted without sorting the lines
    assert plan.count(" HashAggregate(keys=[sale_id") == 2


def test_repaired_recovered_and_clean_sales_share_no_id(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/pos_lines.parquet")
    tables = [cleaning.clean_sales(raw).filter("sale_id is not null"), resends.recovered_sales(raw), resends.repaired_sales(raw)]
    ids = [r[0] for t in tables for r in t.select("sale_id").collect()]
    assert len(ids) == len(set(ids)) and tables[2].count() > 0


def test_demo_sales_keep_their_shares_and_their_seed(spark):
    listed = [("rice", "Despensa", "4.10", 1), ("rice", "Despensa", "4.10", 1), ("soap", "Hogar", "3.33", None), ("tea", "Hogar", "0.50", 2)]
    catalogue = spark.createDataFrame([(p, c, Decimal(x), s) for p, c, x, s in listed], PRODUCT_LIST)
    n = 20000
    rows = demo.demo_sales(catalogue, n).collect()
    assert sorted(r.sale_id for r in rows) == list(range(1, n + 1))
    prices = {p: Decimal(x) for p, _, x, _ in listed}

    def near(count, p):
        return abs(count - n * p) <= 6 * math.sqrt(n * p) + 2

    for hour in range(24):
        share = (0.1 if hour in (7, 8, 9) else 0) + (0.125 if hour in (20, 21) else 0) + (0.45 / 16 if 6 <= hour <= 21 else 0)
        assert near(sum(r.ts.hour == hour for r in rows), share)
    for product in prices:
        assert near(sum(r.product == product for r in rows), 1 / 3)
    assert {r.quantity for r in rows if r.product == "rice"} == {1, 2, 3, 4, 5} and {r.quantity for r in rows if r.product == "tea"} == {1, 2, 3}
    assert str(min(r.ts for r in rows))[:10] == "2024-01-01" and str(max(r.ts for r in rows))[:10] == "2024-08-31"
    assert all(r.total == r.unit_price * r.quantity and abs(r.unit_price / prices[r.product] - 1) <= Decimal("0.04") for r in rows)
    assert sorted(demo.demo_sales(catalogue.repartition(3), n).collect()) == sorted(rows)
    assert sorted(demo.demo_sales(catalogue, n, seed=1).collect()) != sorted(rows)
    assert demo.demo_sales(catalogue.limit(0), n).count() == 0

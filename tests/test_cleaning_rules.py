"""Cleaning rules and the first reports on hand-computed feeds."""

import datetime as dt
from decimal import Decimal

from salesmart.operators import basket, cleaning, products, revenue, suppliers, views

from .fixtures import ODD_LINES, WORKED_LINES, feed, providers


def test_worked_feed_keeps_first_valid_copies(spark):
    raw = feed(spark, WORKED_LINES)
    clean = cleaning.clean_sales(raw)
    kept = {r.sale_id: r for r in clean.collect()}
    assert sorted(kept) == [1, 4, 5, 8]
    assert kept[4].quantity == 2
    assert kept[8].month_num == 12 and kept[8].iso_week == 1
    assert kept[1].weekday_name == "Monday" and kept[1].hour_of_day == 7


def test_reasons_follow_rule_order(spark):
    raw = feed(spark, WORKED_LINES + ODD_LINES)
    reasons = {r.feed_seq: r.reason for r in cleaning.rejected_lines(raw).collect()}
    assert reasons == {
        2: "duplicate",
        3: "not_positive",
        4: "duplicate",
        5: "missing_amount",
        8: "not_positive",
        9: "missing_amount",
        11: "bad_ts",
        12: "duplicate",
        13: "bad_ts",
        14: "bad_quantity",
        15: "missing_amount",
        17: "bad_ts",
        18: "missing_amount",
    }


def test_clean_and_rejected_partition_the_feed(spark):
    raw = feed(spark, WORKED_LINES + ODD_LINES)
    clean = {r.feed_seq for r in cleaning.clean_sales(raw).collect()}
    flagged_clean = {r.feed_seq for r in cleaning.clean_from_flags(cleaning.flag_lines(raw)).collect()}
    rejected = {r.feed_seq for r in cleaning.rejected_lines(raw).collect()}
    assert clean == flagged_clean
    assert clean | rejected == set(range(1, 19)) and not clean & rejected


def test_half_cent_rounds_away_from_zero_and_text_stays_exact(spark):
    raw = feed(spark, WORKED_LINES + ODD_LINES)
    row = cleaning.clean_sales(raw).filter("feed_seq = 16").first()
    assert row.total == Decimal("3.01") and row.quantity == -1
    assert row.product == 'Café, "Especial"'


def test_cleaning_report_adds_up(spark):
    raw = feed(spark, WORKED_LINES + ODD_LINES)
    r = cleaning.cleaning_report(raw).first()
    assert r.rows_in == 18
    assert r.rows_in == r.rows_kept + r.duplicates + r.bad_ts + r.bad_quantity + r.missing_amount + r.not_positive
    assert (r.duplicates, r.bad_ts, r.bad_quantity, r.not_positive) == (3, 3, 1, 2)


def test_empty_feed_gives_zero_counts_and_null_amounts(spark):
    raw = feed(spark, [])
    r = cleaning.cleaning_report(raw).first()
    assert r.rows_in == 0 and r.rows_kept == 0 and r.categories == 0
    k = revenue.revenue_kpis(cleaning.clean_sales(raw)).first()
    assert k.total_transactions == 0 and k.total_revenue is None and k.avg_ticket is None


def test_revenue_kpis_on_worked_feed(spark):
    k = revenue.revenue_kpis(cleaning.clean_sales(feed(spark, WORKED_LINES))).first()
    assert (k.total_transactions, k.total_revenue, k.avg_ticket) == (4, Decimal("20.00"), Decimal("5.00"))
    assert (k.min_ticket, k.max_ticket, k.trading_days) == (Decimal("2.45"), Decimal("8.20"), 2)


def test_abc_classes_on_worked_feed(spark):
    rows = products.abc_classes(cleaning.clean_sales(feed(spark, WORKED_LINES))).collect()
    got = [(r.product, r.revenue, r.cumulative_pct, r.abc_class) for r in rows]
    assert got == [
        ("rice", Decimal("12.55"), Decimal("62.75"), "A"),
        ("tea", Decimal("7.45"), Decimal("100.00"), "C"),
    ]


def test_monthly_growth_and_milestones(spark):
    clean = cleaning.clean_sales(feed(spark, WORKED_LINES))
    months = [(r.month_num, r.revenue, r.mom_growth_pct, r.cumulative_revenue) for r in revenue.monthly_growth(clean).collect()]
    assert months == [(1, Decimal("15.65"), None, Decimal("15.65")), (12, Decimal("4.35"), Decimal("-72.2"), Decimal("20.00"))]
    marks = [(r.sale_date, r.cumulative_pct) for r in revenue.revenue_milestones(clean).collect()]
    assert marks == [(dt.date(2024, 1, 1), Decimal("78.3")), (dt.date(2024, 12, 30), Decimal("100.0"))]


def test_supplier_credit_goes_to_first_seen_supplier(spark):
    clean = cleaning.clean_sales(feed(spark, WORKED_LINES))
    rows = {r.supplier: r.revenue for r in suppliers.supplier_revenue(clean, providers(spark)).collect()}
    assert rows == {'Granos, "Sur"': Decimal("12.55"), "Té Andino S.A.": Decimal("7.45")}


def test_cross_sell_counts_line_pairs_and_days(spark):
    clean = cleaning.clean_sales(feed(spark, WORKED_LINES))
    pairs = basket.cross_sell_pairs(clean, min_count=1).collect()
    days = basket.cross_sell_pairs_distinct_days(clean, min_count=1).collect()
    assert [(r.product_a, r.product_b, r.co_occurrence_days) for r in pairs] == [("rice", "tea", 2)]
    assert [(r.product_a, r.product_b, r.co_occurrence_days) for r in days] == [("rice", "tea", 1)]


def test_top_products_ranks_ties_by_name(spark):
    lines = [
        (1, 1, "2024-01-01 07:00:00", "b", "c", "1.00", "1", "1.00", 1),
        (2, 2, "2024-01-01 07:00:00", "a", "c", "1.00", "1", "1.00", 1),
        (3, 3, "2024-01-01 07:00:00", "c", "c", "2.00", "1", "2.00", 1),
    ]
    rows = views.top_products(cleaning.clean_sales(feed(spark, lines)), k=2).collect()
    assert [(r.rank, r.product) for r in rows] == [(1, "c"), (2, "a")]

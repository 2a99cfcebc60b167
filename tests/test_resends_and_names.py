"""Resent lines and typed product names, on small feeds made up for the tests."""

import datetime as dt

from salesmart.operators import cleaning, conform, resends
from salesmart.plans.refresh import recovered_sales
from salesmart.schema import POS_LINES, PRODUCT_LIST

from .compare import assert_same, duck

GOOD = ("2024-01-01 10:00:00", "tea", "drinks", "2.50", "2", "5.00", 1)
BAD_TOTAL = (*GOOD[:5], "-1", 1)
BAD_TIME = ("soon", *GOOD[1:])
START = dt.datetime(2024, 1, 1, 12, 0, 0, 900_000)


def _feed(spark, lines):
    """(sale_id, fields, seconds after START) in feed order."""
    rows = [(i, sale, *fields, START + dt.timedelta(seconds=late)) for i, (sale, fields, late) in enumerate(lines)]
    return spark.createDataFrame(rows, POS_LINES)


def test_later_valid_copy_of_a_bad_first_line_is_recovered(spark):
    lines = [
        (1, BAD_TOTAL, 0), (2, GOOD, 0), (3, BAD_TIME, 0), (None, BAD_TIME, 0),
        (1, BAD_TIME, 1), (1, (*GOOD[:4], "2.9", "7.005", None), 2), (1, GOOD, 3), (2, GOOD, 4), (3, BAD_TIME, 5), (None, GOOD, 6),
    ]
    raw = _feed(spark, lines)
    found = resends.recovered_sales(raw).collect()
    assert [(r.sale_id, r.reason, r.feed_seq, r.quantity, str(r.total), r.supplier_id) for r in found] == [(1, "not_positive", 5, 2, "7.01", None)]
    assert cleaning.clean_sales(raw).filter("sale_id = 1").count() == 0


def test_recovered_sales_are_stored_as_a_table(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert_same(recovered_sales(spark, folder), duck(folder), resends.RECOVERED_SALES_SQL)
        assert spark.newSession().table("salesmart.recovered_sales").count() > 0


def test_resend_percentiles_equal_a_sorted_list(spark):
    delays = [5, -3, 5, 5, 90000, 0, 61, 60, 7, 7]
    lines = [(1, GOOD, 0), (2, GOOD, 0), (3, BAD_TIME, 0), (4, GOOD, 0), *((1 + i % 2, BAD_TIME, d) for i, d in enumerate(delays)), (3, GOOD, -0.5)]
    got = {r.till_day: tuple(r)[1:] for r in resends.resend_delay_profile(_feed(spark, lines)).collect()}
    ordered = sorted(delays)
    nth = [ordered[-(-p * len(ordered) // 100) - 1] for p in (50, 90, 99)]
    assert got == {dt.date(2024, 1, 1): (2, len(delays), *nth, max(delays)), None: (1, 1, 0, 0, 0, 0)}
    assert resends.resend_delay_profile(_feed(spark, lines[:4])).count() == 0


def test_typed_names_find_their_catalogue_product(spark):
    listed = [("Café molido", "drinks"), ("Té Verde", "drinks"), ("Té verde", "herbs"), ("pan", "bakery"), ("pan", "bakery"), ("Élan", "home")]
    catalogue = spark.createDataFrame([(p, c, None, None) for p, c in listed], PRODUCT_LIST)
    typed = {
        "pan": ("exact", "pan", "bakery"),
        " PAN\u3000": ("repaired", "pan", "bakery"),
        "CAFÉ MOLIDO": ("repaired", "Café molido", "drinks"),
        "Café  molido": ("unmatched", "Café  molido", "typed"),  # inner spaces count
        "Té verde": ("exact", "Té verde", "herbs"),
        "TÉ VERDE": ("unmatched", "TÉ VERDE", "typed"),  # two products fit
        "élan": ("repaired", "Élan", "home"),
        "": ("unmatched", "", "typed"),
        None: ("unmatched", None, "typed"),
    }
    raw = _feed(spark, [(i, (GOOD[0], name, "typed", *GOOD[3:]), 0) for i, name in enumerate(typed)])
    clean = cleaning.clean_sales(raw)
    found = conform.conformed_sales(clean, clean, catalogue).collect()
    assert {r.typed_product: (r.match, r.product, r.category) for r in found} == typed and len(found) == len(typed)

"""Small raw feeds built by the tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from salesmart.schema import POS_LINES, PROVIDERS

RECEIVED = dt.datetime(2024, 1, 2, 0, 0, 0)

# feed_seq, sale_id, ts, product, category, unit_price, quantity, total, supplier_id
WORKED_LINES = [
    (1, 1, "2024-01-01 07:15:00", "tea", "drinks", "2.50", "2", "5.00", 1),
    (2, 1, "2024-01-01 08:00:00", "tea", "drinks", "2.60", "1", "2.60", 1),
    (3, 2, "2024-01-01 20:05:00", "rice", "staples", "4.00", "1", "-5.00", 2),
    (4, 2, "2024-01-01 20:05:00", "rice", "staples", "4.00", "1", "4.00", 2),
    (5, 3, "2024-01-01 12:00:00", "rice", "staples", "n/a", "1", "4.00", 2),
    (6, 4, "2024-01-01 21:59:00", "rice", "staples", "4.10", "2.7", "8.20", 2),
    (7, 5, "2024-01-01 06:30:00", "tea", "drinks", "2.45", "1", "2.45", 3),
    (8, 6, "2024-02-29 10:00:00", "soap", "home", "3.00", "1", "0", 2),
    (9, 7, "2024-02-29 10:00:00", "soap", "home", "3.00", "1", "NaN", 2),
    (10, 8, "2024-12-30 09:00:00", "rice", "staples", "4.35", "1", "4.35", 2),
]

# Odd lines: other time layouts, impossible dates, NULL ids, words, decimal
# commas, half-cent amounts and a name with an accent, a comma and a quote.
ODD_LINES = [
    (11, None, "24/05/2024 7:40", "tea", "drinks", "2.50", "1", "2.50", 1),
    (12, None, "2024-03-01 10:00:00", "tea", "drinks", "2.50", "1", "2.50", 1),
    (13, 9, "2024-02-30 10:15:00", "tea", "drinks", "2.50", "1", "2.50", 1),
    (14, 10, "2024-03-02 10:00:00", 'Café, "Especial"', "drinks", "3.00", "two", "3.00", 1),
    (15, 11, "2024-03-02 11:00:00", 'Café, "Especial"', "drinks", "1,50", "1", "1.50", 1),
    (16, 12, "2024-03-02 11:00:00", 'Café, "Especial"', "drinks", "3.00", "-1", "3.005", None),
    (17, 13, "0000-00-00 00:00:00", "tea", "drinks", "2.50", "1", "2.50", 1),
    (18, 14, "2024-03-03 09:00:00", "tea ", "drinks", " 2.50", "1", "2.50", 1),
]


def feed(spark, lines):
    rows = [(*line, RECEIVED) for line in lines]
    return spark.createDataFrame(rows, POS_LINES)


def providers(spark):
    rows = [(1, "Té Andino S.A.", "Cusco", None), (2, "Granos, \"Sur\"", None, "054-1"), (4, "Idle", "Lima", None)]
    return spark.createDataFrame(rows, PROVIDERS)

# Lines that cleaning drops, though most of them tell what was sold.
LINES_TO_REPAIR = [
    (1, 1, "24/5/2024 7:40", "tea", "drinks", "2.50", "2", "5.00", 1),
    (2, 2, "2024-05-24 07:40:00", "tea", "drinks", "S/ 2,50", "2", "S/5", 1),
    (3, 3, "2024-05-24 07:40:00", "tea", "drinks", "2.50", "two", "5.00", 1),
    (4, 4, "2024-05-24 07:40:00", "tea", "drinks", None, "3", "5.00", 1),
    (5, 5, "2024-05-24 07:40:00", "tea", "drinks", "2.50", "2", "n/a", 1),
    (6, 6, "31/2/2024 7:40", "tea", "drinks", "2.50", "2", "5.00", 1),  # no such day
    (7, 7, "2024-05-24 07:40:00", "tea", "drinks", "3.00", "", "5.00", 1),  # not a whole quantity
    (8, 8, "2024-05-24 07:40:00", "tea", "drinks", "-", "0", "5.00", 1),  # nothing to divide by
    (9, 9, "2024-05-24 07:40:00", "tea", "drinks", "-", "", "5.00", 1),  # two amounts missing
    (10, 10, "2024-05-24 07:40:00", "tea", "drinks", "2.50", "2", "-5.00", 1),  # readable, but not positive
    (11, 11, "soon", "tea", "drinks", "2.50", "2", "5.00", 1),
    (12, 11, "2024-05-24 07:40:00", "tea", "drinks", "2.50", "2", "5.00", 1),  # a valid copy came later
    (13, 12, "2024-05-24 07:40:00", "tea", "drinks", "S/ 2,50", "2", "-5.00", 1),
]

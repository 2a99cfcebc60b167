"""Block pair counts against brute force, on the sample tables and on baskets made up for the tests."""

import datetime as dt
import itertools
import random
from collections import Counter

from salesmart.operators import basket
from salesmart.plans.jobs import _clean


def _baskets(clean):
    days = {}
    for r in basket.day_products(clean).collect():
        days.setdefault(r.sale_date, {})[r.product] = r.lines
    return days


def test_searches_for_pairs_read_the_lines_once(spark, sf001):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    clean = _clean(spark, sf001).select("sale_date", "product").persist()
    lines = clean.count()
    clean = clean.mapInArrow(counted, clean.schema)
    for search in (basket.pairs_by_weekday, basket.cross_sell_pairs, basket.cross_sell_lift):
        before = read.value
        assert search(clean).count() > 0
        assert read.value - before == lines


def test_pair_counts_match_brute_force(spark, sf001):
    clean = _clean(spark, sf001)
    days = _baskets(clean)
    weights = basket.day_products(clean).withColumnRenamed("lines", "w")
    got = {(r.product_a, r.product_b): r["count"] for r in basket.pair_counts(weights, 3, block_size=97).collect()}
    want = Counter()
    for items in days.values():
        for a, b in itertools.combinations(sorted(items), 2):
            want[(a, b)] += items[a] * items[b]
    assert got == {k: v for k, v in want.items() if v >= 3}


def test_best_pairs_skip_blocks_and_equal_brute_force(spark):
    r = random.Random(4)
    names = [f"p{i:02d}" for i in range(60)]
    days = {dt.date(2024, 1, 1) + dt.timedelta(d): {n: r.randint(1, 3) * (20 if i < 6 else 1) for i, n in enumerate(names) if r.random() < 0.7} for d in range(25)}
    weights = spark.createDataFrame([(d, n, w) for d, items in days.items() for n, w in items.items()], "sale_date date, product string, w long")
    want = Counter()
    for items in days.values():
        for a, b in itertools.combinations(sorted(items), 2):
            want[(a, b)] += items[a] * items[b]
    _, squares = basket._in_blocks(weights, 5)
    for k in (3, 7, 30, 5000):
        got = {(p.product_a, p.product_b): p["count"] for p in basket.best_pairs(weights, 10, k, block_size=5).collect()}
        best = sorted(((n, pair) for pair, n in want.items() if n >= 10), key=lambda x: (-x[0], x[1]))[:k]
        assert {pair: n for n, pair in best}.items() <= got.items() <= want.items()
    threshold = sorted(want.values())[-3]
    reach = basket.block_reach(squares, threshold)
    assert len(reach) == 12 and reach.count(-1) >= 8  # most blocks meet no other
    assert basket.block_reach(squares, 1) == [11] * 12


def test_block_reach_is_symmetric():
    squares = [900, 400, 100, 9, 4]
    for threshold in range(1, 1000, 7):
        reach = basket.block_reach(squares, threshold)
        for i, j in itertools.product(range(5), repeat=2):
            assert (j <= reach[i]) == (squares[i] * squares[j] >= threshold**2)

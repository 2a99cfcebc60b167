"""Market-basket analysis with the calendar day as the basket.

Lines are first reduced to one row per (day, product) with the day's line
count - a partial aggregate, so a product sold thousands of times a day
becomes one row. Pair counts are then the entries of the product-by-product
matrix X'X, where X is the day-by-product matrix of those counts (or of
0/1 for "sold that day"). It is computed block by block: every task
receives the (day, product) rows of two blocks of products and multiplies them with
numpy, emitting only the pairs that reach the threshold. No task ever sees
more than two blocks of products, and no per-day list of pairs is built.

Most blocks are never multiplied. A pair's count can't exceed the product of the two
products' norms (the roots of their summed squares), so products are cut into blocks by
falling norm, and blocks whose largest norms don't reach the threshold together
are left out. For the k best pairs, the first block alone gives k
counts; the smallest of them is a threshold that no better pair can miss.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import WEEKDAYS, weekday_order
from ..functions.measures import line_count
from ..functions.ordering import sequence
from ..sources.storage import ensure_checkpoint_dir
from .star import STAR_LINES_SQL

BLOCK_SIZE = 256
_PAIR_SCHEMA = "idx_a long, idx_b long, count long"


def day_products(clean: DataFrame) -> DataFrame:
    """sale_date, product, lines: one row per product sold on a day.

    The rows are stored, since every search for pairs reads them several times and
    would clean the whole feed each time.
    """
    ensure_checkpoint_dir(clean.sparkSession)
    return (
        clean.filter(F.col("product").isNotNull())
        .groupBy("sale_date", "product")
        .agg(line_count(clean).alias("lines"))
        .checkpoint()
    )


def block_reach(squares: list[int], threshold: int) -> list[int]:
    """For each block, the last block that it may form a pair of `threshold` with; -1 if none.

    `squares` holds every block's largest squared norm, in falling order.
    """
    reach, last = [], len(squares) - 1
    for square in squares:
        while last >= 0 and square * squares[last] < threshold * threshold:
            last -= 1
        reach.append(last)
    return reach


def _in_blocks(day_weights: DataFrame, block_size: int) -> tuple[DataFrame, list[int]]:
    """product, idx and block of every product by falling norm, and the largest squared norm of each block."""
    norms = day_weights.groupBy("product").agg(F.sum(F.col("w") * F.col("w")).alias("square"))
    numbered = sequence(norms, [F.desc("square"), F.asc("product")], "idx")
    names = numbered.withColumn("block", ((F.col("idx") - 1) / block_size).cast("int"))
    squares = names.groupBy("block").agg(F.max("square").alias("square")).orderBy("block").collect()  # one per block
    return names, [r.square for r in squares]


def pair_counts(day_weights: DataFrame, min_count: int, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Sum over days of w_a * w_b for product pairs a < b (name order) reaching `min_count`.

    `day_weights` has columns sale_date, product, w (one row per day and
    product). Returns product_a, product_b, count.
    """
    names, squares = _in_blocks(day_weights, block_size)
    return _block_pairs(day_weights, names, block_reach(squares, min_count), min_count)


def best_pairs(day_weights: DataFrame, min_count: int, k: int, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Those pairs of `pair_counts` that can be among the k with the highest count, ties included."""
    names, squares = _in_blocks(day_weights, block_size)
    first = _block_pairs(day_weights, names, [0] if squares else [], min_count).select("count")
    found = [r[0] for r in first.orderBy(F.desc("count")).limit(k).collect()]
    threshold = max(min_count, found[-1]) if len(found) == k else min_count
    return _block_pairs(day_weights, names, block_reach(squares, threshold), threshold)


def _block_pairs(day_weights: DataFrame, names: DataFrame, reach: list[int], min_count: int) -> DataFrame:
    """Pairs reaching `min_count` among the blocks that `reach` lets meet."""
    spark = day_weights.sparkSession
    if not reach:
        return spark.createDataFrame([], "product_a string, product_b string, count long")
    met = spark.createDataFrame([(b, r) for b, r in enumerate(reach) if r >= 0] or [(-1, -1)], "block int, reach int")
    rows = day_weights.join(names.join(met, "block").select("product", "idx", "block", "reach"), "product")
    # Each row joins the tasks of its own block paired with every block in reach: (block, j) for
    # j >= block and (i, block) for i <= block. Rows are copied once per block, not per pair.
    later = F.when(F.col("reach") >= F.col("block"), F.sequence("block", "reach")).otherwise(F.array().cast("array<int>"))
    targets = F.concat(
        F.transform(later, lambda j: F.struct(F.col("block").alias("bi"), j.alias("bj"), F.lit(0).alias("side"))),
        F.transform(
            F.sequence(F.lit(0), F.least("block", "reach")),
            lambda i: F.struct(i.alias("bi"), F.col("block").alias("bj"), F.lit(1).alias("side")),
        ),
    )
    spread = rows.select("sale_date", "idx", "w", F.explode(targets).alias("t")).select(
        "sale_date", "idx", "w", "t.bi", "t.bj", "t.side"
    )

    # Defined inside so that the function shipped to Python workers carries
    # everything it needs and does not import this package there.
    def _block_products(a: pd.DataFrame, b: pd.DataFrame, same: bool, min_count: int) -> pd.DataFrame:
        days = pd.Index(pd.concat([a["sale_date"], b["sale_date"]]).unique())
        ia, ib = np.sort(a["idx"].unique()), np.sort(b["idx"].unique())
        ma = np.zeros((len(days), len(ia)), dtype=np.int64)
        mb = np.zeros((len(days), len(ib)), dtype=np.int64)
        ma[days.get_indexer(a["sale_date"]), np.searchsorted(ia, a["idx"])] = a["w"].to_numpy()
        mb[days.get_indexer(b["sale_date"]), np.searchsorted(ib, b["idx"])] = b["w"].to_numpy()
        counts = ma.T @ mb
        rows, cols = np.nonzero(counts >= max(min_count, 1))
        out = pd.DataFrame({"idx_a": ia[rows], "idx_b": ib[cols], "count": counts[rows, cols]})
        if same:
            out = out[out["idx_a"] < out["idx_b"]]
        return out

    def per_block_pair(pdf: pd.DataFrame) -> pd.DataFrame:
        a = pdf[pdf["side"] == 0]
        b = pdf[pdf["side"] == 1]
        if a.empty or b.empty:
            return pd.DataFrame({"idx_a": [], "idx_b": [], "count": []}).astype("int64")
        same = bool(pdf["bi"].iloc[0] == pdf["bj"].iloc[0])
        return _block_products(a, b, same, min_count)

    pairs = spread.groupBy("bi", "bj").applyInPandas(per_block_pair, _PAIR_SCHEMA)
    a = names.select(F.col("idx").alias("idx_a"), F.col("product").alias("product_a"))
    b = names.select(F.col("idx").alias("idx_b"), F.col("product").alias("product_b"))
    named = pairs.join(a, "idx_a").join(b, "idx_b")
    # Blocks follow norms; a pair is named in name order.
    return named.select(
        F.least("product_a", "product_b").alias("product_a"), F.greatest("product_a", "product_b").alias("product_b"), "count"
    )


def _top(pairs: DataFrame, k: int) -> DataFrame:
    named = pairs.withColumnRenamed("count", "co_occurrence_days")
    return named.orderBy(F.desc("co_occurrence_days"), "product_a", "product_b").limit(k)


def cross_sell_pairs(clean: DataFrame, min_count: int = 10, k: int = 20) -> DataFrame:
    """Top product pairs by same-day line pairs (sum over days of lines_a * lines_b)."""
    weights = day_products(clean).withColumnRenamed("lines", "w")
    return _top(best_pairs(weights, min_count, k), k)


def cross_sell_pairs_distinct_days(clean: DataFrame, min_count: int = 10, k: int = 20) -> DataFrame:
    """Top product pairs by the number of days on which both sold."""
    weights = day_products(clean).select("sale_date", "product", F.lit(1).cast("long").alias("w"))
    return _top(best_pairs(weights, min_count, k), k)


def pairs_by_weekday(clean: DataFrame, min_count: int = 10, k: int = 20) -> DataFrame:
    """Top product pairs of each weekday by same-day line pairs, and the days on which both sold.

    Each weekday has its own search, so each skips blocks by its own threshold.
    """
    days = day_products(clean).withColumn("weekday_name", F.date_format("sale_date", "EEEE"))

    def of(weekday: str) -> DataFrame:
        weights = days.filter(F.col("weekday_name") == weekday).select("sale_date", "product", F.col("lines").alias("w"))
        return _top(best_pairs(weights, min_count, k), k).withColumn("weekday_name", F.lit(weekday))

    with ThreadPoolExecutor(len(WEEKDAYS)) as pool:
        best = reduce(DataFrame.unionByName, pool.map(of, WEEKDAYS))
    best = best.withColumnRenamed("co_occurrence_days", "line_pairs")
    a = days.select("weekday_name", "sale_date", F.col("product").alias("product_a"))
    b = days.select("weekday_name", "sale_date", F.col("product").alias("product_b"))
    both = best.join(a, ["weekday_name", "product_a"]).join(b, ["weekday_name", "sale_date", "product_b"])
    return (
        both.groupBy("weekday_name", "product_a", "product_b", "line_pairs")
        .agg(F.count(F.lit(1)).alias("days_both"))
        .select("weekday_name", "product_a", "product_b", "line_pairs", "days_both")
        .orderBy(weekday_order(F.col("weekday_name")), F.desc("line_pairs"), "product_a", "product_b")
    )


def cross_sell_lift(clean: DataFrame, min_days: int = 10) -> DataFrame:
    """Pairs sold together on at least `min_days` days, with support, confidence and lift."""
    dp = day_products(clean)
    days_per_product = dp.groupBy("product").agg(F.count(F.lit(1)).alias("days"))
    total_days = dp.agg(F.count_distinct("sale_date")).scalar()
    # A product sold on fewer days can't share `min_days` with another.
    often = days_per_product.filter(F.col("days") >= min_days).select("product")
    weights = dp.join(often, "product").select("sale_date", "product", F.lit(1).cast("long").alias("w"))
    both = pair_counts(weights, min_days).withColumnRenamed("count", "days_both")
    a = days_per_product.select(F.col("product").alias("product_a"), F.col("days").alias("days_a"))
    b = days_per_product.select(F.col("product").alias("product_b"), F.col("days").alias("days_b"))
    joined = both.join(a, "product_a").join(b, "product_b")
    return joined.select(
        "product_a",
        "product_b",
        "days_both",
        "days_a",
        "days_b",
        (F.col("days_both").cast("double") / F.col("days_a").cast("double")).alias("confidence_a_b"),
        (F.col("days_both").cast("double") / F.col("days_b").cast("double")).alias("confidence_b_a"),
        ((F.col("days_both") * total_days).cast("double") / (F.col("days_a") * F.col("days_b")).cast("double")).alias(
            "lift"
        ),
    )


# The same results as DuckDB SQL over pos_lines, product_list and providers; the tests compare them.

_DAY_PRODUCTS_SQL = f"""
    SELECT sale_date, product, count(*) AS lines FROM ({STAR_LINES_SQL}) GROUP BY sale_date, product
"""

_PAIRS_SQL = f"""
    SELECT a.product AS product_a, b.product AS product_b, a.lines AS lines_a, b.lines AS lines_b
    FROM ({_DAY_PRODUCTS_SQL}) a JOIN ({_DAY_PRODUCTS_SQL}) b
      ON a.sale_date = b.sale_date AND a.product < b.product
"""

CROSS_SELL_PAIRS_SQL = f"""
    SELECT product_a, product_b, CAST(sum(lines_a * lines_b) AS BIGINT) AS co_occurrence_days
    FROM ({_PAIRS_SQL}) GROUP BY product_a, product_b
    HAVING sum(lines_a * lines_b) >= 10
    ORDER BY co_occurrence_days DESC, product_a, product_b LIMIT 20
"""

CROSS_SELL_PAIRS_DISTINCT_DAYS_SQL = f"""
    SELECT product_a, product_b, count(*) AS co_occurrence_days
    FROM ({_PAIRS_SQL}) GROUP BY product_a, product_b
    HAVING count(*) >= 10
    ORDER BY co_occurrence_days DESC, product_a, product_b LIMIT 20
"""

PAIRS_BY_WEEKDAY_SQL = f"""
    SELECT * FROM (SELECT dayname(a.sale_date) AS weekday_name, a.product AS product_a, b.product AS product_b,
        CAST(sum(a.lines * b.lines) AS BIGINT) AS line_pairs, count(*) AS days_both
    FROM ({_DAY_PRODUCTS_SQL}) a JOIN ({_DAY_PRODUCTS_SQL}) b
      ON a.sale_date = b.sale_date AND a.product < b.product
    GROUP BY ALL HAVING sum(a.lines * b.lines) >= 10)
    QUALIFY row_number() OVER (PARTITION BY weekday_name ORDER BY line_pairs DESC, product_a, product_b) <= 20
"""

CROSS_SELL_LIFT_SQL = f"""
    WITH dp AS ({_DAY_PRODUCTS_SQL}),
    per AS (SELECT product, count(*) AS days FROM dp GROUP BY product),
    d AS (SELECT count(DISTINCT sale_date) AS n FROM dp),
    both_days AS (SELECT product_a, product_b, count(*) AS days_both FROM ({_PAIRS_SQL})
                  GROUP BY product_a, product_b HAVING count(*) >= 10)
    SELECT p.product_a, p.product_b, p.days_both, a.days AS days_a, b.days AS days_b,
        CAST(p.days_both AS DOUBLE) / CAST(a.days AS DOUBLE) AS confidence_a_b,
        CAST(p.days_both AS DOUBLE) / CAST(b.days AS DOUBLE) AS confidence_b_a,
        CAST(p.days_both * d.n AS DOUBLE) / CAST(a.days * b.days AS DOUBLE) AS lift
    FROM both_days p JOIN per a ON p.product_a = a.product JOIN per b ON p.product_b = b.product, d
"""

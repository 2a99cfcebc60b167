"""Approximate answers for very large feeds.

* distinct products per day: HyperLogLog++ sketches merged per day;
* ticket quantiles per category: Greenwald-Khanna summaries merged per
  category (`percentile_approx`), each returned value occurring in the data;
* heavy-hitter products: per-product line counts with map-side combining.
  The partial aggregate already bounds each task's state by the number of
  products it sees, so counts are exact and the threshold is applied on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import MONEY

# Relative standard deviation of the HyperLogLog++ sketches.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries (relative error 1 / accuracy).
QUANTILE_ACCURACY = 10_000


def approx_distinct_products_daily(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per sale date: lines with a product and an estimate of distinct products."""
    return (
        clean.filter(F.col("product").isNotNull())
        .groupBy("sale_date")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.approx_count_distinct("product", rsd).alias("distinct_products_est"),
        )
        .orderBy("sale_date")
    )


def approx_ticket_quantiles(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per line category: lines and approximate 50th, 90th and 99th percentile of total."""
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return (
        clean.filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
        .select(
            "category",
            "lines",
            *[F.col("_q")[i].cast(MONEY).alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
        )
        .orderBy("category")
    )


def approx_top_products(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Products with at least `share` of all lines with a product, with their line counts."""
    per = (
        clean.filter(F.col("product").isNotNull())
        .groupBy("product")
        .agg(F.count(F.lit(1)).alias("est_lines"))
    )
    total = per.agg(F.sum("est_lines")).scalar()
    return per.filter(F.col("est_lines") >= total * F.lit(share)).orderBy(F.desc("est_lines"), "product")

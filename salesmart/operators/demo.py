"""Made-up sales from the real catalogue, to try out reports and loads without real trade figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import MONEY
from ..functions.ordering import sequence

FIRST_DAY, DAYS = "2024-01-01", 244
# Categories that sell up to five units a line; others sell up to three.
BULK_CATEGORIES = ("Despensa", "Refrescos y Jugos")


def _uniform(seed: int, what: str) -> Column:
    """A number from 0 up to 1 that depends only on the seed, the sale and what is drawn."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(what), "sale_id"), 11)
    return bits / F.lit(float(1 << 53))


def _whole(draw: Column, count: Column | int) -> Column:
    """0 .. count - 1, each as likely."""
    return F.floor(draw * count).cast("int")


def demo_sales(catalogue: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """`n` sales of catalogue products between January and August 2024, most of them in the peak hours.

    Every value is drawn from a hash of the seed and the sale's number, so rows don't depend on how work is split.
    """
    listed = catalogue.filter("product IS NOT NULL").groupBy("product")
    listed = listed.agg(F.min(F.struct("category", "list_price", "supplier_id")).alias("entry")).select("product", "entry.*")
    numbered = sequence(listed, [F.asc("product")], "number")
    products = numbered.count()
    if not products:
        n = 0
    sales = catalogue.sparkSession.range(1, n + 1).withColumnRenamed("id", "sale_id")
    part, hour = _uniform(seed, "part of day"), _uniform(seed, "hour")
    drawn = {
        "number": _whole(_uniform(seed, "product"), products) + 1,
        "day": _whole(_uniform(seed, "day"), DAYS),
        "hour": F.when(part < 0.3, 7 + _whole(hour, 3)).when(part < 0.55, 20 + _whole(hour, 2)).otherwise(6 + _whole(hour, 16)),
        "minute": _whole(_uniform(seed, "minute"), 60),
    }
    most = F.when(F.col("category").isin(*BULK_CATEGORIES), 5).otherwise(3)
    factor = (F.lit(0.97) + _uniform(seed, "price") * 0.06).cast("decimal(9,6)")
    lines = sales.withColumns(drawn).join(numbered, "number").withColumns(
        {"quantity": _whole(_uniform(seed, "quantity"), most) + 1, "unit_price": F.round(F.col("list_price") * factor, 2).cast(MONEY)}
    )
    ts = F.expr(f"timestamp_ntz'{FIRST_DAY} 00:00:00' + make_dt_interval(day, hour, minute)")
    return lines.select(
        "sale_id", ts.alias("ts"), "product", "category", "unit_price", "quantity",
        (F.col("unit_price") * F.col("quantity")).cast(MONEY).alias("total"), "supplier_id",
    )

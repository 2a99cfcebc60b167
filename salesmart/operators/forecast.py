"""Forecasts from the sales history.

Both models work on aggregated history (one row per day, or per product and
day) and are fitted with ordinary aggregates and joins, so fitting scales
with the number of days and products, not with the lines.

Daily revenue: revenue = level x weekday factor x month factor. Factors are
average revenue per weekday and per calendar month over all training data,
relative to the overall average; the level
is the factor-adjusted mean of the last `level_days` training dates.

Product demand: next-week units of each product as a blend of its last-week
and last-four-week daily rates, the usual restocking rule of thumb that
smooths single-week noise but still follows a recent trend. A product without
a sale in those four weeks gets its mean rate since its first sale.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .revenue import daily_revenue
from .views import per_product


def _factor(df: DataFrame, key: str, value: str, overall) -> DataFrame:
    return df.groupBy(key).agg(F.avg(value).alias("_m")).select(key, (F.col("_m") / overall).alias(f"{key}_factor"))


def daily_revenue_forecast(
    clean: DataFrame, holdout: int = 28, level_days: int = 14
) -> DataFrame:
    """Forecast of the last `holdout` dates present, fitted on the dates before them.

    Returns sale_date, actual_revenue and forecast_revenue for each held-out date.
    """
    # One row per trading day; the ordered window runs over days only.
    daily = daily_revenue(clean).select(
        "sale_date",
        "revenue",
        F.row_number().over(Window.orderBy(F.desc("sale_date"))).alias("_back"),
        F.dayofweek("sale_date").alias("dow"),
        F.month("sale_date").alias("month"),
    )
    test = daily.filter(F.col("_back") <= holdout)
    train = daily.filter(F.col("_back") > holdout).withColumn("_rev", F.col("revenue").cast("double"))

    overall = train.agg(F.avg("_rev")).scalar()
    weekday = _factor(train, "dow", "_rev", overall)
    adjusted = train.join(F.broadcast(weekday), "dow").withColumn("_adj", F.col("_rev") / F.col("dow_factor"))
    month = _factor(adjusted, "month", "_adj", overall)

    def with_factors(df: DataFrame) -> DataFrame:
        return (
            df.join(F.broadcast(weekday), "dow", "left")
            .join(F.broadcast(month), "month", "left")
            .withColumn("_f", F.coalesce("dow_factor", F.lit(1.0)) * F.coalesce("month_factor", F.lit(1.0)))
        )

    last = with_factors(train.filter(F.col("_back") <= holdout + level_days))
    level = last.agg(F.avg(F.col("_rev") / F.col("_f"))).scalar()
    return (
        with_factors(test)
        .select(
            "sale_date",
            F.col("revenue").alias("actual_revenue"),
            (level * F.col("_f")).alias("forecast_revenue"),
        )
        .orderBy("sale_date")
    )


def product_demand_forecast(
    clean: DataFrame,
    as_of: dt.date | None = None,
    horizon: int = 7,
    short_days: int = 7,
    long_days: int = 28,
    weight_short: float = 0.5,
) -> DataFrame:
    """Units expected per product over the `horizon` days after `as_of`.

    `as_of` defaults to the last sale date. Every product sold by then
    gets a row; those unsold for `long_days` are forecast at their mean rate
    since their first sale. Returns product, category,
    as_of_date, units_last_7d, units_last_28d, forecast_units.
    """
    end = F.lit(as_of) if as_of else clean.agg(F.max("sale_date")).scalar()
    window_start = F.date_sub(end, long_days - 1)
    short_start = F.date_sub(end, short_days - 1)
    day, none = F.col("sale_date"), F.lit(0).cast("long")

    def units(since) -> Column:
        return F.coalesce(F.sum(F.when((day >= since) & (day <= end), F.col("quantity"))).cast("long"), none)

    per = per_product(
        clean,
        first_sale=F.min("sale_date"),
        units_all=F.coalesce(F.sum(F.when(day <= end, F.col("quantity"))).cast("long"), none),
        units_long=units(window_start),
        units_short=units(short_start),
        recent=F.max((day >= window_start) & (day <= end)),
    ).filter(F.col("first_sale") <= end)
    blend = F.lit(weight_short) * F.col("units_short") / short_days + F.lit(1 - weight_short) * F.col(
        "units_long"
    ) / long_days
    rate = F.when(F.col("recent"), blend).otherwise(F.col("units_all") / (F.datediff(end, "first_sale") + 1))
    return per.select(
        "product",
        "category",
        end.alias("as_of_date"),
        F.col("units_short").alias("units_last_7d"),
        F.col("units_long").alias("units_last_28d"),
        F.greatest(rate * horizon, F.lit(0.0)).alias("forecast_units"),
    ).orderBy(F.desc("forecast_units"), "product")

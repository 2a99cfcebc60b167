"""Calendar columns derived from a sale time, and time-of-day segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English day names, Monday first (ISO order), used to sort weekday reports.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# Peak selling hours of a neighbourhood shop: morning 7-9 and evening 20-21.
PEAK_HOURS = (7, 8, 9, 20, 21)


def calendar_columns(ts: Column) -> dict[str, Column]:
    """sale_date, hour_of_day, weekday_name, month_num and iso_week of a time.

    Month and ISO week carry no year on purpose: reports that fold years
    together group by them directly; *_by_year reports add sale_year or
    iso_year.
    """
    return {
        "sale_date": F.to_date(ts),
        "hour_of_day": F.hour(ts),
        "weekday_name": F.get(F.array(*map(F.lit, WEEKDAYS)), F.weekday(ts)),
        "month_num": F.month(ts),
        "iso_week": F.weekofyear(ts),
    }


def sale_year(ts: Column) -> Column:
    return F.year(ts)


def iso_year(ts: Column) -> Column:
    """ISO 8601 week-numbering year (2024-12-30 belongs to 2025)."""
    return F.extract(F.lit("YEAROFWEEK"), ts)


def weekday_order(name: Column) -> Column:
    """1 for Monday .. 7 for Sunday."""
    return F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), name)


def time_segment(hour: Column) -> Column:
    """Staffing segment of an hour of day."""
    return (
        F.when(hour.between(7, 9), "morning_peak")
        .when(hour.between(20, 21), "evening_peak")
        .when(hour.between(10, 19), "mid_day")
        .otherwise("off_peak")
    )

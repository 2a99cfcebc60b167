"""Reading the text fields a till exports.

A number is text made of an optional minus, digits, and optionally a point
and more digits: nothing else (no spaces, currency marks, decimal commas or
exponents). A time must be exactly `yyyy-MM-dd HH:mm:ss` and a real
calendar time. Everything else is unreadable and maps to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from .money import MONEY

# The only accepted shapes of a number and of a sale time.
NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def is_number(text: Column) -> Column:
    """True when the text is a plain decimal number; False for NULL."""
    return F.coalesce(text.rlike(NUMBER_TEXT), F.lit(False))


def parse_timestamp(text: Column) -> Column:
    """timestamp_ntz of a well-formed, real time; NULL otherwise."""
    return F.when(
        F.coalesce(text.rlike(TIMESTAMP_TEXT), F.lit(False)),
        text.try_cast("timestamp_ntz"),
    )


def parse_quantity(text: Column) -> Column:
    """Integer part of a number, truncated toward zero ('2.7' -> 2, '-0.5' -> 0)."""
    whole = F.substring_index(text, ".", 1)
    return F.when(is_number(text), whole.try_cast("int"))


def parse_money(text: Column, dtype: DecimalType = MONEY) -> Column:
    """Decimal with two places, rounded half away from zero; NULL if unreadable."""
    return F.when(is_number(text), text.try_cast(dtype))

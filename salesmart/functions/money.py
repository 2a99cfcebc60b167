"""Exact money arithmetic.

Amounts are decimals with two places. Sums stay exact; every division that
is shown to a user is rounded half away from zero by integer division, so
the result never depends on floating point noise or on double rounding.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(38, 2)
SHARE = DecimalType(10, 2)
GROWTH = DecimalType(20, 1)

# Operands of ratio() are widened to this type first; every input of the
# library has at most two decimal places.
_WIDE = DecimalType(38, 2)


def money_sum(col: Column | str) -> Column:
    """Exact sum of a money column as decimal(38,2)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(MONEY_SUM)


def ratio(num: Column, den: Column, places: int) -> Column:
    """num / den rounded half away from zero to `places` decimals, exactly.

    Computed as sign * ((2|n| * 10^p + |d|) div (2|d|)) / 10^p, where `div`
    is Spark's exact integral division of decimals. NULL when den is 0 or
    either side is NULL.
    """
    n = num.cast(_WIDE)
    d = den.cast(_WIDE)
    top = F.abs(n) * F.lit(2 * 10**places) + F.abs(d)
    bottom = F.nullif(F.abs(d) * F.lit(2), F.lit(0).cast(_WIDE))
    q = F.call_function("div", top, bottom)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q).cast(DecimalType(38, 0))
    return (signed * F.lit(Decimal(1).scaleb(-places))).cast(DecimalType(38, places))


def percent(part: Column, whole: Column, places: int = 2) -> Column:
    """100 * part / whole, rounded half away from zero."""
    return ratio(part.cast(_WIDE) * F.lit(100), whole, places)


def sql_ratio(num: str, den: str, places: int) -> str:
    """DuckDB text of num / den rounded half away from zero, for the equivalent SQL.

    Operands have at most two decimal places; they are scaled to whole
    cents as HUGEINT so the division is exact integer arithmetic.
    """
    n = f"CAST(({num}) * 100 AS HUGEINT)"
    d = f"CAST(({den}) * 100 AS HUGEINT)"
    q = f"((2 * abs({n}) * {10**places} + abs({d})) // NULLIF(2 * abs({d}), 0))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"
    step = "1" if places == 0 else "0." + "0" * (places - 1) + "1"
    return f"CAST(CAST({signed} AS DECIMAL(38,0)) * {step} AS DECIMAL(38,{places}))"


def sql_percent(part: str, whole: str, places: int = 2) -> str:
    return sql_ratio(f"({part}) * 100", whole, places)

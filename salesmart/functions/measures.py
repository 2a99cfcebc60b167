"""Counts that work on sales lines and on a stored summary of them alike.

A summary (`salesmart.operators.summary`) has one row for many lines. It keeps
the sums under the names of the summed columns, so sums need no care; the number
of lines, of lines with an id, and the smallest and largest total do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _added_up(sales: DataFrame, column: str) -> Column | None:
    return F.coalesce(F.sum(column), F.lit(0)).cast("long") if column in sales.columns else None


def line_count(sales: DataFrame) -> Column:
    """Number of sales lines."""
    summed = _added_up(sales, "lines")
    return F.count(F.lit(1)) if summed is None else summed


def id_count(sales: DataFrame) -> Column:
    """Number of sales lines with a sale_id."""
    summed = _added_up(sales, "lines_with_id")
    return F.count("sale_id") if summed is None else summed


def smallest_total(sales: DataFrame) -> Column:
    return F.min("min_total" if "min_total" in sales.columns else "total")


def largest_total(sales: DataFrame) -> Column:
    return F.max("max_total" if "max_total" in sales.columns else "total")

"""Numbering and running totals in a global order, spread over many tasks.

A window without PARTITION BY sends every row to one task. For tables that
grow with the data (products, product names) this module instead
range-partitions the rows on the sort key, numbers and sums them inside each
slice, and adds the counts and totals of all earlier slices. The per-slice
totals are small: one row per slice and group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import ensure_checkpoint_dir


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def sequence(
    df: DataFrame,
    order_by: Sequence[Column],
    index_name: str,
    *,
    within: Sequence[str] = (),
    running: tuple[str, str] | None = None,
    total: str | None = None,
) -> DataFrame:
    """Add `index_name` = 1..N in `order_by` order (per `within` group).

    `order_by` must be a total order inside each group. With
    `running=(value_col, out_col)` also add the running sum of value_col up to
    and including the row, and with `total=name` the group's sum of value_col.
    `within` columns may hold NULL, which is one group.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = [F.col(c).asc_nulls_first() for c in within] + list(order_by)
    # The checkpoint pins each row to its slice, so counting and numbering
    # see the same split even if a task is retried.
    sliced = (
        df.repartitionByRange(*keys).withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True)
    )

    local_w = Window.partitionBy("_slice", *within).orderBy(*order_by)
    local = sliced.withColumn("_n", F.row_number().over(local_w))
    aggs = [F.count(F.lit(1)).alias("_cnt")]
    if running:
        value, _ = running
        local = local.withColumn(
            "_run", F.sum(value).over(local_w.rowsBetween(Window.unboundedPreceding, 0))
        )
        aggs.append(F.sum(value).alias("_tot"))

    per_slice = sliced.groupBy(*within, "_slice").agg(*aggs)
    before = Window.partitionBy(*within).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    cols = [*within, "_slice", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_cnt_before")]
    if running:
        cols.append(F.coalesce(F.sum("_tot").over(before), F.lit(0)).alias("_tot_before"))
        cols.append(F.sum("_tot").over(Window.partitionBy(*within)).alias("_grand"))
    # One row per (group, slice): bounded by the number of slices times groups.
    offsets = per_slice.select(*cols)

    joined = local.join(offsets, _null_safe_on(local, offsets, [*within, "_slice"]))
    out = joined.select(
        *[local[c] for c in df.columns],
        (local["_n"] + offsets["_cnt_before"]).cast("long").alias(index_name),
        *(
            [(local["_run"] + offsets["_tot_before"]).alias(running[1])]
            if running
            else []
        ),
        *([offsets["_grand"].alias(total)] if running and total else []),
    )
    return out

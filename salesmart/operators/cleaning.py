"""Cleaning raw till lines.

Rules, in the order they apply to a line:

1. duplicate      - only the first line of a sale_id, by feed_seq, is
                    considered; all NULL sale_ids are one key. This comes
                    before any other check, so an id whose first copy is
                    bad is lost.
2. bad_ts         - ts is not a real `yyyy-MM-dd HH:mm:ss` time.
3. bad_quantity   - quantity is not a number (it is then truncated toward
                    zero; 0 and negatives stay).
4. missing_amount - unit_price or total is not a number.
5. not_positive   - total is not above zero.

Text fields stay byte-exact, and out-of-period times stay.

Two plans compute the first copy of each sale_id:

* `keep_first_copies` (clean lines only) uses a row_number window whose
  limit Spark pushes below the shuffle, so even a sale_id repeated millions
  of times sends at most one row per input task.
* `flag_first_copies` (every line, for quarantine and counts) takes the
  smallest feed_seq per sale_id with a partially aggregated group-by and
  joins it back on the unique feed_seq, so no hot sale_id lands in a single
  task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..functions.calendar import calendar_columns
from ..functions.parsing import parse_money, parse_quantity, parse_timestamp
from ..schema import CLEAN_COLUMNS, REJECTED_COLUMNS

REASONS = ("duplicate", "bad_ts", "bad_quantity", "missing_amount", "not_positive")
RAW_FIELDS = ("ts", "unit_price", "quantity", "total")


def keep_first_copies(raw: DataFrame) -> DataFrame:
    """The first line (smallest feed_seq) of every sale_id; NULL ids are one key."""
    first = Window.partitionBy("sale_id").orderBy("feed_seq")
    return raw.withColumn("_copy", F.row_number().over(first)).filter(F.col("_copy") == 1).drop("_copy")


def flag_first_copies(raw: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """All lines, with `is_first` true on the first line of each sale_id.

    Ids in column sale_id of `seen` had their first line before; they have none here.
    """
    firsts = raw.groupBy("sale_id").agg(F.min("feed_seq").alias("feed_seq"))
    if seen is not None:
        firsts = firsts.join(seen.select(F.col("sale_id").alias("_id")), F.col("sale_id").eqNullSafe(F.col("_id")), "left_anti")
    firsts = firsts.select("feed_seq", F.lit(True).alias("is_first"))
    return raw.join(firsts, "feed_seq", "left").withColumn(
        "is_first", F.coalesce(F.col("is_first"), F.lit(False))
    )


def _typed(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "_ts": parse_timestamp(F.col("ts")),
            "_quantity": parse_quantity(F.col("quantity")),
            "_unit_price": parse_money(F.col("unit_price")),
            "_total": parse_money(F.col("total")),
        }
    )


def _check_reason() -> Column:
    """First failing check of a first copy, NULL when the line is clean."""
    return (
        F.when(F.col("_ts").isNull(), "bad_ts")
        .when(F.col("_quantity").isNull(), "bad_quantity")
        .when(F.col("_unit_price").isNull() | F.col("_total").isNull(), "missing_amount")
        .when(F.col("_total") <= 0, "not_positive")
    )


def _clean_projection(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    cal = calendar_columns(F.col("_ts"))
    return df.select(
        "feed_seq",
        "sale_id",
        F.col("_ts").alias("ts"),
        "product",
        "category",
        F.col("_unit_price").alias("unit_price"),
        F.col("_quantity").alias("quantity"),
        F.col("_total").alias("total"),
        "supplier_id",
        *[c.alias(n) for n, c in cal.items()],
        *extra,
    )


def clean_sales(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Clean sales lines: first copy per sale_id, typed, positive total, calendar columns.

    `extra` names raw columns to carry along (such as received_at). Lines are typed before
    the first copies are found, so that no text of numbers and times is sorted and moved.
    """
    judged = _typed(raw).withColumn("_clean", _check_reason().isNull())
    return _clean_projection(keep_first_copies(judged).filter("_clean"), extra).select(*CLEAN_COLUMNS, *extra)


def judged_lines(raw: DataFrame) -> DataFrame:
    """Every raw line with typed fields under their own names, and the `reason` it fails by itself (NULL if none)."""
    judged = _typed(raw).withColumn("reason", _check_reason())
    fields = ("ts", "quantity", "unit_price", "total")
    return judged.withColumns({f: F.col(f"_{f}") for f in fields}).drop(*(f"_{f}" for f in fields))


def flag_lines(raw: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Every raw line with its typed fields and `reason` (NULL for clean lines); ids in `seen` are duplicates."""
    flagged = _typed(flag_first_copies(raw, seen))
    return flagged.withColumn(
        "reason", F.when(~F.col("is_first"), F.lit("duplicate")).otherwise(_check_reason())
    )


def texts_of_rejected(flagged: DataFrame) -> DataFrame:
    """`flagged` with the raw texts of times and numbers on rejected lines only, since clean lines show typed values."""
    return flagged.withColumns({f: F.when(F.col("reason").isNotNull(), F.col(f)) for f in RAW_FIELDS})


def clean_from_flags(flagged: DataFrame) -> DataFrame:
    return _clean_projection(flagged.filter(F.col("reason").isNull())).select(*CLEAN_COLUMNS)


def rejected_from_flags(flagged: DataFrame) -> DataFrame:
    return flagged.filter(F.col("reason").isNotNull()).select(*REJECTED_COLUMNS)


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Every line cleaning drops, with its raw text and the first reason."""
    return rejected_from_flags(flag_lines(raw))


CLEANING_REPORT_SCHEMA = StructType(
    [
        StructField(name, LongType(), False)
        for name in (
            "rows_in",
            "duplicates",
            "bad_ts",
            "bad_quantity",
            "missing_amount",
            "not_positive",
            "rows_kept",
            "categories",
        )
    ]
)


def cleaning_report(raw: DataFrame) -> DataFrame:
    """One row: rows in, a count per drop reason, rows kept and categories kept."""
    return report_from_flags(flag_lines(raw))


def report_from_flags(flagged: DataFrame) -> DataFrame:
    counts = [F.count_if(F.col("reason") == r).alias(_report_name(r)) for r in REASONS]
    return flagged.agg(
        F.count(F.lit(1)).alias("rows_in"),
        *counts,
        F.count_if(F.col("reason").isNull()).alias("rows_kept"),
        F.count_distinct(F.when(F.col("reason").isNull(), F.col("category"))).alias("categories"),
    )


def _report_name(reason: str) -> str:
    return "duplicates" if reason == "duplicate" else reason


def raw_field_profile(raw: DataFrame) -> DataFrame:
    """Per raw text field: missing, unreadable and readable value counts."""
    readable = {
        "ts": parse_timestamp(F.col("ts")).isNotNull(),
        "unit_price": parse_money(F.col("unit_price")).isNotNull(),
        "quantity": parse_quantity(F.col("quantity")).isNotNull(),
        "total": parse_money(F.col("total")).isNotNull(),
    }
    aggs = []
    for field in RAW_FIELDS:
        c = F.col(field)
        aggs += [
            F.count_if(c.isNull()).alias(f"{field}__null_count"),
            F.count_if(c.isNotNull() & ~readable[field]).alias(f"{field}__unreadable_count"),
            F.count_if(readable[field]).alias(f"{field}__readable_count"),
        ]
    wide = raw.agg(*aggs)
    rows = [
        F.struct(
            F.lit(field).alias("field"),
            F.col(f"{field}__null_count").alias("null_count"),
            F.col(f"{field}__unreadable_count").alias("unreadable_count"),
            F.col(f"{field}__readable_count").alias("readable_count"),
        )
        for field in RAW_FIELDS
    ]
    return wide.select(F.inline(F.array(*rows)))


def duplicate_sale_ids(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Sale ids sent more than once: copies, first feed_seq, distinct variants, first kept."""
    content = F.struct(
        "ts", "product", "category", "unit_price", "quantity", "total", "supplier_id"
    )
    # Distinct variants per id: first dedupe (id, content) pairs - a partial
    # aggregate that collapses a hot id's exact copies before the shuffle -
    # then count them per id.
    variants = (
        raw.filter(F.col("sale_id").isNotNull())
        .groupBy("sale_id", content.alias("_content"))
        .agg(F.count(F.lit(1)).alias("_n"), F.min("feed_seq").alias("_first"))
        .groupBy("sale_id")
        .agg(
            F.sum("_n").alias("copies"),
            F.min("_first").alias("first_feed_seq"),
            F.count(F.lit(1)).alias("variants"),
        )
        .filter(F.col("copies") >= 2)
    )
    kept = clean.select(F.col("feed_seq").alias("first_feed_seq"), F.lit(True).alias("_kept"))
    return variants.join(kept, "first_feed_seq", "left").select(
        "sale_id",
        F.col("copies").cast("long").alias("copies"),
        "first_feed_seq",
        F.col("variants").cast("long").alias("variants"),
        F.coalesce(F.col("_kept"), F.lit(False)).alias("first_kept"),
    )


# ---------------------------------------------------------------------------
# The same results as DuckDB SQL over the views pos_lines, product_list and
# providers; the tests compare the Spark operators with these statements.
# ---------------------------------------------------------------------------

_NUMBER = r"'-?[0-9]+(\.[0-9]+)?'"
_TIME = r"'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"

TYPED_LINES_SQL = f"""
    SELECT p.*,
        row_number() OVER (PARTITION BY sale_id ORDER BY feed_seq) AS copy_no,
        CASE WHEN regexp_full_match(ts, {_TIME})
             THEN try_strptime(ts, '%Y-%m-%d %H:%M:%S') END AS ts_v,
        CASE WHEN regexp_full_match(quantity, {_NUMBER})
             THEN TRY_CAST(regexp_extract(quantity, '^-?[0-9]+') AS INTEGER) END AS quantity_v,
        CASE WHEN regexp_full_match(unit_price, {_NUMBER})
             THEN TRY_CAST(unit_price AS DECIMAL(18,2)) END AS unit_price_v,
        CASE WHEN regexp_full_match(total, {_NUMBER})
             THEN TRY_CAST(total AS DECIMAL(18,2)) END AS total_v
    FROM pos_lines p
"""

FLAGGED_LINES_SQL = f"""
    SELECT *,
        CASE WHEN copy_no > 1 THEN 'duplicate'
             WHEN ts_v IS NULL THEN 'bad_ts'
             WHEN quantity_v IS NULL THEN 'bad_quantity'
             WHEN unit_price_v IS NULL OR total_v IS NULL THEN 'missing_amount'
             WHEN total_v <= 0 THEN 'not_positive' END AS reason
    FROM ({TYPED_LINES_SQL})
"""

CLEAN_SALES_SQL = f"""
    SELECT feed_seq, sale_id, ts_v AS ts, product, category,
        unit_price_v AS unit_price, quantity_v AS quantity, total_v AS total, supplier_id,
        CAST(ts_v AS DATE) AS sale_date,
        CAST(hour(ts_v) AS INTEGER) AS hour_of_day,
        dayname(ts_v) AS weekday_name,
        CAST(month(ts_v) AS INTEGER) AS month_num,
        CAST(weekofyear(ts_v) AS INTEGER) AS iso_week
    FROM ({FLAGGED_LINES_SQL})
    WHERE reason IS NULL
"""

REJECTED_LINES_SQL = f"""
    SELECT feed_seq, sale_id, ts, unit_price, quantity, total, reason
    FROM ({FLAGGED_LINES_SQL})
    WHERE reason IS NOT NULL
"""

CLEANING_REPORT_SQL = f"""
    SELECT count(*) AS rows_in,
        count(*) FILTER (WHERE reason = 'duplicate') AS duplicates,
        count(*) FILTER (WHERE reason = 'bad_ts') AS bad_ts,
        count(*) FILTER (WHERE reason = 'bad_quantity') AS bad_quantity,
        count(*) FILTER (WHERE reason = 'missing_amount') AS missing_amount,
        count(*) FILTER (WHERE reason = 'not_positive') AS not_positive,
        count(*) FILTER (WHERE reason IS NULL) AS rows_kept,
        count(DISTINCT category) FILTER (WHERE reason IS NULL) AS categories
    FROM ({FLAGGED_LINES_SQL})
"""

RAW_FIELD_PROFILE_SQL = f"""
    WITH t AS ({TYPED_LINES_SQL})
    SELECT 'ts' AS field, count(*) FILTER (WHERE ts IS NULL) AS null_count,
        count(*) FILTER (WHERE ts IS NOT NULL AND ts_v IS NULL) AS unreadable_count,
        count(ts_v) AS readable_count FROM t
    UNION ALL
    SELECT 'unit_price', count(*) FILTER (WHERE unit_price IS NULL),
        count(*) FILTER (WHERE unit_price IS NOT NULL AND unit_price_v IS NULL),
        count(unit_price_v) FROM t
    UNION ALL
    SELECT 'quantity', count(*) FILTER (WHERE quantity IS NULL),
        count(*) FILTER (WHERE quantity IS NOT NULL AND quantity_v IS NULL),
        count(quantity_v) FROM t
    UNION ALL
    SELECT 'total', count(*) FILTER (WHERE total IS NULL),
        count(*) FILTER (WHERE total IS NOT NULL AND total_v IS NULL),
        count(total_v) FROM t
"""

DUPLICATE_SALE_IDS_SQL = f"""
    WITH clean AS ({CLEAN_SALES_SQL}),
    per_id AS (
        SELECT sale_id, count(*) AS copies, min(feed_seq) AS first_feed_seq,
            count(DISTINCT (ts, product, category, unit_price, quantity, total, supplier_id)) AS variants
        FROM pos_lines WHERE sale_id IS NOT NULL
        GROUP BY sale_id HAVING count(*) >= 2
    )
    SELECT sale_id, copies, first_feed_seq, variants,
        first_feed_seq IN (SELECT feed_seq FROM clean) AS first_kept
    FROM per_id
"""

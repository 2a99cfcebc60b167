"""Declared schemas of the input and output tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from .functions.money import MONEY

# Raw till lines as the ingestor stores them: amounts and times are text.
POS_LINES = StructType(
    [
        StructField("feed_seq", LongType()),
        StructField("sale_id", LongType()),
        StructField("ts", StringType()),
        StructField("product", StringType()),
        StructField("category", StringType()),
        StructField("unit_price", StringType()),
        StructField("quantity", StringType()),
        StructField("total", StringType()),
        StructField("supplier_id", LongType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

# Hand-kept product catalogue.
PRODUCT_LIST = StructType(
    [
        StructField("product", StringType()),
        StructField("category", StringType()),
        StructField("list_price", DecimalType(18, 2)),
        StructField("supplier_id", LongType()),
    ]
)

# Hand-kept supplier master.
PROVIDERS = StructType(
    [
        StructField("supplier_id", LongType()),
        StructField("name", StringType()),
        StructField("city", StringType()),
        StructField("phone", StringType()),
    ]
)

# One row per kept sales line.
CLEAN_SALES = StructType(
    [
        StructField("feed_seq", LongType()),
        StructField("sale_id", LongType()),
        StructField("ts", TimestampNTZType()),
        StructField("product", StringType()),
        StructField("category", StringType()),
        StructField("unit_price", MONEY),
        StructField("quantity", IntegerType()),
        StructField("total", MONEY),
        StructField("supplier_id", LongType()),
        StructField("sale_date", DateType()),
        StructField("hour_of_day", IntegerType()),
        StructField("weekday_name", StringType()),
        StructField("month_num", IntegerType()),
        StructField("iso_week", IntegerType()),
    ]
)
CLEAN_COLUMNS = tuple(f.name for f in CLEAN_SALES.fields)

# Lines set aside by cleaning, with their raw text and the reason.
REJECTED_LINES = StructType(
    [
        StructField("feed_seq", LongType()),
        StructField("sale_id", LongType()),
        StructField("ts", StringType()),
        StructField("unit_price", StringType()),
        StructField("quantity", StringType()),
        StructField("total", StringType()),
        StructField("reason", StringType()),
    ]
)
REJECTED_COLUMNS = tuple(f.name for f in REJECTED_LINES.fields)

# The star schema.
FACT_SALES = StructType(
    [
        StructField("sale_id", LongType()),
        StructField("ts", TimestampNTZType()),
        StructField("product_id", LongType()),
        StructField("quantity", IntegerType()),
        StructField("unit_price", MONEY),
        StructField("total", MONEY),
        StructField("hour_of_day", IntegerType()),
        StructField("weekday_name", StringType()),
        StructField("month_num", IntegerType()),
        StructField("iso_week", IntegerType()),
    ]
)
FACT_COLUMNS = tuple(f.name for f in FACT_SALES.fields)

DIM_PRODUCT = StructType(
    [
        StructField("product_id", LongType()),
        StructField("product", StringType()),
        StructField("category", StringType()),
        StructField("reference_price", MONEY),
        StructField("supplier_id", LongType()),
    ]
)

DIM_SUPPLIER = StructType(
    [
        StructField("supplier_id", LongType()),
        StructField("supplier", StringType()),
        StructField("city", StringType()),
        StructField("phone", StringType()),
    ]
)

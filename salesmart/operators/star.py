"""The sales star: product and supplier dimensions and the sales fact.

A product is its exact name text. Its attributes (category, reference
price, supplier) come from its clean line with the smallest feed_seq, and
product_id numbers products 1..N in the order of those first lines.

Reports that only need product attributes never join the line-level fact:
they aggregate lines per product first (a partial, map-side combined
aggregate) and join the per-product result to `product_attributes`, so the
join sees one row per product instead of one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import sequence
from ..schema import FACT_COLUMNS
from .cleaning import CLEAN_SALES_SQL


def product_attributes(clean: DataFrame) -> DataFrame:
    """product, first_seq, category, reference_price, supplier_id of each sold product.

    Lines are first reduced to the earliest of each different set of attributes, which
    needs no sorting.
    """
    first = F.min_by(F.struct("category", "unit_price", "supplier_id"), "first_seq")
    return (
        clean.filter(F.col("product").isNotNull())
        .groupBy("product", "category", "unit_price", "supplier_id")
        .agg(F.min("feed_seq").alias("first_seq"))
        .groupBy("product")
        .agg(F.min("first_seq").alias("first_seq"), first.alias("_first"))
        .select(
            "product",
            "first_seq",
            F.col("_first.category").alias("category"),
            F.col("_first.unit_price").alias("reference_price"),
            F.col("_first.supplier_id").alias("supplier_id"),
        )
    )


def dim_product(clean: DataFrame) -> DataFrame:
    """One row per product sold cleanly, product_id in order of first sale."""
    numbered = sequence(product_attributes(clean), [F.col("first_seq").asc()], "product_id")
    return numbered.select("product_id", "product", "category", "reference_price", "supplier_id")


def dim_supplier(providers: DataFrame) -> DataFrame:
    """The supplier master conformed to four columns; suppliers that sell nothing stay."""
    return providers.select(
        "supplier_id", F.col("name").alias("supplier"), "city", "phone"
    )


def fact_sales(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Each clean line with its product_id; never adds or loses a line."""
    ids = products.select("product", "product_id")
    return clean.join(ids, "product", "left").select(*FACT_COLUMNS)


# The same results as DuckDB SQL over pos_lines, product_list and providers; the tests compare them.

DIM_PRODUCT_SQL = f"""
    WITH clean AS ({CLEAN_SALES_SQL}),
    firsts AS (
        SELECT product, category, unit_price AS reference_price, supplier_id, feed_seq
        FROM clean WHERE product IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY product ORDER BY feed_seq) = 1
    )
    SELECT CAST(row_number() OVER (ORDER BY feed_seq) AS BIGINT) AS product_id,
        product, category, reference_price, supplier_id
    FROM firsts
"""

DIM_SUPPLIER_SQL = """
    SELECT supplier_id, name AS supplier, city, phone FROM providers
"""

FACT_SALES_SQL = f"""
    WITH clean AS ({CLEAN_SALES_SQL}),
    dim AS ({DIM_PRODUCT_SQL})
    SELECT c.sale_id, c.ts, d.product_id, c.quantity, c.unit_price, c.total,
        c.hour_of_day, c.weekday_name, c.month_num, c.iso_week
    FROM clean c LEFT JOIN dim d ON c.product = d.product
"""

# Clean lines with the attributes of their product's first line: the
# "fact joined to dim_product" every product and category report starts from.
STAR_LINES_SQL = f"""
    WITH clean AS ({CLEAN_SALES_SQL}),
    dim AS ({DIM_PRODUCT_SQL})
    SELECT c.*, d.product_id, d.category AS dim_category, d.supplier_id AS dim_supplier_id
    FROM clean c JOIN dim d ON c.product = d.product
"""

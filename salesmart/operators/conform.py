"""Match product names typed at the tills with the catalogue.

Stray upper case, outer spaces and accents typed as separate characters make one
product look like several. Names are compared in a normal form. It is
worked out once per different name, in Arrow batches, and the lines
then look up their own name, so the cost follows the number of names.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import CLEAN_COLUMNS
from .cleaning import CLEAN_SALES_SQL

# Characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def normal_names(names: DataFrame) -> DataFrame:
    """(product, normal): lower case, composed accents, no white space at either end."""

    def batch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            lower = frame["product"].map(lambda name: unicodedata.normalize("NFC", name.lower()).strip(WHITE_SPACE))
            yield pd.DataFrame({"product": frame["product"], "normal": lower.astype(object)})

    return names.select("product").mapInPandas(batch, "product string, normal string")


def product_matches(typed: DataFrame, catalogue: DataFrame) -> DataFrame:
    """(typed_product, match, listed_product, listed_category) for every name in `typed` that stands for one catalogue product.

    match is 'exact' for names that the catalogue has, else 'repaired'.
    """
    listed = catalogue.filter("product IS NOT NULL").groupBy("product").agg(F.min("category").alias("category"))
    exact = typed.join(listed, "product").select(
        F.col("product").alias("typed_product"), F.lit("exact").alias("match"), F.col("product").alias("listed_product"), "category"
    )
    forms = (
        normal_names(listed)
        .join(listed, "product")
        .groupBy("normal")
        .agg(F.count(F.lit(1)).alias("products"), F.min(F.struct("product", "category")).alias("only"))
        .filter("products = 1")
    )
    others = normal_names(typed.join(listed, "product", "left_anti")).join(forms, "normal")
    repaired = others.select(F.col("product").alias("typed_product"), F.lit("repaired"), "only.product", "only.category")
    return exact.union(repaired).withColumnRenamed("category", "listed_category")


def conformed_sales(clean: DataFrame, names: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every clean line with the catalogue's product and category where its typed name fits exactly one product.

    `names` holds at least every `product` of the clean lines. Lines whose name is null or
    fits no product or several are 'unmatched' and keep what was typed.
    """
    matches = product_matches(names.select("product").filter("product IS NOT NULL").distinct(), catalogue)
    found = F.col("match").isNotNull()
    replaced = {
        "product": F.when(found, F.col("listed_product")).otherwise(F.col("typed_product")),
        "category": F.when(found, F.col("listed_category")).otherwise(F.col("category")),
        "match": F.coalesce("match", F.lit("unmatched")),
    }
    lines = clean.withColumnRenamed("product", "typed_product").join(matches, "typed_product", "left")
    first, *others = CLEAN_COLUMNS
    return lines.withColumns(replaced).select(first, "typed_product", "match", *others)


# The same result as DuckDB SQL over pos_lines and product_list; the tests compare them.

_SPACES = "||".join(f"chr({ord(c)})" for c in WHITE_SPACE)


def _normal_sql(name: str) -> str:
    return f"trim(nfc_normalize(lower({name})), {_SPACES})"


CONFORMED_SALES_SQL = f"""
    WITH clean AS ({CLEAN_SALES_SQL}),
    listed AS (SELECT DISTINCT product, category FROM product_list),
    forms AS (SELECT {_normal_sql("product")} AS normal, min(product) AS product, min(category) AS category
              FROM listed GROUP BY 1 HAVING count(*) = 1)
    SELECT c.feed_seq, c.product AS typed_product,
        CASE WHEN e.product IS NOT NULL THEN 'exact' WHEN f.product IS NOT NULL THEN 'repaired' ELSE 'unmatched' END AS match,
        c.sale_id, c.ts, coalesce(e.product, f.product, c.product) AS product,
        coalesce(e.category, f.category, c.category) AS category,
        c.unit_price, c.quantity, c.total, c.supplier_id, c.sale_date, c.hour_of_day, c.weekday_name, c.month_num, c.iso_week
    FROM clean c LEFT JOIN listed e ON c.product = e.product LEFT JOIN forms f ON {_normal_sql("c.product")} = f.normal
"""

"""Jobs that store tables: clean and quarantine tables, the published star,
CSV exports and the nightly run.

Locations come from `salesmart.sources.storage`: every run writes to a folder
of its own, and published names switch to it once its tables are complete.
Stored tables are read back for the next step, which also cuts the lineage of
long jobs.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, resends, star, views
from ..operators.cleaning import CLEAN_SALES_SQL
from ..operators.star import DIM_PRODUCT_SQL
from ..functions.money import MONEY_SUM
from ..schema import CLEAN_SALES, DIM_PRODUCT, DIM_SUPPLIER, FACT_SALES, REJECTED_LINES
from ..sources.commits import CommitLog
from ..sources.csv_export import read_csv, write_csv
from ..sources.feed import read_large_feed, read_pos_lines, read_providers
from ..sources.storage import define, new_run_dir, published_name, register_table, run_dir, stored, write_table

# Clean and quarantine tables ------------------------------------------------------


def write_clean_and_quarantine(raw: DataFrame, clean_path: str, rejected_path: str) -> DataFrame:
    """Flag every raw line once, write the clean and the quarantine table.

    Returns the flagged lines' cleaning report (one row) computed in the
    same pass. The flagged lines are kept on executors between the writes
    (memory, spilling to disk) so the feed is read and shuffled once.
    """
    flagged = cleaning.texts_of_rejected(cleaning.flag_lines(raw)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(cleaning.clean_from_flags(flagged), clean_path)
        write_table(cleaning.rejected_from_flags(flagged), rejected_path)
        report = cleaning.report_from_flags(flagged).collect()
    finally:
        flagged.unpersist()
    return raw.sparkSession.createDataFrame(report, cleaning.CLEANING_REPORT_SCHEMA)


def _cleaned(spark: SparkSession, data_dir: str, job: str) -> tuple[str, str]:
    base = new_run_dir(spark, job, data_dir)
    clean_path, rejected_path = f"{base}/clean_sales", f"{base}/rejected_lines"
    write_clean_and_quarantine(read_large_feed(spark, data_dir), clean_path, rejected_path)
    return clean_path, rejected_path


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean sales table and its quarantine; return the stored clean table."""
    clean_path, _ = _cleaned(spark, data_dir, "clean_sales")
    return spark.read.schema(CLEAN_SALES).parquet(clean_path)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine table next to the clean table; return the quarantine."""
    _, rejected_path = _cleaned(spark, data_dir, "clean_sales")
    return spark.read.schema(REJECTED_LINES).parquet(rejected_path)


def recovered_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the sales that a valid resend wins back as the table recovered_sales; return it."""
    path = f"{new_run_dir(spark, 'recovered', data_dir)}/recovered_sales"
    write_table(resends.recovered_sales(read_pos_lines(spark, data_dir)), path)
    return register_table(spark, "recovered_sales", path)


# Star schema ----------------------------------------------------------------------------

STAR_TABLES = ("fact_sales", "dim_product", "dim_supplier")


def publish_star_tables(clean: DataFrame, providers: DataFrame, root: str) -> dict[str, DataFrame]:
    """Write a new version of the star under `root` and make it the current one.

    The product dimension is written first and the fact is built against the stored
    dimension. A version counts once it stands in the log of versions, so whoever opens
    the star gets three tables that belong together. The names of the tables and of the views
    daily_sales, product_totals and category_totals in the database of
    published tables then lead to this version, as do the views' names in this session.
    """
    spark = clean.sparkSession
    folder = f"{root}/version-{uuid.uuid4().hex}"
    write_table(star.dim_product(clean), f"{folder}/dim_product")
    write_table(star.dim_supplier(providers), f"{folder}/dim_supplier")
    write_table(star.fact_sales(clean, spark.read.schema(DIM_PRODUCT).parquet(f"{folder}/dim_product")), f"{folder}/fact_sales")
    CommitLog(spark, f"{root}/versions").append({"folder": folder})
    tables = {name: register_table(spark, name, f"{folder}/{name}") for name in STAR_TABLES}
    for name, query in _star_views(folder).items():
        define(spark, f"CREATE OR REPLACE VIEW {published_name(spark, name)} AS {query}")
        spark.sql(query).createOrReplaceTempView(name)
    return tables


def _star_views(folder: str) -> dict[str, str]:
    places = {name: stored(f"{folder}/{name}") for name in STAR_TABLES}
    return {name: query.format(**places) for name, query in views.STAR_VIEWS.items()}


def open_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The current version of the star under `root`: its three tables and three views, by name.

    Works from storage alone, in any session, and makes the six names available in `spark`.
    """
    last = CommitLog(spark, f"{root}/versions").last()
    if last is None:
        raise FileNotFoundError(f"no star was published under {root}")
    folder = last[1]["folder"]
    schemas = dict(zip(STAR_TABLES, (FACT_SALES, DIM_PRODUCT, DIM_SUPPLIER)))
    relations = {name: spark.read.schema(schema).parquet(f"{folder}/{name}") for name, schema in schemas.items()}
    relations |= {name: spark.sql(query) for name, query in _star_views(folder).items()}
    for name, relation in relations.items():
        relation.createOrReplaceTempView(name)
    return relations


def _counts(tables: dict[str, DataFrame], label: str) -> DataFrame:
    """One row per table: its name as `label`, and row_count."""
    parts = [t.agg(F.count("*").alias("row_count")).select(F.lit(name).alias(label), "row_count") for name, t in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def publish_from_feed(spark: SparkSession, data_dir: str) -> tuple[str, dict[str, DataFrame]]:
    """Clean the feed once, publish the star from it; return its root folder and its tables."""
    clean_path = f"{new_run_dir(spark, 'star_input', data_dir)}/clean_sales"
    write_table(cleaning.clean_sales(read_large_feed(spark, data_dir)), clean_path)
    root = run_dir(spark, "star", data_dir)
    clean = spark.read.schema(CLEAN_SALES).parquet(clean_path)
    return root, publish_star_tables(clean, read_providers(spark, data_dir), root)


def publish_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema; return row counts of the stored tables read back by name."""
    return _counts(publish_from_feed(spark, data_dir)[1], "table_name")


def load_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star, open it in a session of its own, and describe the six relations found there."""
    root, _ = publish_from_feed(spark, data_dir)
    later = spark.newSession()
    rows = []
    for name in open_star(later, root):
        relation = later.table(name)
        amount = next((c for c in ("revenue", "total") if c in relation.columns), None)
        revenue = F.sum(amount).cast(MONEY_SUM) if amount else F.lit(None)
        rows.append((name, *relation.agg(F.count("*"), revenue).first()))
    return spark.createDataFrame(rows, "relation string, row_count long, revenue decimal(38,2)")


# CSV exports ------------------------------------------------------------------------------

EXPORT_FILES = ("products", "suppliers", "sales", "daily_summary")


def export_bundle(clean: DataFrame, dim_product: DataFrame, dim_supplier: DataFrame, out_dir: str) -> DataFrame:
    """Write the four CSV exports; return file_name and data rows read back from each."""
    spark = clean.sparkSession
    frames = {
        "products": (dim_product, True),
        "suppliers": (dim_supplier, True),
        "sales": (clean.drop("feed_seq"), False),
        "daily_summary": (views.daily_summary(clean), True),
    }
    counts = None
    for name in EXPORT_FILES:
        df, small = frames[name]
        path = f"{out_dir}/{name}"
        write_csv(df, path, single_file=small)
        back = read_csv(spark, path, df.schema).agg(F.count(F.lit(1)).alias("row_count"))
        part = back.select(F.lit(name).alias("file_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def export_csv_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export products, suppliers, clean sales and the daily summary as CSV."""
    base = new_run_dir(spark, "export", data_dir)
    clean_path = f"{base}/clean_sales"
    write_table(cleaning.clean_sales(read_large_feed(spark, data_dir)), clean_path)
    clean = spark.read.schema(CLEAN_SALES).parquet(clean_path)
    write_table(star.dim_product(clean), f"{base}/dim_product")
    dim = spark.read.parquet(f"{base}/dim_product")
    return export_bundle(clean, dim, star.dim_supplier(read_providers(spark, data_dir)), f"{base}/csv")


# Nightly run -----------------------------------------------------------------------------------


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines to clean and quarantine tables, star, views, CSV exports and headline totals.

    The feed is read and cleaned once; every later step reads the stored
    clean table. The cleaning counts are stored as `cleaning_report`.
    """
    base = new_run_dir(spark, "nightly", data_dir)
    report = write_clean_and_quarantine(
        read_large_feed(spark, data_dir), f"{base}/clean_sales", f"{base}/rejected_lines"
    )
    write_table(report, f"{base}/cleaning_report")
    clean = spark.read.schema(CLEAN_SALES).parquet(f"{base}/clean_sales")
    tables = publish_star_tables(clean, read_providers(spark, data_dir), run_dir(spark, "star", data_dir))
    export_bundle(clean, tables["dim_product"], tables["dim_supplier"], f"{base}/csv").collect()
    return views.headline_totals(clean)


# The same results as DuckDB SQL over pos_lines, product_list and providers; the tests compare them.

PUBLISH_STAR_SQL = f"""
    SELECT 'fact_sales' AS table_name, count(*) AS row_count FROM ({CLEAN_SALES_SQL})
    UNION ALL SELECT 'dim_product', count(*) FROM ({DIM_PRODUCT_SQL})
    UNION ALL SELECT 'dim_supplier', count(*) FROM providers
"""

LOAD_STAR_SQL = f"""
    SELECT 'fact_sales' AS relation, count(*) AS row_count, CAST(sum(total) AS DECIMAL(38,2)) AS revenue FROM ({CLEAN_SALES_SQL})
    UNION ALL SELECT 'dim_product', count(*), NULL FROM ({DIM_PRODUCT_SQL})
    UNION ALL SELECT 'dim_supplier', count(*), NULL FROM providers
    UNION ALL SELECT 'daily_sales', count(*), sum(revenue) FROM ({views.DAILY_SALES_SQL})
    UNION ALL SELECT 'product_totals', count(*), sum(revenue) FROM ({views.PRODUCT_TOTALS_SQL})
    UNION ALL SELECT 'category_totals', count(*), sum(revenue) FROM ({views.CATEGORY_TOTALS_SQL})
"""

EXPORT_CSV_BUNDLE_SQL = f"""
    SELECT 'products' AS file_name, count(*) AS row_count FROM ({DIM_PRODUCT_SQL})
    UNION ALL SELECT 'suppliers', count(*) FROM providers
    UNION ALL SELECT 'sales', count(*) FROM ({CLEAN_SALES_SQL})
    UNION ALL SELECT 'daily_summary', count(DISTINCT sale_date) FROM ({CLEAN_SALES_SQL})
"""


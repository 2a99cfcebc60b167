"""Where jobs keep their outputs and checkpoints.

Both locations come from the Spark session so that a cluster can point them
at shared storage:

* `spark.checkpoint.dir` (or a directory already set on the SparkContext)
  for lineage-cutting checkpoints, else `<output dir>/_checkpoints`;
* `spark.salesmart.output.dir` for published tables, exports and streaming
  state, falling back to `<spark.sql.warehouse.dir>/salesmart`.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.salesmart.output.dir"
DATABASE_CONF = "spark.salesmart.database"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, applying `spark.checkpoint.dir` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        # Same shared storage as the published tables.
        configured = output_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/salesmart"


def run_dir(spark: SparkSession, job: str, source: str) -> str:
    """Output folder of a job for one input folder.

    Keyed by the input path so that runs over different inputs never share
    stored tables or streaming checkpoints.
    """
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    name = os.path.basename(source.rstrip("/")) or "input"
    return f"{output_root(spark)}/{job}/{name}-{digest}"


def new_run_dir(spark: SparkSession, job: str, source: str) -> str:
    """A folder of its own for one run of a job.

    Runs at the same time cannot disturb each other, and what an earlier run
    returned stays readable. Old runs are left for the owner of the storage to delete.
    """
    return f"{run_dir(spark, job, source)}/run-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, *, partition_by: tuple[str, ...] = ()) -> None:
    """Write a Parquet table, replacing any earlier copy at `path`."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def published_name(spark: SparkSession, name: str) -> str:
    """`name` in the database of published tables.

    The database is `spark.salesmart.database` (default: salesmart), so tables
    of the same name elsewhere stay as they are.
    """
    return f"`{spark.conf.get(DATABASE_CONF, 'salesmart')}`.`{name}`"


def define(spark: SparkSession, statement: str) -> None:
    """Run a statement that creates or replaces a published name, also while another run does the same."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{spark.conf.get(DATABASE_CONF, 'salesmart')}`")
    try:
        spark.sql(statement)
    except AnalysisException as error:
        if "ALREADY_EXISTS" not in (error.getCondition() or ""):
            raise
        spark.sql(statement)  # created in between; now it is replaced


def stored(path: str) -> str:
    """The Parquet table at `path`, as a relation in SQL."""
    return "parquet.`" + path.replace("`", "``") + "`"


def register_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Make `name` in the database of published tables lead to the Parquet table at `path`.

    An existing table is pointed to the new place, so its name never goes missing.
    """
    table = published_name(spark, name)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    define(spark, f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    return spark.table(table)

"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

#: Folders written by the calls of only_result_stays that are running, innermost last.
_running: list[list[str]] = []


def shared_folder(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir, else one beside the warehouse."""
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (named or f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch").rstrip("/")


def saved(df: DataFrame) -> DataFrame:
    """Write `df` to a new shared folder and read it back.

    Later steps then start from files that outlive any executor, and the
    table is computed once however often it is used.
    """
    path = f"{shared_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    if _running:
        _running[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def only_result_stays(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Save what `job` returns, then delete the tables that it saved on the way there."""

    @functools.wraps(job)
    def run(*args, **kwargs) -> DataFrame:
        made: list[str] = []
        _running.append(made)
        try:
            result = job(*args, **kwargs)
        finally:
            _running.pop()
        result = saved(result)
        spark = result.sparkSession
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        return result

    return run

"""CSV exports for desktop report tools.

Files carry a header row and a UTF-8 byte-order mark, use commas, and
quote a field (doubling inner quotes) when it holds a comma, quote or line
break. Money keeps two decimals and times print as `yyyy-MM-dd HH:mm:ss`.
Each export is a folder of part files, replaced on every run; small exports
are written as a single part. Fields may hold line breaks, so a part is read back as
a whole by one task; large exports have parts of bounded length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BOM = "\ufeff"
ROWS_PER_PART = 500_000
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "timestampNTZFormat": TIME_FORMAT,
    "timestampFormat": TIME_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "lineSep": "\n",
    # Spark would otherwise cut spaces off both ends of every text.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, *, single_file: bool = False, rows_per_part: int = ROWS_PER_PART) -> None:
    """Write `df` as CSV with a byte-order mark before the header; `rows_per_part` doesn't hold for a single file."""
    first, *rest = df.columns
    # Spark has no BOM option: the mark goes in front of the first header name.
    marked = df.withColumnRenamed(first, BOM + first)
    if single_file:
        marked, rows_per_part = marked.coalesce(1), 0  # no limit
    marked.write.mode("overwrite").options(**_OPTIONS, maxRecordsPerFile=rows_per_part).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export back with its known schema."""
    return (
        spark.read.options(**_OPTIONS)
        .option("multiLine", "true")
        .option("enforceSchema", "true")
        .schema(schema)
        .csv(path)
    )

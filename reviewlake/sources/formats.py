"""CSV, JSON Lines and Parquet I/O, configured to preserve values exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180 quoting: a quote is doubled and a backslash is an ordinary character. Spark's defaults
# treat the backslash as an escape, which shifts columns, and drop NUL characters inside quotes.
_CSV_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}

CSV_READ_OPTIONS = {**_CSV_DIALECT, "multiLine": True, "enforceSchema": False}

# By default a row fails to parse if a value, such as a long friend list, exceeds 20 million characters.
JSON_READ_OPTIONS = {"maxStringLen": str(2**31 - 1)}


def read_csv(
    spark: SparkSession, paths: str | list[str], multi_line: bool = True
) -> DataFrame:
    """Read CSV files with headers, loading all columns as strings and empty values as null.

    Mismatched headers fail the read instead of misaligning columns. Multiline values make files
    non-splittable, so each is read by a single task. Disable ``multi_line`` to let Spark split a
    large file that is known to have no such values.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS)
    return reader.csv(paths, multiLine=multi_line, recursiveFileLookup=True)


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite a folder of CSV files, writing headers and keeping leading and trailing whitespace."""
    writer = rows.write.mode("overwrite").options(**_CSV_DIALECT)
    writer.csv(path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_json_lines(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType | None = None,
    fail_fast: bool = False,
) -> DataFrame:
    """Read one JSON object per line. Without a schema, Spark infers one in an extra pass.

    Malformed input becomes null, or raises an error if ``fail_fast`` is set.
    """
    mode = "FAILFAST" if fail_fast else "PERMISSIVE"
    reader = spark.read.options(**JSON_READ_OPTIONS)
    return reader.json(paths, schema=schema, mode=mode, recursiveFileLookup=True)


def write_json_lines(rows: DataFrame, path: str) -> None:
    """Overwrite a folder of JSON Lines files."""
    rows.write.mode("overwrite").json(path)


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite an entire Parquet table and read it back.

    A partitioned table is rebalanced first, so that a small partition gets one file rather than
    one per task, while a large partition is still written by many tasks.
    """
    output_df = rows.hint("rebalance", *partition_by) if partition_by else rows
    writer = output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

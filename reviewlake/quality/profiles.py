"""Column-level data profiling."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from reviewlake.functions.numbers import is_nan
from reviewlake.lake.catalog import Catalog
from reviewlake.session import create_local_dataframe
from reviewlake.sources.extracts import read_extract
from reviewlake.sources.schemas import DATASETS

_DIGEST_BYTES = 32


def count_nans(df: DataFrame) -> DataFrame:
    """Return one row with the NaN count of each column. Nulls are not counted as NaN."""
    counts = [count_if(is_nan(f.name, f.dataType)).alias(f.name) for f in df.schema]
    return df.agg(*counts)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts and the maximum string length of each column.

    Each table is scanned once. Long values are replaced by their SHA-256 digest before the shuffle.
    """
    group_cols = ["table_name", "column_name"]
    unpivoted_dfs = [
        df.select(
            lit(name).alias("table_name"),
            inline(array(*map(_to_canonical_string, df.schema))),
        )
        for name, df in tables.items()
    ]
    is_long = octet_length("text") >= _DIGEST_BYTES
    value = when(is_long, unhex(sha2("text", 256))).otherwise(
        col("text").cast("binary")
    )
    length = when(col("is_text"), F.length("text"))
    value_counts = (
        reduce(DataFrame.unionByName, unpivoted_dfs)
        .groupBy(*group_cols, value.alias("value"), length.alias("length"))
        .count()
    )
    # Zero-count placeholder rows keep the columns of empty tables in the report.
    placeholders = create_local_dataframe(
        value_counts.sparkSession,
        [(name, field, 0) for name, df in tables.items() for field in df.columns],
        "table_name string, column_name string, count bigint",
    )
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(group_cols)
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(col("value").isNull(), col("count"))).alias("n_null"),
            count("value").alias("n_distinct"),
            F.max("length").alias("max_length"),
        )
    )


def _to_canonical_string(field: StructField) -> Column:
    """Return a struct of a column's name, whether it is a string, and its canonical string value.

    Canonical strings are equal if and only if the values are, so -0.0 is normalised to 0.0.
    """
    value = col(field.name)
    if isinstance(field.dataType, (FloatType, DoubleType)):
        value = when(value == 0, 0.0).otherwise(value)
    return struct(
        lit(field.name).alias("column_name"),
        lit(isinstance(field.dataType, StringType)).alias("is_text"),
        value.cast("string").alias("text"),
    )


def nan_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the NaN values in each column of the business table."""
    return count_nans(Catalog(spark, data_dir).businesses())


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values and maximum length per column of the five raw extracts."""
    names = [f"raw_{dataset}" for dataset in DATASETS]
    return profile_columns(
        {name: read_extract(spark, data_dir, name) for name in names}
    )

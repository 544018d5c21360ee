"""Previews of individual load steps, for debugging row-level transformations.

Each preview shows a step's input and output for all rows, using the same expressions as the table
builders and reports. Like them, it reads a directory of Parquet extracts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, posexplode

from reviewlake.analytics.frequencies import count_asc_order, count_desc_order
from reviewlake.functions import lists
from reviewlake.functions.numbers import is_nan, is_positive
from reviewlake.lake import tables
from reviewlake.lake.catalog import Catalog
from reviewlake.operators import ranking
from reviewlake.plans.from_extracts import land_extracts
from reviewlake.scratch import new_folder
from reviewlake.sources.extracts import read_extract, read_extract_all_columns
from reviewlake.sources.formats import replace_table
from reviewlake.sources.schemas import DATASETS


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tips as a load reads them after a CSV round trip."""
    return land_extracts(spark, data_dir, ["tip"]).read("tip")


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the business extract using the schema stored in its Parquet files."""
    return read_extract_all_columns(spark, data_dir, "raw_business")


def sink_parquet_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a temporary business table after overwriting it with next month's snapshot."""
    path = new_folder(spark, "business")
    replace_table(read_extract(spark, data_dir, "raw_business"), path)
    return replace_table(read_extract(spark, data_dir, "raw_business_next"), path)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each raw dataset for reconciliation with a load report."""
    counts = [
        read_extract(spark, data_dir, f"raw_{name}").agg(lit(name), count("*"))
        for name in DATASETS
    ]
    return reduce(DataFrame.union, counts).toDF("dataset", "n_rows")


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with the unused compliment count columns dropped."""
    return Catalog(spark, data_dir).users()


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw business ID and rating columns to match the lake schema."""
    return read_extract(spark, data_dir, "raw_business").withColumnsRenamed(
        tables.BUSINESS_RENAMES
    )


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the three derived category columns to the raw businesses."""
    return read_extract(spark, data_dir, "raw_business").withColumns(
        tables.category_columns()
    )


def split_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode category lists into untrimmed tokens, including empty strings."""
    tokens = posexplode(lists.pieces("categories")).alias("position", "piece")
    return Catalog(spark, data_dir).businesses().select("b_id", tokens)


def list_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category list with its three derived category columns."""
    businesses = Catalog(spark, data_dir).businesses()
    return businesses.select("b_id", "categories", *tables.CATEGORY_COLUMNS)


def filter_any_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category lists of businesses that qualify for the restaurant table."""
    return tables.restaurant_table(list_positions(spark, data_dir))


def explode_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each user's elite years into the trimmed, non-empty items used by reports."""
    items = posexplode(lists.items("elite")).alias("position", "item")
    return (
        Catalog(spark, data_dir)
        .users()
        .select("user_id", items)
        .filter(col("item") != "")
    )


def nan_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the businesses counted in the NaN profile, with the names of their NaN columns."""
    businesses = Catalog(spark, data_dir).businesses()
    nan_columns = lists.join_matching_names(
        {f.name: is_nan(f.name, f.dataType) for f in businesses.schema}
    )
    return businesses.select("b_id", nan_columns.alias("nan_columns")).filter(
        "nan_columns != ''"
    )


def leading_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each check-in list with the date parsed from its first entry."""
    return (
        Catalog(spark, data_dir).checkins().select("business_id", "date", "date_only")
    )


def day_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each check-in list's first date with its weekday number."""
    return (
        Catalog(spark, data_dir)
        .checkins()
        .select("business_id", "date_only", "day_number")
    )


def day_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each check-in list's first date with its weekday name."""
    return Catalog(spark, data_dir).checkins().select("business_id", "date_only", "day")


def list_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit count for each check-in list."""
    return Catalog(spark, data_dir).checkins().select("business_id", "checkin_count")


def select_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select check-in summary columns with descriptive aliases, omitting the timestamp lists."""
    checkins = Catalog(spark, data_dir).checkins()
    return checkins.select(
        "business_id",
        col("date_only").alias("first_listed_day"),
        col("day").alias("first_listed_weekday"),
        col("checkin_count").alias("n_listed"),
    )


def sql_over_view(
    spark: SparkSession,
    data_dir: str,
    statement: str = "SELECT business_id, date_only, day_number, day, checkin_count FROM checkin",
) -> DataFrame:
    """Run a SQL statement over the six lake tables."""
    return Catalog(spark, data_dir).sql(statement)


def surrogate_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tips with the surrogate keys that a load would assign."""
    return tables.tip_table(Catalog(spark, data_dir).tips())


def join_review_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join reviews to businesses to add the business name."""
    catalog = Catalog(spark, data_dir)
    reviews = tables.review_table(catalog.reviews(), catalog.businesses())
    return reviews.select("review_id", "business_id", "name", "stars")


def filter_sql_predicate(
    spark: SparkSession, data_dir: str, predicate: str = ""
) -> DataFrame:
    """Filter the joined reviews by a SQL predicate, defaulting to positive reviews."""
    return join_review_business(spark, data_dir).filter(predicate or is_positive())


def sort_desc(
    spark: SparkSession, data_dir: str, column: str = "category_1"
) -> DataFrame:
    """Return value counts for a business column, most frequent first."""
    counts = Catalog(spark, data_dir).businesses().groupBy(column).count()
    return counts.orderBy(count_desc_order(column))


def sort_asc(spark: SparkSession, data_dir: str, column: str = "city") -> DataFrame:
    """Return value counts for a business column, least frequent first to surface misspellings."""
    counts = Catalog(spark, data_dir).businesses().groupBy(column).count()
    return counts.orderBy(count_asc_order(column))


def top_k(
    spark: SparkSession, data_dir: str, column: str = "star", k: int = 20
) -> DataFrame:
    """Return the ``k`` most frequent values of a business column."""
    counts = Catalog(spark, data_dir).businesses().groupBy(column).count()
    return ranking.top_k(counts, count_desc_order(column), k)

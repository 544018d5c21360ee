"""A star schema for BI tools: review, tip and visit facts with business, user and day dimensions.

No fact rows are dropped. A fact with no matching business, user or day references that dimension's
unknown member, so inner joins retain it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    explode,
    hour,
    lit,
    make_date,
    monotonically_increasing_id,
    replace,
    transform,
)

from reviewlake.functions import dates, lists
from reviewlake.lake.catalog import Catalog
from reviewlake.quality.stored_tables import TableCheckError
from reviewlake.scratch import new_folder
from reviewlake.session import run_concurrently, create_local_dataframe
from reviewlake.sources import files
from reviewlake.sources.formats import replace_table

UNKNOWN_KEY = -1
FACTS = ("review", "tip", "visit")
DIMENSIONS = ("business", "user", "day")

_KEYS = [f"{dimension}_key" for dimension in DIMENSIONS]
_BUSINESS_COLUMNS = "b_id name city state postal_code categories star is_open".split()
_USER_COLUMNS = "user_id name member_since elite fans".split()


def write_star_schema(catalog: Catalog, root: str) -> None:
    """Overwrite the ``dim_`` and ``fact_`` tables under ``root`` and validate foreign keys."""

    def write_tables(tables: dict[str, DataFrame]) -> list[DataFrame]:
        return run_concurrently(
            catalog.spark,
            lambda name: replace_table(tables[name], files.join(root, name)),
            tables,
        )

    surrogate_key = monotonically_increasing_id()
    businesses = catalog.businesses().select(
        surrogate_key.alias("business_key"), *_BUSINESS_COLUMNS
    )
    users = catalog.users().select(surrogate_key.alias("user_key"), *_USER_COLUMNS)
    businesses, users = write_tables(
        {
            "dim_business": _with_unknown_member(businesses),
            "dim_user": _with_unknown_member(users),
        }
    )

    def build_fact_with_keys(df: DataFrame, *measures: Column | str) -> DataFrame:
        user_keys = users.select("user_id", "user_key")
        joined = _with_business_key(df, businesses).join(user_keys, "user_id", "left")
        return _build_fact(joined, dates.leading_day("date"), *measures)

    reviews = catalog.reviews().drop("text").distinct()
    compliments = col("compliment_count").try_cast("bigint")
    facts = write_tables(
        {
            "fact_review": build_fact_with_keys(
                reviews, "review_id", "stars", "useful", "funny", "cool"
            ),
            "fact_tip": build_fact_with_keys(catalog.tips(), compliments),
            "fact_visit": _explode_visits(
                _with_business_key(catalog.checkins(), businesses)
            ),
        }
    )
    days = reduce(
        DataFrame.union, (fact.select("day_key") for fact in facts)
    ).distinct()
    write_tables(
        {
            "dim_day": _with_unknown_member(
                _build_date_dimension(days.filter(col("day_key") != UNKNOWN_KEY))
            )
        }
    )
    check_keys(catalog.spark, root)


def _with_unknown_member(dim_df: DataFrame) -> DataFrame:
    unknown_member = create_local_dataframe(
        dim_df.sparkSession, [(UNKNOWN_KEY,)], f"{dim_df.columns[0]} bigint"
    )
    return dim_df.unionByName(unknown_member, allowMissingColumns=True)


def _with_business_key(df: DataFrame, businesses: DataFrame) -> DataFrame:
    business_keys = businesses.select(col("b_id").alias("business_id"), "business_key")
    return df.join(business_keys, "business_id", "left")


def _explode_visits(checkins: DataFrame) -> DataFrame:
    """Explode check-in lists into one fact row per visit. Join ``business_key`` beforehand."""
    timestamps = array_compact(
        transform(lists.items("date"), lambda item: dates.exact_time(item))
    )
    visits = checkins.select(
        "business_key",
        lit(None).cast("bigint").alias("user_key"),
        explode(timestamps).alias("time"),
    )
    return _build_fact(visits, col("time").cast("date"), hour("time").alias("hour"))


def _build_fact(df: DataFrame, day: Column, *measures: Column | str) -> DataFrame:
    """Select dimension keys and measures. ``day_key`` is a yyyyMMdd integer, such as 20190131."""
    day_key = replace(day.cast("string"), lit("-")).cast("bigint")
    return (
        df.withColumn("day_key", day_key)
        .select(*_KEYS, *measures)
        .fillna(UNKNOWN_KEY, _KEYS)
    )


def _build_date_dimension(day_keys: DataFrame) -> DataFrame:
    key = col("day_key").cast("int")
    year = (key / 10_000).cast("int")
    month = (key / 100).cast("int") % 100
    day = make_date(year, month, key % 100)
    return day_keys.withColumns(
        {"day": day, "year": year, "month": month, "weekday": dates.weekday_number(day)}
    )


def _read_fact_keys(spark: SparkSession, root: str) -> DataFrame:
    def read_keys(fact_name: str) -> DataFrame:
        fact_df = spark.read.parquet(files.join(root, f"fact_{fact_name}"))
        return fact_df.select(lit(fact_name).alias("fact"), *_KEYS)

    return reduce(DataFrame.union, map(read_keys, FACTS))


def check_keys(spark: SparkSession, root: str) -> None:
    """Raise `TableCheckError` unless every fact foreign key matches exactly one dimension row."""
    fact_keys = _read_fact_keys(spark, root)

    def count_invalid_keys(dimension: str) -> tuple[str, int]:
        key = f"{dimension}_key"
        dim_df = spark.read.parquet(files.join(root, f"dim_{dimension}"))
        unique_keys = dim_df.groupBy(key).count().filter(col("count") == 1)
        return (
            dimension,
            fact_keys.select(key)
            .distinct()
            .join(unique_keys, key, "left_anti")
            .count(),
        )

    results = run_concurrently(spark, count_invalid_keys, DIMENSIONS)
    if any(n_invalid for _, n_invalid in results):
        report = create_local_dataframe(
            spark, results, "dimension string, n_faulty_keys bigint"
        )
        raise TableCheckError(
            f"Facts under {root} have missing or ambiguous members", report
        )


def build_star_schema(spark: SparkSession, data_dir: str, path: str = "") -> DataFrame:
    """Write the star schema and count fact rows by fact type, business, user and day."""
    root = path or new_folder(spark, "warehouse")
    write_star_schema(Catalog(spark, data_dir), root)
    counts = (
        _read_fact_keys(spark, root)
        .groupBy("fact", *_KEYS)
        .agg(count("*").alias("n_facts"))
    )
    for dimension in DIMENSIONS:
        dim_df = spark.read.parquet(files.join(root, f"dim_{dimension}"))
        renamed = dim_df.withColumnRenamed("name", f"{dimension}_name")
        counts = counts.join(renamed, f"{dimension}_key")
    return counts.select(
        "fact",
        "b_id",
        "user_id",
        "day",
        *_KEYS,
        "business_name",
        "user_name",
        "n_facts",
    )

"""Ranked counts of ratings, open and closed businesses, and positive reviews by business name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col, count, desc

from reviewlake.functions.numbers import is_positive
from reviewlake.lake.catalog import Catalog
from reviewlake.operators.ranking import rank_all, top_k


def count_desc_order(key: str) -> list[Column]:
    """Return sort expressions for descending ``count``, with ties broken by ``key``."""
    return [desc("count"), asc_nulls_last(key)]


def count_asc_order(key: str) -> list[Column]:
    """Return sort expressions for ascending ``count``, with ties broken by ``key``."""
    return [asc("count"), asc_nulls_last(key)]


def count_positive_reviews(
    reviews: DataFrame, businesses: DataFrame, by: str = "name"
) -> DataFrame:
    """Count reviews above three stars per business column ``by``. Using the name merges chains."""
    business_counts = (
        reviews.filter(is_positive())
        .groupBy(col("business_id").alias("b_id"))
        .agg(count("*").alias("n_positive"))
    )
    return (
        business_counts.join(businesses, "b_id")
        .groupBy(by)
        .agg(F.sum("n_positive").alias("count"))
    )


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of businesses per raw star rating, most frequent first."""
    counts = Catalog(spark, data_dir).businesses().groupBy("star").count()
    return rank_all(counts, count_desc_order("star"))


def open_closed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of open and closed businesses, smallest group first."""
    counts = Catalog(spark, data_dir).businesses().groupBy("is_open").count()
    return rank_all(counts, count_asc_order("is_open"))


def positive_reviews_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all business names by their number of reviews above three stars."""
    catalog = Catalog(spark, data_dir)
    counts = count_positive_reviews(catalog.reviews(), catalog.businesses())
    return rank_all(counts, count_desc_order("name"))


def top_positive_names(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Report the ``k`` business names with the most reviews above three stars."""
    catalog = Catalog(spark, data_dir)
    counts = count_positive_reviews(catalog.reviews(), catalog.businesses())
    top_names = top_k(counts, count_desc_order("name"), k)
    return top_names.withColumn("rank", col("rank").cast("bigint"))

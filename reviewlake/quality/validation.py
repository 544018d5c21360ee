"""Row-level validation: quarantine invalid reviews and flag invalid business values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, least, trim, when

from reviewlake.functions import geo
from reviewlake.functions.dates import exact_time
from reviewlake.functions.lists import join_matching_names
from reviewlake.functions.numbers import decimal_number, valid_stars, whole_number
from reviewlake.lake.catalog import Catalog
from reviewlake.operators.skew import fits_broadcast
from reviewlake.scratch import materialize, new_folder
from reviewlake.sources import files
from reviewlake.sources.formats import replace_table


def find_violations(
    reviews: DataFrame, businesses: DataFrame, users: DataFrame
) -> DataFrame:
    """Return ``(review_id, reasons, n_copies)`` for each invalid or duplicated review.

    Reviews are first reduced to their ids and violation flags, so the joins do not shuffle text.
    """
    field_violations = {
        "stars": valid_stars().isNull(),
        "votes": least("useful", "funny", "cool") < 0,
        "text": col("text").isNull() | (trim("text") == ""),
        "date": exact_time("date").isNull(),
    }
    flags = [condition.alias(name) for name, condition in field_violations.items()]
    user_ids = users.select(col("user_id").alias("u_id"))
    joined = (
        reviews.groupBy("review_id", "business_id", "user_id", *flags)
        .agg(count("*").alias("n_copies"))
        .join(businesses.select("b_id"), col("business_id") == col("b_id"), "left")
        .join(user_ids, col("user_id") == col("u_id"), "left")
    )
    foreign_key_violations = {
        "business": col("b_id").isNull(),
        "user": col("u_id").isNull(),
    }
    reasons = join_matching_names(
        foreign_key_violations | {name: col(name) for name in field_violations}
    )
    violations = joined.filter((reasons != "") | (col("n_copies") > 1))
    return violations.select("review_id", reasons.alias("reasons"), "n_copies")


def quarantine_reviews(
    reviews: DataFrame, businesses: DataFrame, users: DataFrame, root: str
) -> tuple[DataFrame, DataFrame]:
    """Write each review once, to ``review_clean`` or with failure reasons to ``review_quarantine``.

    Only invalid and duplicated reviews go through deduplication. If their ids are small enough to
    broadcast, no other review text is shuffled; otherwise, all text is shuffled once.
    """
    violations = materialize(find_violations(reviews, businesses, users))
    if fits_broadcast(violations):
        joined = reviews.join(broadcast(violations), "review_id", "left")
    else:
        joined = materialize(reviews.join(violations, "review_id", "left"))
    reasons = col("reasons")
    deduplicated = materialize(
        joined.filter(reasons.isNotNull()).dropDuplicates(["review_id"])
    )
    valid_reviews = joined.filter(reasons.isNull()).union(
        deduplicated.filter(reasons == "")
    )
    return (
        replace_table(
            valid_reviews.select(reviews.columns), files.join(root, "review_clean")
        ),
        replace_table(
            deduplicated.filter(reasons != ""), files.join(root, "review_quarantine")
        ),
    )


def with_types(businesses: DataFrame) -> DataFrame:
    """Cast numeric and boolean business columns, listing any that fail in ``invalid_columns``."""
    typed_cols = {
        "latitude": geo.latitude(),
        "longitude": geo.longitude(),
        "star": valid_stars(decimal_number("star")),
        "review_count": whole_number("review_count"),
        "is_open": when(col("is_open").isin("0", "1"), col("is_open") == "1"),
    }
    invalid_flags = {
        name: col(name).isNotNull() & value.isNull()
        for name, value in typed_cols.items()
    }
    return businesses.select(
        "b_id",
        "name",
        *[value.alias(name) for name, value in typed_cols.items()],
        join_matching_names(invalid_flags).alias("invalid_columns"),
    )


def validate_reviews(spark: SparkSession, data_dir: str, path: str = "") -> DataFrame:
    """Split reviews into clean and quarantine tables, and list the quarantined reviews."""
    catalog = Catalog(spark, data_dir)
    root = path or new_folder(spark, "validated")
    _, quarantined = quarantine_reviews(
        catalog.reviews(), catalog.businesses(), catalog.users(), root
    )
    return quarantined.select("review_id", "reasons", "n_copies")


def typed_businesses(spark: SparkSession, data_dir: str, path: str = "") -> DataFrame:
    """Write a typed business table for analysts, flagging invalid values."""
    businesses = with_types(Catalog(spark, data_dir).businesses())
    return replace_table(businesses, path or new_folder(spark, "typed"))

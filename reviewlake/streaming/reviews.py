"""Streaming review tables: deduplicated reviews, latest versions, and business rating aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from reviewlake.functions.numbers import is_positive, valid_stars
from reviewlake.lake.catalog import Catalog
from reviewlake.operators.skew import stream_join
from reviewlake.plans.upserts import (
    VERSION_COLUMNS,
    to_initial_versions,
    latest_versions,
)
from reviewlake.scratch import new_folder, store
from reviewlake.sources import files, schemas
from reviewlake.sources.extracts import read_extract
from reviewlake.sources.keyed_table import KeyedTable
from reviewlake.streaming.runtime import (
    ONCE,
    RunMode,
    append_to,
    merge_into,
    replay,
    upsert_into,
)

# Decimals add and subtract exactly, so retracting a rating leaves no rounding error.
_STAR_TOTAL = "decimal(38,16)"


class ReviewsStream:
    """Append-only review table, deduplicated by ``review_id`` however late duplicates arrive."""

    def __init__(self, spark: SparkSession, path: str, businesses: DataFrame):
        self._spark, self._path = spark, path
        self._names = businesses.select(col("b_id").alias("business_id"), "name")

    def start(self, reviews: DataFrame, mode: RunMode = ONCE) -> StreamingQuery:
        """Start the streaming query over raw reviews. The state holds only the ids seen so far."""
        deduplicated = reviews.dropna(subset="review_id").dropDuplicates(["review_id"])
        enriched = stream_join(
            deduplicated, self._names, "business_id", spread_by="review_id"
        )
        return append_to(enriched.select(*reviews.columns, "name"), self._path, mode)

    def read(self) -> DataFrame:
        """Return the ingested reviews of known businesses, each with the business ``name``."""
        schema = StructType([*schemas.REVIEW, schemas.BUSINESS["name"]])
        return self._spark.read.schema(schema).parquet(self._path)


class ReviewVersionsStream:
    """The latest version of each review, maintained from a stream of inserts and updates."""

    def __init__(self, spark: SparkSession, path: str):
        version_fields = [
            schemas.REVIEW_UPDATE[name] for name in ("update_id", "received_at")
        ]
        schema = StructType([*schemas.REVIEW, *version_fields]).add(
            "n_versions", LongType()
        )
        self._table = KeyedTable(spark, path, ["review_id"], schema)

    def start(self, updates: DataFrame, mode: RunMode = ONCE) -> StreamingQuery:
        """Start upserting a stream of review updates. Batch cost is independent of table size."""
        return upsert_into(
            latest_versions(updates, n_versions=count("*")), self._table, mode
        )

    def read(self) -> DataFrame:
        """Return each review's latest version, with the number of versions received."""
        return self._table.read()


class BusinessRatingsStream:
    """Rating aggregates per business, updated incrementally from new and edited reviews.

    Alongside the totals, a narrow table stores each review's current contribution for retraction.
    """

    def __init__(self, spark: SparkSession, path: str, reviews: DataFrame):
        """``reviews`` is the initial snapshot, used only if ``path`` has no existing state."""
        self._path, self._reviews = path, reviews
        rating_cols = ["review_id", "business_id", "stars", *VERSION_COLUMNS]
        ratings_schema = StructType(
            [schemas.REVIEW_UPDATE[name] for name in rating_cols]
        )
        totals_schema = StructType.fromDDL(
            f"business_id string, n_reviews bigint, n_positive bigint, stars {_STAR_TOTAL}"
        )
        self._votes = KeyedTable(
            spark, files.join(path, "votes"), ["review_id"], ratings_schema
        )
        self._totals = KeyedTable(
            spark, files.join(path, "totals"), ["business_id"], totals_schema
        )

    def start(self, updates: DataFrame, mode: RunMode = ONCE) -> StreamingQuery:
        """Start the streaming query over review updates."""
        initial_ratings = to_initial_versions(
            self._reviews.select("review_id", "business_id", "stars")
        )
        if self._totals.version() < 0:
            self._votes.commit(0, initial_ratings)
            self._totals.add(
                0,
                _aggregate_rating_deltas(self._votes.read().withColumn("sign", lit(1))),
            )
        rating_updates = updates.select(initial_ratings.columns)
        return merge_into(
            rating_updates, self._path, latest_versions, self._merge, mode
        )

    def read(self) -> DataFrame:
        """Return the count, positive count and mean of each business's currently valid ratings."""
        avg_stars = col("stars").cast("double") / col("n_reviews")
        rated_businesses = self._totals.read().filter(col("n_reviews") > 0)
        return rated_businesses.select(
            "business_id", "n_reviews", "n_positive", avg_stars.alias("avg_stars")
        )

    def _merge(self, updates: DataFrame, version: int) -> None:
        old_ratings = self._votes.lookup(updates)
        new_ratings = latest_versions(updates.unionByName(old_ratings)).withColumn(
            "sign", lit(1)
        )
        with store(
            new_ratings.unionByName(old_ratings.withColumn("sign", lit(-1)))
        ) as deltas:
            # Commit totals first: until the ratings change, a retried batch computes the same deltas.
            self._totals.add(version, _aggregate_rating_deltas(deltas))
            self._votes.commit(version, deltas.filter(col("sign") > 0))


def _aggregate_rating_deltas(deltas: DataFrame) -> DataFrame:
    sign = col("sign")
    valid_deltas = deltas.filter(
        col("business_id").isNotNull() & valid_stars().isNotNull()
    )
    return valid_deltas.groupBy("business_id").agg(
        F.sum(sign).alias("n_reviews"),
        F.sum(when(is_positive(), sign).otherwise(0)).alias("n_positive"),
        F.sum((sign * col("stars")).cast(_STAR_TOTAL)).alias("stars"),
    )


def stream_review_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the reviews as incoming JSON Lines files into a deduplicated table."""
    catalog = Catalog(spark, data_dir)
    table = ReviewsStream(spark, new_folder(spark, "live"), catalog.businesses())
    replay(table.start, [catalog.reviews()], file_format="json")
    return table.read()


def stream_review_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the review updates and upsert the latest version of each review."""
    table = ReviewVersionsStream(spark, new_folder(spark, "live"))
    replay(table.start, [read_extract(spark, data_dir, "review_updates")])
    return table.read()


def stream_business_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise business ratings from the review snapshot, then replay the review updates."""
    table = BusinessRatingsStream(
        spark, new_folder(spark, "live"), Catalog(spark, data_dir).reviews()
    )
    replay(table.start, [read_extract(spark, data_dir, "review_updates")])
    return table.read()

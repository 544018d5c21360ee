"""Catalog of input tables for reports."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reviewlake.lake import tables
from reviewlake.sources import files
from reviewlake.sources.extracts import extract_path, read_extract


@dataclass(frozen=True)
class Catalog:
    """Table reader for a root directory containing either a built lake or raw Parquet extracts.

    Extracts are transformed to the lake schema on read, so reports run unchanged on both. The only
    difference is that a built lake excludes reviews with no matching business.
    """

    spark: SparkSession
    root: str

    def businesses(self) -> DataFrame:
        """Read the ``business`` table."""
        return self._open("business", tables.business_table)

    def reviews(self) -> DataFrame:
        """Read the source reviews, including duplicates, without the business name."""
        return self._open("review").drop("name")

    def users(self) -> DataFrame:
        """Read the ``user`` table."""
        return self._open("user", tables.user_table)

    def checkins(self) -> DataFrame:
        """Read the ``checkin`` table."""
        return self._open("checkin", tables.checkin_table)

    def tips(self) -> DataFrame:
        """Read the source tips, including duplicates, without ``tip_id``."""
        return self._open("tip").drop("tip_id")

    def lexicon(self) -> DataFrame:
        """Read the sentiment lexicon, which is stored as an extract alongside the lake tables."""
        return read_extract(self.spark, self.root, "sentiment_lexicon")

    def sql(self, statement: str) -> DataFrame:
        """Register the six lake tables as temporary views and run a Spark SQL statement."""
        businesses = self.businesses()
        views = {
            "business": businesses,
            "business_rest": tables.restaurant_table(businesses),
            "review": self._open(
                "review", lambda raw_df: tables.review_table(raw_df, businesses)
            ),
            "checkin": self.checkins(),
            "tip": self._open("tip", tables.tip_table),
            "user": self.users(),
        }
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return self.spark.sql(statement)

    def _open(
        self, name: str, build: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        if not files.exists(self.spark, extract_path(self.root, f"raw_{name}")):
            return self.spark.read.parquet(files.join(self.root, name))
        raw_df = read_extract(self.spark, self.root, f"raw_{name}")
        return build(raw_df) if build else raw_df

"""Parquet extracts: a folder with one ``<name>.parquet`` per source dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.sources import files, schemas

EXTRACTS = {
    "raw_business": schemas.BUSINESS,
    "raw_business_next": schemas.BUSINESS,
    "raw_review": schemas.REVIEW,
    "raw_user": schemas.USER,
    "raw_checkin": schemas.CHECKIN,
    "raw_tip": schemas.TIP,
    "review_updates": schemas.REVIEW_UPDATE,
    "download_lines": schemas.DOWNLOAD_LINE,
    "sentiment_lexicon": schemas.LEXICON,
    "business_deliveries": schemas.BUSINESS_DELIVERY,
    "erasure_requests": schemas.ERASURE_REQUEST,
}


def extract_path(data_dir: str, name: str) -> str:
    """Return the path of an extract, which may be a single file or a folder."""
    return files.join(data_dir, f"{name}.parquet")


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an extract with its declared schema."""
    return spark.read.schema(EXTRACTS[name]).parquet(extract_path(data_dir, name))


def read_extract_all_columns(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read an extract with the schema inferred from its files."""
    return spark.read.parquet(extract_path(data_dir, name))

"""Schemas of the source datasets. Declaring them avoids a schema inference pass over the data."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_COUNT = LongType()
_REAL = DoubleType()


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _all_text(*names: str) -> StructType:
    return _schema(**dict.fromkeys(names, _TEXT))


BUSINESS = _all_text(
    "business_id",
    "name",
    "address",
    "city",
    "state",
    "postal_code",
    "latitude",
    "longitude",
    "stars",
    "review_count",
    "is_open",
    "attributes",
    "categories",
    "hours",
)

BUSINESS_DELIVERY = StructType(
    [BUSINESS[0], *_schema(delivery_date=DateType()), *BUSINESS[1:]]
)

CHECKIN = _all_text("business_id", "date")

TIP = _all_text("user_id", "business_id", "text", "date", "compliment_count")

REVIEW = _schema(
    review_id=_TEXT,
    user_id=_TEXT,
    business_id=_TEXT,
    stars=_REAL,
    useful=_COUNT,
    funny=_COUNT,
    cool=_COUNT,
    text=_TEXT,
    date=_TEXT,
)

REVIEW_UPDATE = StructType(
    [*_schema(update_id=_COUNT, received_at=TimestampNTZType()), *REVIEW]
)

USER = _schema(
    user_id=_TEXT,
    name=_TEXT,
    review_count=_COUNT,
    member_since=_TEXT,
    useful=_COUNT,
    funny=_COUNT,
    cool=_COUNT,
    elite=_TEXT,
    friends=_TEXT,
    fans=_COUNT,
    average_stars=_REAL,
    compliment_cool=_COUNT,
    compliment_cute=_COUNT,
    compliment_funny=_COUNT,
    compliment_hot=_COUNT,
    compliment_list=_COUNT,
    compliment_more=_COUNT,
    compliment_note=_COUNT,
    compliment_photos=_COUNT,
    compliment_plain=_COUNT,
    compliment_profile=_COUNT,
    compliment_writer=_COUNT,
)

DOWNLOAD_LINE = _schema(file_name=_TEXT, byte_offset=_COUNT, line=_TEXT)

ERASURE_REQUEST = _schema(
    request_id=_COUNT, requested_at=TimestampNTZType(), user_id=_TEXT
)

LEXICON = _schema(word=_TEXT, score=IntegerType())

# Order matters: a downloaded file is assigned to the first dataset that appears in its name.
DATASETS = {
    "review": REVIEW,
    "user": USER,
    "business": BUSINESS,
    "checkin": CHECKIN,
    "tip": TIP,
}

# The file format of each dataset in the raw zone.
FORMATS = {
    "review": "json",
    "user": "json",
    "business": "csv",
    "checkin": "csv",
    "tip": "csv",
}

# The primary key column of each dataset that has one.
OWN_IDS = {"review": "review_id", "user": "user_id", "business": "business_id"}

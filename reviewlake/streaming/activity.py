"""Streaming activity tables: weekly check-in counts, user sessions, and tip-review pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    explode,
    floor,
    least,
    lit,
    pmod,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reviewlake.analytics.visits import get_valid_visits
from reviewlake.functions.dates import SECONDS_PER_DAY, wall_clock_seconds, exact_time
from reviewlake.functions.text import normalise_text
from reviewlake.lake.catalog import Catalog
from reviewlake.operators.timelines import merge_spans
from reviewlake.scratch import new_folder
from reviewlake.sources.keyed_table import KeyedTable
from reviewlake.streaming.runtime import ONCE, RunMode, append_to, merge_into, replay

WINDOW_DAYS = 7
SESSION_GAP_SECONDS = 30 * 60
PAIRING_SECONDS = 7 * SECONDS_PER_DAY

# Number of salt buckets per (user, business, fortnight) join key. Must be a power of two.
PAIRING_SALTS = 8


class WeeklyVisitsStream:
    """Check-in counts per state over a seven-day window that slides by one day."""

    def __init__(self, spark: SparkSession, path: str, businesses: DataFrame):
        self._states = businesses.select("b_id", normalise_text("state")).toDF(
            "business_id", "state"
        )
        schema = StructType.fromDDL("state string, window_start date, n_visits bigint")
        self._table = KeyedTable(spark, path, ["state", "window_start"], schema)

    def start(self, checkins: DataFrame, mode: RunMode = ONCE) -> StreamingQuery:
        """Start the streaming query over raw check-in lists."""
        return merge_into(checkins, self._table.path, self._count, self._merge, mode)

    def read(self) -> DataFrame:
        """Return ``(state, window_start, n_visits)`` for each window with at least one visit."""
        return self._table.read()

    def _count(self, checkins: DataFrame) -> DataFrame:
        """Count visits per state and window, pre-aggregating by day to avoid exploding every visit."""
        day = col("visit_time").cast("date").alias("day")
        window_start = date_sub("day", col("days_back")).alias("window_start")
        return (
            get_valid_visits(checkins)
            .groupBy("business_id", day)
            .count()
            .join(self._states.dropna(), "business_id")
            .groupBy("state", "day")
            .agg(F.sum("count").alias("count"))
            .withColumn("days_back", explode(lit(list(range(WINDOW_DAYS)))))
            .groupBy("state", window_start)
            .agg(F.sum("count").alias("n_visits"))
        )

    def _merge(self, counts: DataFrame, version: int) -> None:
        self._table.add(version, counts)


class UserSessionsStream:
    """Per-user sessions of reviews and tips. Late events can extend or merge sessions at any time.

    Spark's built-in session windows either drop late rows or rewrite all sessions in every batch.
    This class stores partial sessions keyed by user and day, so a batch reads and rewrites only the
    days it has events for. The few partial sessions near midnight are merged on read.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = StructType.fromDDL(
            "user_id string, day date, session_start timestamp_ntz, session_end timestamp_ntz, "
            "n_reviews bigint, n_tips bigint"
        )
        self._table = KeyedTable(spark, path, ["user_id", "day"], schema)

    def start(
        self, reviews: DataFrame, tips: DataFrame, mode: RunMode = ONCE
    ) -> StreamingQuery:
        """Start the streaming query over raw reviews and raw tips."""
        event_time = exact_time("date")
        span_cols = (
            "user_id",
            event_time.alias("session_start"),
            event_time.alias("session_end"),
        )
        events = reviews.select(
            *span_cols, lit(1).alias("n_reviews"), lit(0).alias("n_tips")
        ).union(tips.select(*span_cols, lit(0), lit(1)))
        events = events.dropna().withColumn("day", col("session_start").cast("date"))
        return merge_into(events, self._table.path, self._combine, self._merge, mode)

    def read(self) -> DataFrame:
        """Return one row per session, with its start and end times and review and tip counts."""
        partials = self._table.read().drop("day")
        start, end = (
            wall_clock_seconds(name) for name in ("session_start", "session_end")
        )
        day_seconds = lit(SECONDS_PER_DAY)
        near_midnight = (
            least(pmod(start, day_seconds), pmod(-end, day_seconds))
            <= SESSION_GAP_SECONDS
        )
        return partials.filter(~near_midnight).unionByName(
            self._combine(partials.filter(near_midnight))
        )

    @staticmethod
    def _combine(spans: DataFrame) -> DataFrame:
        """Merge spans into sessions per user, and per day if there is a ``day`` column."""
        keys = [name for name in ("user_id", "day") if name in spans.columns]
        return merge_spans(
            spans, keys, "session_start", "session_end", SESSION_GAP_SECONDS
        )

    def _merge(self, sessions: DataFrame, version: int) -> None:
        new_and_existing = sessions.unionByName(self._table.lookup(sessions))
        self._table.commit(version, self._combine(new_and_existing))


class TipPairsStream:
    """Tips joined to the same user's reviews of the same business within a week."""

    _SCHEMA = (
        "user_id string, business_id string, tip_time timestamp_ntz, tip_text string, "
        "review_id string, review_time timestamp_ntz, stars double"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def start(
        self, reviews: DataFrame, tips: DataFrame, mode: RunMode = ONCE
    ) -> StreamingQuery:
        """Start the stream-stream join of raw reviews and raw tips.

        The join key includes a two-week time bucket; each tip's range overlaps exactly two. This
        spreads a hot (user, business) key across tasks and avoids comparing rows years apart.
        Within a bucket, reviews are salted by id and tips, the smaller side, are replicated per salt.
        """
        join_keys = ["user_id", "business_id"]
        bucket_seconds = 2 * PAIRING_SECONDS
        tip_seconds = wall_clock_seconds("tip_time")
        review_seconds = wall_clock_seconds("review_time")
        # Must be non-nullable, or a batch without tips would get a different state schema and fail.
        first_bucket = coalesce(
            floor((tip_seconds - PAIRING_SECONDS) / bucket_seconds), lit(0)
        )
        event_time = exact_time("date")
        tips = (
            tips.select(
                *join_keys, event_time.alias("tip_time"), col("text").alias("tip_text")
            )
            .dropna(subset=[*join_keys, "tip_time"])
            .withColumn("fortnight", explode(array(first_bucket, first_bucket + 1)))
            .withColumn("salt", explode(lit(list(range(PAIRING_SALTS)))))
        )
        reviews = (
            reviews.select(
                *join_keys, "review_id", event_time.alias("review_time"), "stars"
            )
            .dropna(subset=[*join_keys, "review_time"])
            .withColumn("fortnight", floor(review_seconds / bucket_seconds))
            .withColumn("salt", F.hash("review_id").bitwiseAND(PAIRING_SALTS - 1))
        )
        within_window = F.abs(tip_seconds - review_seconds) <= PAIRING_SECONDS
        pairs = tips.join(reviews, [*join_keys, "fortnight", "salt"]).filter(
            within_window
        )
        return append_to(pairs.drop("fortnight", "salt"), self._path, mode)

    def read(self) -> DataFrame:
        """Return one row per matched pair of tip and review rows."""
        return self._spark.read.schema(self._SCHEMA).parquet(self._path)


def stream_weekly_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay check-ins and count them per state over a sliding seven-day window."""
    catalog = Catalog(spark, data_dir)
    table = WeeklyVisitsStream(spark, new_folder(spark, "live"), catalog.businesses())
    replay(table.start, [catalog.checkins().select("business_id", "date")])
    return table.read()


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay reviews and tips and sessionise them per user, splitting on gaps over 30 minutes."""
    catalog = Catalog(spark, data_dir)
    table = UserSessionsStream(spark, new_folder(spark, "live"))
    replay(
        table.start,
        [df.select("user_id", "date") for df in (catalog.reviews(), catalog.tips())],
    )
    return table.read()


def stream_tips_with_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay reviews and tips and join them on user and business when at most a week apart."""
    catalog = Catalog(spark, data_dir)
    table = TipPairsStream(spark, new_folder(spark, "live"))
    replay(table.start, [catalog.reviews().drop("text"), catalog.tips()])
    return table.read()

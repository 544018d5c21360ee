"""Delete user data from the lake in response to erasure requests."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    collect_set,
    explode,
    lit,
    regexp_extract,
    size,
    trim,
    when,
)

from reviewlake.functions import lists
from reviewlake.plans import builds
from reviewlake.plans.from_extracts import land_extracts
from reviewlake.scratch import new_folder, store
from reviewlake.session import run_concurrently
from reviewlake.sources import files
from reviewlake.sources.extracts import read_extract
from reviewlake.sources.formats import replace_table

NO_FRIENDS = "None"

_TABLES = ("user", "review", "tip")
_USER_ID_PATTERN = r'"user_id"\s*:\s*"([^"]*)'


def erase(spark: SparkSession, lake_root: str, requests: DataFrame) -> None:
    """Delete each requested ``user_id``'s rows and remove the id from all friend lists.

    Quarantined lines authored by these users are also deleted. Requests are idempotent and can be
    split across runs. If a run is interrupted, rerun it before any other job writes these tables.
    """
    transforms = {"user": without_users, "review": without_rows, "tip": without_rows}
    for name in files.list_names(spark, files.join(lake_root, builds.QUARANTINE)):
        transforms[files.join(builds.QUARANTINE, name.removeprefix("_next_"))] = (
            _drop_erased_lines
        )
    with store(requests.select("user_id").dropna().distinct()) as erased:

        def erase_from_table(name: str) -> None:
            _rewrite_table(
                spark,
                files.join(lake_root, name),
                partial(transforms[name], erased=erased),
            )

        run_concurrently(spark, erase_from_table, transforms)


def without_rows(rows: DataFrame, erased: DataFrame) -> DataFrame:
    """Drop rows that belong to erased users. Rows with a null ``user_id`` are retained."""
    return rows.join(erased, "user_id", "left_anti").select(rows.columns)


def without_users(users: DataFrame, erased: DataFrame) -> DataFrame:
    """Drop erased users and remove their ids from friend lists, preserving order and spacing."""
    friendships = users.select(
        "user_id", explode(lists.items("friends")).alias("friend")
    )
    matches_by_user = friendships.join(erased.toDF("friend"), "friend").groupBy(
        "user_id"
    )
    erased_friends = matches_by_user.agg(collect_set("friend").alias("_gone"))
    retained = F.filter(
        lists.pieces("friends"), lambda x: ~array_contains("_gone", trim(x))
    )
    friends = (
        when(col("_gone").isNull(), col("friends"))
        .when(size(retained) > 0, array_join(retained, lists.SEPARATOR))
        .otherwise(NO_FRIENDS)
    )
    remaining_users = without_rows(users, erased).join(
        erased_friends, "user_id", "left"
    )
    return remaining_users.withColumn("friends", friends).select(users.columns)


def _drop_erased_lines(lines: DataFrame, erased: DataFrame) -> DataFrame:
    with_user_id = lines.withColumn(
        "user_id", regexp_extract("line", _USER_ID_PATTERN, 1)
    )
    return without_rows(with_user_id, erased).drop("user_id")


def _rewrite_table(
    spark: SparkSession, path: str, edit: Callable[[DataFrame], DataFrame]
) -> None:
    """Apply ``edit`` to a table through a staging copy, so that a complete copy always exists.

    The result is written to a sibling directory and marked complete before the table is
    overwritten. If an earlier run left a completed copy, the table is restored from it first.
    """
    parent_dir, _, name = path.rpartition("/")
    staging_path = files.join(parent_dir, f"_next_{name}")
    if builds.is_finished(spark, staging_path):
        replace_table(spark.read.parquet(files.join(staging_path, "rows")), path)
    staged = replace_table(
        edit(spark.read.parquet(path)), files.join(staging_path, "rows")
    )
    builds.mark_finished(spark, staging_path)
    replace_table(staged, path)
    files.remove(spark, staging_path)


def trace_users(spark: SparkSession, lake_root: str) -> DataFrame:
    """Report each user id's presence in ``user``, friend list, and review and tip counts."""
    users, reviews, tips = (
        spark.read.parquet(files.join(lake_root, name)) for name in _TABLES
    )
    activity = reviews.select("user_id", lit(1), lit(0)).union(
        tips.select("user_id", lit(0), lit(1))
    )
    counts = activity.groupBy("user_id").sum().toDF("user_id", "n_reviews", "n_tips")
    profiles = users.select("user_id", lit(True).alias("in_user"), "friends")
    summary = profiles.join(counts, "user_id", "full")
    return summary.fillna({"in_user": False, "n_reviews": 0, "n_tips": 0})


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user, review and tip tables, apply erasure requests and report remaining users."""
    raw = land_extracts(spark, data_dir, ["business", *_TABLES])
    lake_root = new_folder(spark, "lake")

    def build_table(name: str) -> None:
        replace_table(builds.define_table(name, raw.read), files.join(lake_root, name))

    run_concurrently(spark, build_table, _TABLES)
    erase(spark, lake_root, read_extract(spark, data_dir, "erasure_requests"))
    return trace_users(spark, lake_root)

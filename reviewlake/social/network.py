"""Graph representation of users' friend lists."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
)

from reviewlake.functions.lists import items
from reviewlake.lake.catalog import Catalog
from reviewlake.operators.ranking import with_ordered_ids

# Placeholder for an empty friend list in the source data.
NO_FRIENDS = "None"


def _explode_friends(users: DataFrame) -> DataFrame:
    """Explode each friend list into one row per distinct ``friend_id``, excluding self-references."""
    exploded = users.withColumn("friend_id", explode(array_distinct(items("friends"))))
    return exploded.filter(col("friend_id") != col("user_id")).drop("friends")


@dataclass(frozen=True)
class FriendGraph:
    """Friend graph with bigint node IDs, which shuffle and compare faster than user IDs.

    ``nodes`` maps ``user_id`` to ``node`` and preserves order, so the smallest node has the smallest
    user ID. ``links`` has one directed ``(src, dst)`` edge per friend list entry that is a known user.
    """

    nodes: DataFrame
    links: DataFrame

    @classmethod
    def of(cls, users: DataFrame) -> FriendGraph:
        """Build the graph from a DataFrame with ``user_id`` and ``friends`` columns."""
        nodes = with_ordered_ids(users.select("user_id"), ["user_id"], "node")
        friend_lists = users.select("user_id", "friends").join(
            nodes.toDF("user_id", "src"), "user_id"
        )
        links = _explode_friends(friend_lists).join(
            nodes.toDF("friend_id", "dst"), "friend_id"
        )
        return cls(nodes, links.select("src", "dst"))

    def friendships(self) -> DataFrame:
        """Return deduplicated undirected edges, with ``is_mutual`` set if both users list each other."""
        endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias(
            "dst"
        )
        return self.links.groupBy(*endpoints).agg((count("*") == 2).alias("is_mutual"))


def friend_links(users: DataFrame) -> DataFrame:
    """Return one row per user and listed friend, with ``is_known`` and ``is_mutual`` flags."""
    links = _explode_friends(users.select("user_id", "friends")).filter(
        ~col("friend_id").isin("", NO_FRIENDS)
    )
    # Each pair has at most two rows, so popular users cannot skew this window.
    pair_window = Window.partitionBy(
        least("user_id", "friend_id"), greatest("user_id", "friend_id")
    )
    known_users = users.select(
        col("user_id").alias("friend_id"), lit(True).alias("is_known")
    )
    return (
        links.withColumn("is_mutual", count("*").over(pair_window) == 2)
        .join(known_users, "friend_id", "left")
        .select("user_id", "friend_id", "is_known", "is_mutual")
        .fillna(False, "is_known")
    )


def explode_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode friend lists into an edge list, flagging unknown and mutual friends."""
    return friend_links(Catalog(spark, data_dir).users())

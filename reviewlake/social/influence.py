"""User PageRank in the friend graph, and friend influence on business reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
)

from reviewlake.functions.dates import exact_time
from reviewlake.lake.catalog import Catalog
from reviewlake.operators.iteration import iterate
from reviewlake.operators.skew import SaltedTable, tiled_join
from reviewlake.scratch import materialize
from reviewlake.social.network import FriendGraph

DAMPING = 0.85

# Virtual node holding the total score of dangling nodes (no out-links). Real node IDs are never negative.
_POOL_NODE = -1


def pagerank(
    graph: FriendGraph, iterations: int, damping: float = DAMPING
) -> DataFrame:
    """Compute each user's out-degree and PageRank. Dangling node scores are redistributed uniformly."""
    links = materialize(graph.links)
    out_degrees = links.groupBy(col("src").alias("node")).agg(
        count("*").alias("n_links")
    )
    users = materialize(
        graph.nodes.join(out_degrees, "node", "left").fillna(0, "n_links")
    )
    n_users, n_dangling = users.agg(count("*"), count_if(col("n_links") == 0)).first()
    uniform_prob = 1 / max(n_users, 1)
    transitions = SaltedTable(
        materialize(_build_transitions(users, links, damping, uniform_prob)), "src"
    )
    new_score = F.sum(col("score") * col("rate") + col("base")).alias("score")

    def propagate_scores(scores: DataFrame) -> DataFrame:
        return (
            transitions.join(scores)
            .groupBy("dst")
            .agg(new_score)
            .withColumnRenamed("dst", "src")
        )

    initial_scores = users.select(
        col("node").alias("src"), lit(uniform_prob).alias("score")
    ).union(
        users.sparkSession.range(1).select(
            lit(_POOL_NODE), lit(n_dangling * uniform_prob)
        )
    )
    scores = iterate(initial_scores, propagate_scores, iterations).withColumnRenamed(
        "src", "node"
    )
    return users.join(scores, "node").select("user_id", "n_links", "score")


def _build_transitions(
    users: DataFrame, links: DataFrame, damping: float, uniform_prob: float
) -> DataFrame:
    """Build the transition table: ``dst`` receives ``rate`` times the score of ``src``, plus ``base``.

    The pool node links to every user, and each transition into a dangling node is copied to the pool.
    Each iteration therefore needs one join and one sum, with no separate global aggregation.
    """
    degrees = users.select("node", "n_links")
    link_transitions = links.join(degrees.toDF("src", "n_links"), "src").select(
        "src", "dst", (damping / col("n_links")).alias("rate"), lit(0.0).alias("base")
    )
    pool_transitions = users.select(
        lit(_POOL_NODE),
        "node",
        lit(damping * uniform_prob),
        lit((1 - damping) * uniform_prob),
    )
    destinations = array_compact(array("dst", when(col("n_links") == 0, _POOL_NODE)))
    return (
        link_transitions.union(pool_transitions)
        .join(degrees.toDF("dst", "n_links"), "dst")
        .select("src", explode(destinations).alias("dst"), "rate", "base")
        # The pool supplies the teleport term, so a zero-weight self-loop keeps it when no node is dangling.
        .union(
            users.sparkSession.range(1).select(
                *map(lit, (_POOL_NODE, _POOL_NODE, 0.0, 0.0))
            )
        )
    )


def count_followers(graph: FriendGraph, reviews: DataFrame) -> DataFrame:
    """Count each business's reviewers, and how many of them reviewed it after a friend did.

    Each friendship is expanded only by the less active user's businesses, then joined to the other
    user's reviews. This avoids join fan-out from popular businesses and prolific users.
    """
    first_reviews = materialize(
        reviews.select("user_id", "business_id", exact_time("date").alias("time"))
        .dropna()
        .groupBy("user_id", "business_id")
        .agg(F.min("time").alias("time"))
        .join(graph.nodes, "user_id")
        .select("node", "business_id", "time")
    )
    activity_key = struct(count("*").alias("n_businesses"), "node").alias("load")
    activity = materialize(first_reviews.groupBy("node").agg(activity_key))
    friendships = (
        graph.friendships()
        .join(activity.toDF("src", "a"), "src")
        .join(activity.toDF("dst", "b"), "dst")
        .select(
            least("a", "b").node.alias("node"), greatest("a", "b").node.alias("friend")
        )
    )
    is_after_friend = col("time") > col("friend_time")
    follower = when(is_after_friend, col("node")).otherwise(col("friend"))
    follower_counts = (
        tiled_join(materialize(friendships), first_reviews, ["node"])
        .join(
            first_reviews.toDF("friend", "business_id", "friend_time"),
            ["friend", "business_id"],
        )
        .filter(col("time") != col("friend_time"))
        .groupBy("business_id")
        .agg(count_distinct(follower).alias("n_after_friend"))
    )
    reviewer_counts = first_reviews.groupBy("business_id").agg(
        count("*").alias("n_reviewers")
    )
    return reviewer_counts.join(follower_counts, "business_id", "left").fillna(
        0, "n_after_friend"
    )


def user_pagerank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute each user's PageRank score in the friend graph."""
    return pagerank(FriendGraph.of(Catalog(spark, data_dir).users()), iterations)


def friend_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who reviewed each business after one of their friends did."""
    catalog = Catalog(spark, data_dir)
    return count_followers(FriendGraph.of(catalog.users()), catalog.reviews())

"""Friend suggestions based on common neighbors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from reviewlake.lake.catalog import Catalog
from reviewlake.operators.graphs import symmetrize_pairs
from reviewlake.operators.overlap import find_overlap_candidates
from reviewlake.operators.ranking import top_k_per_group
from reviewlake.scratch import materialize
from reviewlake.social.network import FriendGraph


def suggest_friends(graph: FriendGraph, k: int) -> DataFrame:
    """Return each user's top ``k`` candidates by common friends, counting only mutual friendships.

    A pair is excluded if either user already lists the other.
    """
    edges = symmetrize_pairs(materialize(graph.friendships()), "src", "dst")
    candidates = find_overlap_candidates(
        memberships=edges.filter("is_mutual").drop("is_mutual").toDF("item", "via"),
        k=k,
        excluded=edges.drop("is_mutual").toDF("item", "other"),
    )
    return (
        top_k_per_group(candidates, ["item"], [desc("n_shared"), "other"], k)
        .join(graph.nodes.toDF("user_id", "item"), "item")
        .join(graph.nodes.toDF("suggested_id", "other"), "other")
        .select("user_id", "rank", "suggested_id", col("n_shared").alias("n_common"))
    )


def friend_suggestions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Suggest up to ``k`` new friends per user, ranked by the number of common friends."""
    return suggest_friends(FriendGraph.of(Catalog(spark, data_dir).users()), k)

"""Connected components and community detection on the friend graph.

The graph is treated as undirected: two users are friends if either lists the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from reviewlake.lake.catalog import Catalog
from reviewlake.operators.graphs import symmetrize_pairs, connected_components
from reviewlake.operators.iteration import iterate
from reviewlake.operators.skew import SaltedTable
from reviewlake.scratch import materialize
from reviewlake.social.network import FriendGraph


def find_connected_components(graph: FriendGraph) -> DataFrame:
    """Return each user's connected component, identified by its smallest user id, and its size."""
    return (
        connected_components(graph.nodes, graph.links)
        .join(graph.nodes.toDF("component_id", "component"), "component")
        .select("user_id", "component_id", col("size").alias("component_size"))
    )


def propagate_labels(graph: FriendGraph, iterations: int) -> DataFrame:
    """Return each user's community and its size, using synchronous label propagation.

    In each iteration, every user adopts the most frequent label among themselves and their friends,
    breaking ties by smallest label. Counts are aggregated per label before comparison, which avoids
    collecting an adjacency list for high-degree nodes.
    """
    self_loops = graph.nodes.select(col("node").alias("src"), col("node").alias("dst"))
    edges = symmetrize_pairs(graph.friendships().drop("is_mutual"), "src", "dst")
    salted_edges = SaltedTable(materialize(edges.unionByName(self_loops)), "src")
    most_frequent_label = F.min(struct(-col("count"), "label"))["label"].alias("label")

    def update_labels(labels: DataFrame) -> DataFrame:
        label_counts = salted_edges.join(labels).groupBy("dst", "label").count()
        return (
            label_counts.groupBy("dst")
            .agg(most_frequent_label)
            .withColumnRenamed("dst", "src")
        )

    labels = iterate(self_loops.toDF("src", "label"), update_labels, iterations)
    communities = (
        labels.groupBy("label")
        .agg(count("*").alias("community_size"))
        .join(graph.nodes.toDF("community_id", "label"), "label")
    )
    return (
        labels.join(graph.nodes.toDF("user_id", "src"), "src")
        .join(materialize(communities), "label")
        .select("user_id", "community_id", "community_size")
    )


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into connected components of the friend graph, regardless of path length."""
    return find_connected_components(FriendGraph.of(Catalog(spark, data_dir).users()))


def friend_communities(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Detect communities of densely connected users in the friend graph."""
    return propagate_labels(
        FriendGraph.of(Catalog(spark, data_dir).users()), iterations
    )

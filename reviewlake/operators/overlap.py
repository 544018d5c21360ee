"""Exact top-k search by shared connections, without an all-pairs self-join on hot keys.

Items (businesses, users) are connected by a shared ``via`` key (a common reviewer or friend).
A self-join on ``via`` is fine for keys with up to a few hundred items. A *hub* is a key with more,
possibly all of them, and is handled as follows.

Each item gets a *signature*: its largest hubs, in descending order of size. All items that belong
to a given set of hubs tie on the overlap from that set, so only the few with the lowest ids can
enter any top k. Each signature therefore enumerates its subsets, adding one hub at a time, and
takes the lowest-id items of each as candidates. This cost is independent of hub size. Enumeration
stops early when a subset has so few signatures that comparing them directly is cheaper.

The cost is still quadratic for items in more hubs than a signature holds: they are paired with
every member of their smallest hubs, using a tiled join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_intersect,
    array_size,
    arrays_overlap,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
)

from reviewlake.operators.graphs import symmetrize_pairs
from reviewlake.operators.ranking import top_k_per_group
from reviewlake.operators.skew import fan_out_join, tiled_join
from reviewlake.scratch import materialize

# These thresholds only affect performance: exceeding one switches to another exact method.
HUB_SIZE = 512
SIGNATURE_SIZE = 16
COMPARISONS_PER_SUBSET = 4


def find_overlap_candidates(
    memberships: DataFrame,
    k: int,
    min_shared: int = 1,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return ``(item, other, n_shared)`` candidates that include each item's top ``k`` matches.

    ``memberships`` is a materialized table of distinct ``(item, via)``. The caller ranks the
    candidates by any metric under which one outranks another if it shares at least as much and has
    the smaller id. ``excluded`` lists the ``(item, other)`` pairs to omit, in both directions.
    """
    sizes = memberships.groupBy("via").agg(count("*").alias("size"))
    hubs = materialize(sizes.filter(col("size") > HUB_SIZE))
    if hubs.isEmpty():
        others = memberships.withColumnRenamed("item", "other")
        joined = fan_out_join(memberships, others, ["via"]).filter(
            col("item") < col("other")
        )
        pairs = joined.groupBy("item", "other").agg(count("*").alias("n_shared"))
    else:
        pairs = _pairs_with_hubs(memberships, hubs, k, min_shared, excluded)

    pairs = pairs.filter(col("n_shared") >= min_shared)
    if excluded is not None:
        pairs = pairs.join(excluded, ["item", "other"], "left_anti")
    return symmetrize_pairs(pairs, "item", "other")


def _pairs_with_hubs(
    memberships: DataFrame,
    hubs: DataFrame,
    k: int,
    min_shared: int,
    excluded: DataFrame | None,
) -> DataFrame:
    """Return candidate pairs, smaller id first, adding signature overlap to the counted overlap."""
    signatures = materialize(_build_signatures(memberships, hubs))
    counted = _pairs_outside_signatures(memberships, signatures).withColumn("n", lit(1))
    shortlisted = _shortlisted_pairs(signatures, k, min_shared, excluded).withColumn(
        "n", lit(0)
    )
    pairs = (
        counted.unionByName(shortlisted)
        .groupBy(
            least("item", "other").alias("item"),
            greatest("item", "other").alias("other"),
        )
        .agg(F.sum("n").alias("n"))
        .join(signatures, "item", "left")
        .join(signatures.toDF("other", "other_signature"), "other", "left")
    )
    overlap = coalesce(
        array_size(array_intersect("signature", "other_signature")), lit(0)
    )
    return pairs.select("item", "other", (col("n") + overlap).alias("n_shared"))


def _build_signatures(memberships: DataFrame, hubs: DataFrame) -> DataFrame:
    hub_memberships = memberships.join(hubs, "via")
    top_hubs = top_k_per_group(
        hub_memberships, ["item"], [desc("size"), "via"], SIGNATURE_SIZE
    )
    sorted_hubs = sort_array(collect_list(struct("rank", "via")))
    return top_hubs.groupBy("item").agg(sorted_hubs["via"].alias("signature"))


def _pairs_outside_signatures(
    memberships: DataFrame, signatures: DataFrame
) -> DataFrame:
    """Return one row per pair and shared ``via`` key, unless the key is in both signatures."""
    covered = coalesce(array_contains("signature", col("via")), lit(False))
    flagged = materialize(
        memberships.join(signatures, "item", "left").select(
            "item", "via", covered.alias("signed")
        )
    )
    uncovered = flagged.filter(~col("signed")).drop("signed")
    joined = tiled_join(uncovered, flagged.withColumnRenamed("item", "other"), ["via"])
    return joined.filter(col("signed") | (col("item") < col("other"))).select(
        "item", "other"
    )


def _shortlisted_pairs(
    signatures: DataFrame, k: int, min_shared: int, excluded: DataFrame | None
) -> DataFrame:
    """Return the lowest-id candidates for each item and signature overlap size."""
    items = materialize(_with_depth(signatures, k, excluded))
    (max_depth,) = items.agg(F.max("depth")).first()
    overlap = size(array_intersect("signature", "other_signature")).alias("overlap")
    candidates = find_hub_candidates(items, max_depth).select(
        "signature", overlap, "other"
    )
    eligible = candidates.filter(col("overlap") >= min_shared).distinct()
    shortlists = top_k_per_group(
        eligible, ["signature", "overlap"], ["other"], max_depth
    )
    pairs = items.select("item", "signature", _explode_ranks()).join(
        shortlists, ["signature", "rank"]
    )
    return pairs.filter(col("item") != col("other")).select("item", "other")


def find_hub_candidates(items: DataFrame, deepest: int) -> DataFrame:
    """Pair each ``signature`` with every candidate ``other`` item and that item's signature.

    ``items`` has ``item``, ``signature`` and ``depth``, the number of shortlist entries it needs.
    """
    subsets = _walk_subsets(
        items.groupBy("signature").agg(F.max("depth").alias("depth"))
    )
    top_items = top_k_per_group(items.drop("depth"), ["signature"], ["item"], deepest)
    columns = ["subset", "rank", "item", "signature"]
    members = subsets.join(top_items, "signature").select(*columns, "is_end")
    non_leaf = members.filter(~col("is_end")).drop("rank")
    ranked = members.filter("is_end").union(
        top_k_per_group(non_leaf, ["subset"], ["item"], deepest)
    )
    candidates = ranked.select(columns).toDF(
        "subset", "rank", "other", "other_signature"
    )
    probes = subsets.select("subset", "signature", _explode_ranks())
    return tiled_join(probes, materialize(candidates), ["subset", "rank"])


def _walk_subsets(signatures: DataFrame) -> DataFrame:
    """Return each signature with every ``subset`` it visits; ``is_end`` marks an early stop."""
    frontier = signatures.selectExpr(
        "*", "slice(signature, 1, 0) AS subset", "signature AS rest"
    )
    step = {
        "subset": array_append("subset", col("via")),
        "rest": F.slice("rest", col("index") + 2, SIGNATURE_SIZE),
    }
    remaining_subsets = avg(F.pow(2, size("rest")))
    is_end = (count("*") <= remaining_subsets * COMPARISONS_PER_SUBSET).alias("is_end")
    levels = []
    while not levels or not frontier.isEmpty():
        expanded = frontier.select(
            "*", posexplode("rest").alias("index", "via")
        ).withColumns(step)
        flagged = expanded.join(
            materialize(expanded.groupBy("subset").agg(is_end)), "subset"
        )
        levels.append(materialize(flagged.drop("index", "via")))
        frontier = levels[-1].filter(~col("is_end") & (size("rest") > 0)).drop("is_end")
    return reduce(DataFrame.union, levels)


def _explode_ranks() -> Column:
    return explode(sequence(lit(1), col("depth"))).alias("rank")


def _with_depth(signatures: DataFrame, k: int, excluded: DataFrame | None) -> DataFrame:
    """Add ``depth``, the shortlist length an item needs: ``k`` plus itself and its exclusions."""
    if excluded is None:
        return signatures.withColumn("depth", lit(k + 1))
    exclusion_counts = (
        excluded.join(signatures, "item")
        .join(signatures.toDF("other", "other_signature"), "other")
        .filter(arrays_overlap("signature", "other_signature"))
        .groupBy("item")
        .count()
    )
    depth = (coalesce("count", lit(0)) + k + 1).cast("int").alias("depth")
    return signatures.join(exclusion_counts, "item", "left").select(
        "item", "signature", depth
    )

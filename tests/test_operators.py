"""Compare distributed operators with plain Python, lowering thresholds to cover every branch."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    explode,
    greatest,
    lit,
    spark_partition_id,
)

from reviewlake.operators import copies, graphs, overlap, proximity, ranking, skew
from reviewlake.operators.iteration import iterate
from reviewlake.operators.timelines import as_of_join, merge_spans
from reviewlake.session import overridden, create_local_dataframe
from tests.support import get_final_plan, sort_rows, collect_sorted_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("k", [0, 3, 500])
def test_top_k_ranks_start_at_one_inside_larger_plan(spark, k):
    with overridden(spark, NO_COALESCE_CONF):
        top_df = ranking.top_k(spark.range(100, numPartitions=5), [desc("id")], k)
        actual = collect_sorted_rows(top_df.union(top_df).where("id != 98"))
    assert actual == sorted([(n + 1, 99 - n) for n in range(min(k, 100)) if n != 1] * 2)


def test_rank_all_numbers_rows_across_partitions(spark):
    values = random.Random(0).sample(range(10_000), 500)
    df = create_local_dataframe(
        spark, [(value,) for value in [*values, None]], "value int"
    )
    with overridden(spark, NO_COALESCE_CONF):
        actual = collect_sorted_rows(ranking.rank_all(df, [desc_nulls_last("value")]))
    assert actual == list(enumerate([*sorted(values, reverse=True), None], start=1))


@pytest.mark.parametrize("k", [3, ranking.MAX_WINDOW_K + 1])
def test_top_k_per_group_for_small_and_large_k(spark, k):
    sizes = {"hot": 3000, "small": 2}
    rows = [
        (group, n * 7) for group, size in sizes.items() for n in reversed(range(size))
    ]
    df = create_local_dataframe(spark, rows, "group string, value int")
    with overridden(spark, NO_COALESCE_CONF):
        actual = collect_sorted_rows(
            ranking.top_k_per_group(df, ["group"], ["value"], k)
        )
    assert actual == [
        (group, n + 1, n * 7) for group in sizes for n in range(min(sizes[group], k))
    ]


def test_largest_window_k_applies_partial_limit_before_shuffle(spark):
    df = spark.range(2 * ranking.MAX_WINDOW_K).withColumn("group", col("id") > 3)
    top_df = ranking.top_k_per_group(df, ["group"], ["id"], ranking.MAX_WINDOW_K - 1)
    assert ", Partial" in get_final_plan(top_df)


def test_salted_join_distributes_hot_key_and_matches_plain_join(spark, monkeypatch):
    monkeypatch.setattr(skew, "MIN_SHARD_ROWS", 10)
    skewed_df = spark.range(3000).withColumn("key", greatest(col("id") - 2000, lit(0)))
    lookup_df = spark.range(900).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )
    with overridden(
        spark, NO_COALESCE_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined_df = skew.SaltedTable(skewed_df, "key").join(lookup_df)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            skewed_df.join(lookup_df, "key")
        )
        partition_sizes = Counter(
            collect_sorted_rows(joined_df.select(spark_partition_id()))
        )
    assert max(partition_sizes.values()) < 1500


def test_tiled_join_distributes_hot_key_and_preserves_duplicates(spark, monkeypatch):
    monkeypatch.setattr(skew, "TILE_ROWS", 8)
    rows = [("hot", n) for n in range(60)] + [("hot", 0), ("rare", 1), (None, 2)]
    left_df = create_local_dataframe(spark, rows, "key string, a int")
    right_df = create_local_dataframe(
        spark, [*rows[10:], ("alone", 3)], "key string, b int"
    )
    joined_df = skew.tiled_join(left_df, right_df, ["key"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    partition_sizes = Counter(
        collect_sorted_rows(joined_df.select(spark_partition_id()))
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


@pytest.mark.parametrize("times", [0, 3, 7])
def test_iterate_runs_requested_number_of_steps(spark, times):
    result_df = iterate(
        spark.range(1), lambda df: df.selectExpr("id + 1 id"), times, steps_per_plan=3
    )
    assert collect_sorted_rows(result_df) == [(times,)]


def test_connected_components_converges_in_few_iterations_on_long_chain(
    spark, monkeypatch
):
    chain = random.Random(0).sample(range(3000), 3000)
    star = [(4000, leaf) for leaf in range(3500, 4500)]
    edges = [*zip(chain, chain[1:]), *star, (5001, 5000), (5000, 5001), (5002, 5002)]
    components = [range(3000), range(3500, 4500), [5000, 5001], [5002], [5003]]
    nodes_df = create_local_dataframe(
        spark, [(node,) for nodes in components for node in nodes], "node bigint"
    )

    seeds = []
    original_choose_leaders = graphs._choose_leaders
    monkeypatch.setattr(
        graphs,
        "_choose_leaders",
        lambda df, seed: seeds.append(seed) or original_choose_leaders(df, seed),
    )
    result_df = graphs.connected_components(
        nodes_df, create_local_dataframe(spark, edges, "src long, dst long")
    )
    assert collect_sorted_rows(result_df) == [
        (node, min(nodes), len(nodes)) for nodes in components for node in nodes
    ]
    assert len(seeds) <= 8


def brute_force_top_partners(
    vias_by_item: dict[int, set], k: int, min_shared: int, excluded: set
) -> list[tuple]:
    top_partners = []
    for item, vias in vias_by_item.items():
        candidates = [
            other
            for other in vias_by_item
            if other != item and (item, other) not in excluded
        ]
        ranked = sorted(
            (-len(vias & vias_by_item[other]), other) for other in candidates
        )[:k]
        top_partners += [(item, other, -n) for n, other in ranked if -n >= min_shared]
    return sorted(top_partners)


@pytest.mark.parametrize(
    ("hub_size", "signature_size", "min_shared"),
    [(999, 16, 1), (10, 16, 1), (10, 2, 2), (1, 4, 1)],
)
def test_overlap_candidates_contain_exact_top_k(
    spark, monkeypatch, hub_size, signature_size, min_shared
):
    monkeypatch.setattr(overlap, "HUB_SIZE", hub_size)
    monkeypatch.setattr(overlap, "SIGNATURE_SIZE", signature_size)
    rng = random.Random(hub_size + signature_size)
    vias_by_item = {
        item: {via for via in range(40) if rng.random() < 0.8 / (via + 1)}
        for item in range(150)
    }
    vias_by_item[77] = set(range(40))
    directed_exclusions = [(a, b) for a in range(150) for b in rng.sample(range(20), 4)]
    directed_exclusions += [(100, other) for other in range(140)]
    excluded = {pair for a, b in directed_exclusions for pair in ((a, b), (b, a))}

    memberships = [(item, via) for item, vias in vias_by_item.items() for via in vias]
    candidates_df = overlap.find_overlap_candidates(
        create_local_dataframe(spark, memberships, "item bigint, via bigint"),
        k=4,
        min_shared=min_shared,
        excluded=create_local_dataframe(
            spark, list(excluded), "item bigint, other bigint"
        ),
    )
    top_df = ranking.top_k_per_group(
        candidates_df, ["item"], [desc("n_shared"), "other"], 4
    )
    assert collect_sorted_rows(top_df.drop("rank")) == brute_force_top_partners(
        vias_by_item, 4, min_shared, excluded
    )


def test_hubs_yield_a_linear_number_of_candidates(spark):
    n_items = 30_000
    memberships_df = spark.range(n_items).select("id", explode(lit([0, 1, 2])))
    candidates_df = overlap.find_overlap_candidates(
        memberships_df.toDF("item", "via"), k=5
    )
    n_candidates, min_shared = candidates_df.agg(
        F.count("*"), F.min("n_shared")
    ).first()
    assert n_candidates <= 12 * n_items and min_shared == 3


def test_overlapping_hubs_avoid_quadratic_candidate_growth(spark, monkeypatch):
    monkeypatch.setattr(overlap, "HUB_SIZE", 20)
    rng = random.Random(0)
    vias_by_item = {item: set(rng.sample(range(50), 3)) for item in range(12_000)}

    def count_candidates(n_items: int) -> int:
        rows = [(item, sorted(vias_by_item[item]), 5) for item in range(n_items)]
        items_df = create_local_dataframe(
            spark, rows, "item bigint, signature array<bigint>, depth int"
        )
        return overlap.find_hub_candidates(items_df, deepest=5).count()

    n_hub_pairs = 50 * (12_000 * 3 / 50) ** 2
    assert count_candidates(12_000) < min(n_hub_pairs / 50, 4 * count_candidates(3000))

    subset = {item: vias_by_item[item] for item in range(1200)}
    rows = [(item, via) for item, vias in subset.items() for via in vias]
    candidates_df = overlap.find_overlap_candidates(
        create_local_dataframe(spark, rows, "item bigint, via bigint"), 4
    )
    top_df = ranking.top_k_per_group(
        candidates_df, ["item"], [desc("n_shared"), "other"], 4
    )
    assert collect_sorted_rows(top_df.drop("rank")) == brute_force_top_partners(
        subset, 4, 1, set()
    )


def test_find_neighborhoods_covers_dense_area_without_enumerating_all_pairs(spark):
    n_sites, rng = 6000, random.Random(0)
    rows = [
        (48 + rng.random() / 1000, 11 + rng.random() / 1000, 1) for _ in range(n_sites)
    ]
    sites_df = create_local_dataframe(
        spark, rows, "latitude double, longitude double, weight bigint"
    )
    site_stats = (
        proximity.find_neighborhoods(sites_df, 500)
        .groupBy("latitude", "longitude")
        .agg(F.sum("other.weight").alias("covered"), F.count("*").alias("n_rows"))
        .toPandas()
    )
    assert list(site_stats.covered) == [n_sites] * n_sites
    assert site_stats.n_rows.sum() < n_sites**2 / 20


def test_duplicates_are_numbered_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(copies, "CHUNK_ROWS", 4)
    counts = {"once": 1, "four": 4, "five": 5, "": 8, None: 13}
    df = create_local_dataframe(
        spark, [(value,) for value in Counter(counts).elements()], "value string"
    )
    expected = [(value, n + 1) for value, count in counts.items() for n in range(count)]
    assert collect_sorted_rows(copies.number_duplicates(df, "n")) == sort_rows(expected)


def test_as_of_join_looks_back_across_days_and_breaks_ties(spark):
    noon = datetime(2020, 1, 5, 12)
    hour = timedelta(hours=1)
    old_time = noon - 999 * hour
    events = [
        ("a", old_time, "old"),
        ("a", noon, "y"),
        ("a", noon, "x"),
        (None, noon, "z"),
    ]
    expected = [
        *[
            ("a", old_time - hour, None),
            ("a", noon - hour, "old"),
            ("a", noon + 99 * hour, "x"),
        ],
        *[("a", noon, "x"), ("a", noon, "x"), ("a", None, None), (None, noon, None)],
        ("b", noon, None),
    ]
    probes_df = create_local_dataframe(
        spark, expected, "key string, time timestamp_ntz"
    )
    events = create_local_dataframe(
        spark, events, "key string, time timestamp_ntz, id string"
    )
    joined_df = as_of_join(probes_df, events, ["key"], "time")
    assert collect_sorted_rows(
        joined_df.select("key", "time", "prior.id")
    ) == sort_rows(expected)


def test_merge_spans_combines_nested_spans_and_spans_within_gap(spark):
    def make_spans(*rows: tuple[int, int, int]) -> list[tuple]:
        origin = datetime(2018, 3, 11, 2)
        second = timedelta(seconds=1)
        return [
            ("a", origin + start * second, origin + end * second, n)
            for start, end, n in rows
        ]

    spans = make_spans(
        (0, 500, 1), (100, 100, 1), (300, 300, 1), (560, 560, 2), (621, 621, 1)
    )
    df = create_local_dataframe(
        spark, spans, "key string, start timestamp_ntz, end timestamp_ntz, n long"
    )
    merged_df = merge_spans(df, ["key"], "start", "end", gap_seconds=60)
    assert collect_sorted_rows(merged_df) == make_spans((0, 560, 5), (621, 621, 1))

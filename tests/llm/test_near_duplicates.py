from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reviewlake.llm import components, near_duplicates
from reviewlake.llm.minhash import MinHash, min_matches
from reviewlake.session import overridden, create_local_dataframe
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_document,
    create_documents_df,
    tokenize_lowercase,
    make_documents,
    generate_text,
)


def brute_force_near_duplicates(
    rows: list[dict], shingle_size: int, threshold_pct: int
) -> dict:
    shingles = {}
    for row in rows:
        tokens = tokenize_lowercase(row["text"])
        starts = range(max(len(tokens) - shingle_size + 1, min(len(tokens), 1)))
        shingles[row["doc_id"]] = {tuple(tokens[i : i + shingle_size]) for i in starts}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {
        i: (len(shingles[i]), min(groups[i]), i == min(groups[i])) for i in shingles
    }


def edited(text: str, n_edits: int, rng: random.Random) -> str:
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{rng.random()}"
    return " ".join(tokens)


def summary(df) -> dict:
    return {
        i: (row.n_shingles, row.component_id, row.kept)
        for i, row in collect_by_id(df).items()
    }


def test_components_match_brute_force(spark, tiny_dir, tmp_path):
    token_ranges = [range(22), range(19), range(100, 122), range(100, 118)]
    boundary_texts = [" ".join(map(str, token_range)) for token_range in token_ranges]
    edge_cases = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two  words",
        "ÜNÏ",
        "ünï",
        EDGE_CASE_TEXTS[-1] + " more",
    ]
    rows = corpus.read_rows(tiny_dir) + make_documents(
        [*edge_cases, *boundary_texts], 1000
    )
    result_df = near_duplicates.duplicate_components(
        spark, corpus.write_corpus(tmp_path, rows)
    )
    assert summary(result_df) == brute_force_near_duplicates(rows, 3, 85)


def test_groups_dense_clusters_and_chains_across_blocks(spark):
    rng = random.Random(0)
    cluster = [
        edited(generate_text(1, 200), rng.randint(1, 4), rng) for _ in range(150)
    ]
    chain = [generate_text(2, 200)]
    while len(chain) < 60:
        chain.append(edited(chain[-1], 3, rng))
    shared_prefix_texts = [
        generate_text(3, 120) + " " + generate_text(seed, 40) for seed in range(10, 50)
    ]
    texts = cluster + chain + shared_prefix_texts + cluster[:1] * 50
    rng.shuffle(texts)
    rows = make_documents(texts)
    result_df = near_duplicates.near_duplicate_groups(
        create_documents_df(spark, rows), block_size=12
    )
    assert summary(result_df) == brute_force_near_duplicates(rows, 5, 80)


@pytest.mark.parametrize("limit", [0, 1000])
def test_connected_components_match_in_single_task_and_distributed_modes(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(components, "MAX_TASK_LINKS", limit)
    chain = random.Random(0).sample(range(60), 60)
    edges_df = create_local_dataframe(
        spark, [*zip(chain, chain[1:]), (71, 70), (71, 70)], "src long, dst long"
    )
    labels = dict(components.find_connected_components(edges_df).collect())
    assert labels == dict.fromkeys(chain, 0) | {70: 70, 71: 70}


def test_small_graph_is_contracted_in_multiple_tasks(spark, monkeypatch):
    original_components = components.connected_components
    captured_edges = []

    def capture_edges(nodes, edges):
        captured_edges.append(edges)
        return original_components(nodes, edges)

    monkeypatch.setattr(components, "connected_components", capture_edges)
    edges_df = spark.range(1600, numPartitions=4).selectExpr(
        "id div 40 AS src", "id % 40 AS dst"
    )
    with overridden(spark, {"spark.sql.files.minPartitionNum": "4"}):
        assert dict(
            components.find_connected_components(edges_df).collect()
        ) == dict.fromkeys(range(40), 0)
    (contracted_df,) = captured_edges
    assert (len(contracted_df.inputFiles()), contracted_df.count()) == (4, 4 * 40)


@pytest.mark.parametrize("n_hashes", [32, 256])
def test_pruning_bound_matches_posterior_tail_probability(n_hashes):
    rates = np.linspace(0, 1, 200_001)

    def tail_probability(matches: int) -> float:
        density = rates**matches * (1 - rates) ** (n_hashes - matches)
        return density[rates >= 0.8 + 0.2 / 256].sum() / density.sum()

    required_matches = min_matches(n_hashes, 0.8, 1e-6)
    assert (
        tail_probability(required_matches - 1)
        < 1e-6
        <= tail_probability(required_matches)
    )


def test_signatures_prune_a_dissimilar_candidate():
    minhash = MinHash(3, 0.85, 1e-6)
    text = generate_text(1, 300)
    texts = [text, text + " more", text[: len(text) // 2]]
    batch = pa.record_batch({"doc_id": [0, 1, 2], "row_hash": [0, 1, 2], "text": texts})
    candidates = [
        {
            "tile": 0,
            "side": i,
            "node": i,
            "label": i,
            "bands": [7],
            "signature": sketch[-1],
        }
        for i, sketch in enumerate(minhash.sketch([batch]))
    ]
    retained = minhash.screen([pa.RecordBatch.from_pylist(candidates)])
    assert [node for _, node, *_ in retained] == [0, 1]


def test_handles_edge_case_inputs(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [make_document(5, text)] * 2 + [
        make_document(6, text + " more"),
        make_document(6, other_text),
    ]
    rows += [make_document(None, text), make_document(7, None), make_document(8, None)]
    docs_df = corpus.add_conflicting_columns(
        create_documents_df(spark, rows), "kept", "row_hash", "node"
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    texts = {doc_id: row.text for doc_id, row in collect_by_id(deduplicated_df).items()}
    assert texts == {5: text, 6: other_text, None: text, 7: None, 8: None}
    assert (
        near_duplicates.near_duplicate_groups(create_documents_df(spark, [])).count()
        == 0
    )

from __future__ import annotations

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from reviewlake.llm import mixing
from reviewlake.session import overridden
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_document,
    create_documents_df,
    make_documents,
    words,
)


def brute_force_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[index % 3] for index, name in enumerate(sources)}
    capped = {}
    while True:
        remaining = Fraction(3, 2) * sum(sizes.values()) - sum(capped.values())
        uncapped = [name for name in sources if name not in capped]
        targets = {
            name: remaining * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        newly_capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if targets[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def make_traceable_documents(n_docs: int) -> list[dict]:
    """Build documents in which each word encodes its document id and position."""
    return [
        make_document(
            i,
            " ".join(f"{i}:{j}" for j in range(i % 90 + 1)) + "\n",
            source="aab"[i % 3],
        )
        for i in range(n_docs)
    ]


def test_each_source_meets_target_word_count(spark, sample_dir, tmp_path):
    rows = corpus.read_rows(sample_dir) + make_documents(EDGE_CASE_TEXTS, 5000)
    rows += [make_document(6000, "", source="Z"), make_document(6001, "x", source="é")]
    result = mixing.source_mix(spark, corpus.write_corpus(tmp_path, rows))
    usage_by_id = collect_by_id(result)
    sizes = Counter()
    sampled_words = Counter()
    for row in rows:
        sizes[row["source"]] += len(words(row["text"]))
        sampled_words[row["source"]] += usage_by_id[row["doc_id"]].taken
    targets = brute_force_targets(sizes)
    for row in rows:
        actual = usage_by_id[row["doc_id"]]
        source = row["source"]
        assert (actual.size, actual.source_size) == (
            len(words(row["text"])),
            sizes[source],
        )
        assert actual.target == pytest.approx(float(targets[source]))
        assert abs(sampled_words[source] - targets[source]) <= 0.5
        epochs = actual.target / max(actual.source_size, 1)
        assert (
            np.floor(epochs) * actual.size
            <= actual.taken
            <= np.ceil(epochs) * actual.size
        )
    assert "Python" not in corpus.get_executed_plan(result)


def test_blocks_and_excerpts_match_planned_usage(spark):
    rows = make_traceable_documents(300)
    mix = mixing.mix_sources(
        create_documents_df(spark, rows),
        {"a": 1, "b": 1},
        block_words=8,
        shard_blocks=40,
    )
    blocks = mix.blocks().collect()
    excerpts = mix.excerpts().collect()
    block_word_counts = Counter(
        word for block in blocks for text in block.texts for word in words(text)
    )
    assert block_word_counts == Counter(
        word for row in excerpts for word in words(row.text)
    )
    words_per_doc = Counter(
        int(word.split(":")[0]) for word in block_word_counts.elements()
    )
    assert words_per_doc == Counter(
        {i: row.taken for i, row in collect_by_id(mix.usage()).items()}
    )
    assert all(row.text in rows[row.doc_id]["text"] for row in excerpts)
    assert sum(len(words(" ".join(block.texts))) != 8 for block in blocks) <= 3

    assert sorted(block.shard * 40 + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    counts_by_shard = Counter(block.shard for block in blocks if block.source == "a")
    full_shard_counts = [counts_by_shard[shard] for shard in range(len(blocks) // 40)]
    assert np.var(full_shard_counts) == pytest.approx(40 * 0.5 * 0.5, rel=0.5)


def test_mix_depends_on_seed_but_not_partitioning(spark):
    def collect_pieces(docs, seed: int) -> list:
        mix = mixing.mix_sources(docs, [1, 2], 0.5, block_words=16, seed=seed)
        return sorted(mix.pieces.collect())

    docs = create_documents_df(spark, make_traceable_documents(100))
    with overridden(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_pieces = collect_pieces(docs.repartition(5), seed=0)
    assert (
        collect_pieces(docs, seed=0)
        == repartitioned_pieces
        != collect_pieces(docs, seed=1)
    )


def test_permute_index_is_a_permutation_for_any_size(spark):
    indices = spark.range(1, 70).select("id", explode(sequence(lit(0), col("id") - 1)))
    permuted = indices.select(
        "*", mixing.permute_index(indices["col"], indices["id"], indices["id"])
    ).collect()
    assert sorted((size, new_index) for size, _, new_index in permuted) == sorted(
        row[:2] for row in permuted
    )
    assert sum(index == new_index for _, index, new_index in permuted) < 120


def test_handles_edge_cases_and_empty_input(spark):
    rows = [make_document(None, "a b")] * 2 + [
        make_document(None, "c"),
        make_document(1, "d", source="unlisted"),
    ]
    docs = corpus.add_conflicting_columns(
        create_documents_df(spark, rows), "size", "start", "excerpt"
    )
    mixed = mixing.mix_sources(docs, {None: 1}, scale=9).excerpts()
    assert mixed.columns == docs.columns
    assert sorted((row.text, row.size) for row in mixed.collect()) == sorted(
        [("a b", "mine"), ("c", "mine")] * 2
    )
    assert mixing.mix_sources(create_documents_df(spark, []), [1]).usage().count() == 0

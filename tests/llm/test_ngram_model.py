from __future__ import annotations

import math
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from reviewlake.llm import ngram_model, tasks
from reviewlake.llm.ngram_trie import STEPS_PER_DECADE, EliasFano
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

END_TOKEN = None


class ReferenceNgramModel:
    """Dictionary-based reference implementation of the n-gram model."""

    def __init__(self, texts: list, order: int = 3, concentration: float = 16.0):
        self.order = order
        self.concentration = concentration
        self.counts = Counter()
        for text in texts:
            tokens = (END_TOKEN, *tokenize_lowercase(text), END_TOKEN)
            for start in range(len(tokens) - 1):
                self.counts.update(
                    {tokens[start : start + n + 1] for n in range(order)}
                )
        unigram_counts = [n for ngram, n in self.counts.items() if len(ngram) == 1]
        self.n_tokens = sum(unigram_counts)
        self.n_words = len(unigram_counts)

    def probability(self, context: tuple, word, quantise=lambda p: p) -> float:
        p = (self.counts[word,] + 1) / (self.n_tokens + self.n_words + 1)
        for n in range(1, len(context) + 1):
            if context_count := self.counts[context[-n:]]:
                prior = self.concentration * context_count**0.5
                discounted_prob = self.counts[(*context[-n:], word)] / (
                    context_count + prior
                )
                p = (discounted_prob and quantise(discounted_prob)) + quantise(
                    prior / (context_count + prior)
                ) * p
        return p

    def scores(self, text: str | None) -> tuple:
        def quantise(p: float) -> float:
            return 10 ** (round(math.log10(p) * STEPS_PER_DECADE) / STEPS_PER_DECADE)

        tokens = (END_TOKEN, *tokenize_lowercase(text), END_TOKEN)
        ngrams = [
            (tokens[max(i - self.order + 1, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]
        return (
            len(ngrams),
            sum(self.counts[word,] > 0 for _, word in ngrams),
            sum(math.log10(self.probability((), word)) for _, word in ngrams),
            sum(
                math.log10(min(self.probability(*ngram, quantise), 1))
                for ngram in ngrams
            ),
        )


@pytest.mark.parametrize("largest", [1, 40, 10**6, 2**64])
@pytest.mark.parametrize("length", [0, 1, 3000])
def test_elias_fano_round_trip_and_successors(length, largest):
    rng = np.random.default_rng(length)
    values = np.sort(rng.integers(largest, size=length, dtype=np.uint64))
    sequence = EliasFano(iter(EliasFano.encode(values)))
    assert np.array_equal(sequence[np.arange(length)], values)
    targets = np.concatenate(
        [values, values + 1, np.array([0, 7, 2**64 - 1], np.uint64)]
    )
    indices, is_match = sequence.successor(targets)
    assert np.array_equal(indices, np.searchsorted(values, targets))
    assert np.array_equal(is_match, np.isin(targets, values))
    bits = 8 * sum(section.nbytes for section in EliasFano.encode(values))
    assert bits <= length * (3 + max(math.log2(largest / max(length, 1)), 0)) + 512


def test_scores_match_reference_model_fitted_on_training_fold(
    spark, tiny_dir, tmp_path
):
    rows = corpus.read_rows(tiny_dir) + make_documents(EDGE_CASE_TEXTS, 1000)
    held_out = {
        r["doc_id"]: zlib.crc32(str(r["doc_id"]).encode()) % 7 == 2 for r in rows
    }
    reference = ReferenceNgramModel(
        [row["text"] for row in rows if not held_out[row["doc_id"]]]
    )
    results = collect_by_id(
        ngram_model.document_likelihoods(spark, corpus.write_corpus(tmp_path, rows))
    )
    assert len(results) == len(rows)
    for row in rows:
        actual = results[row["doc_id"]]
        assert (actual.held_out, actual.train_tokens) == (
            held_out[actual.doc_id],
            reference.n_tokens,
        )
        scores = actual.n_tokens, actual.n_known, actual.base_score, actual.score
        assert scores == pytest.approx(reference.scores(row["text"]), rel=1e-9)
    held_out_rows = [row for row in results.values() if row.held_out]
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )


@pytest.mark.parametrize("order", [2, 4])
def test_frequent_word_does_not_skew_shards(spark, tmp_path, order):
    texts = [generate_text(seed, 200, 900).replace(" ", " very ") for seed in range(40)]
    docs_df = create_documents_df(spark, make_documents(texts))
    train_df = docs_df.filter("doc_id < 30")
    model = ngram_model.train(train_df, order, shard_tokens=1000, folder=str(tmp_path))
    sizes = [path.stat().st_size for path in Path(tmp_path).glob("*.trie")]
    assert len(sizes) == model.n_shards > 10 and max(sizes) < 3 * np.mean(sizes)
    reference = ReferenceNgramModel(texts[:30], order)
    for doc_id, row in collect_by_id(
        ngram_model.score(docs_df, model, waves=1)
    ).items():
        assert row[1:] == pytest.approx(reference.scores(texts[doc_id]), rel=1e-9)


def test_smoothed_probabilities_sum_to_one():
    reference = ReferenceNgramModel(["a b c a b", "b c", ""])
    for context in [(END_TOKEN,), ("a", "b"), ("c", "c"), ("x", "y")]:
        total = sum(
            reference.probability(context, word)
            for word in ["a", "b", "c", END_TOKEN, "unknown"]
        )
        assert total == pytest.approx(1)


def test_handles_edge_case_inputs(spark):
    rows = [
        make_document(None, "a b"),
        make_document(None, "a b"),
        make_document(1, None),
    ]
    docs_df = corpus.add_conflicting_columns(
        create_documents_df(spark, rows), "score", "shard", "block"
    )
    model = ngram_model.train(docs_df)
    reference = ReferenceNgramModel([row["text"] for row in rows])
    results = sorted(
        ngram_model.score(docs_df, model, waves=1).collect(), key=lambda r: -r.n_tokens
    )
    for actual, row in zip(results, rows, strict=True):
        assert actual.doc_id == row["doc_id"] and actual[1:] == pytest.approx(
            reference.scores(row["text"])
        )
    assert (
        ngram_model.score(create_documents_df(spark, []), model, waves=1).count() == 0
    )
    empty_model_scores_df = ngram_model.score(
        docs_df, ngram_model.train(create_documents_df(spark, [])), waves=1
    )
    assert {
        (row.n_known, row.base_score, row.score)
        for row in empty_model_scores_df.collect()
    } == {(0, 0, 0)}


@pytest.mark.parametrize("dtype", [np.uint32, np.uint64])
def test_hash_to_rank_mapping_is_bijective(dtype):
    # Two frequent words have colliding hashes, and both frequent and rare words hash into the rank range.
    ranked_hashes = np.array([900, 2, 900, 0, np.iinfo(dtype).max, 77], dtype)
    hashes = np.union1d(np.arange(1000, dtype=dtype), ranked_hashes)
    assert ngram_model._hashes_to_ranks(ranked_hashes, ranked_hashes).tolist() == [
        0,
        1,
        0,
        2,
        3,
        4,
    ]
    assert np.array_equal(
        np.sort(ngram_model._hashes_to_ranks(hashes, ranked_hashes)), hashes
    )


def test_scores_do_not_depend_on_which_words_are_ranked(spark, monkeypatch):
    rows = make_documents(
        [*EDGE_CASE_TEXTS, *(generate_text(seed, 200, 900) for seed in range(20))]
    )
    docs_df = create_documents_df(
        spark,
        [*rows, *rows[-3:], make_document(None, "a b"), make_document(None, None)],
    )
    results = []
    for n_ranked in (1, 100, ngram_model.RANKED_WORDS):
        monkeypatch.setattr(ngram_model, "RANKED_WORDS", n_ranked)
        model = ngram_model.train(docs_df.filter("doc_id % 4 > 0"), shard_tokens=2000)
        assert len(model.ranked_words) <= max(n_ranked, len(model.spread_words))
        results.append(Counter(ngram_model.score(docs_df, model, waves=1).collect()))
    assert (
        results[0] == results[1] == results[2] and results[0].total() == len(rows) + 5
    )


@pytest.fixture(scope="module")
def long_docs(spark):
    return create_documents_df(
        spark, make_documents([generate_text(seed, 4000, 900) for seed in range(50)])
    ).coalesce(1)


@pytest.fixture
def shuffled_bytes(monkeypatch) -> list[int]:
    """Record the size in bytes of each DataFrame shuffled by shard or block."""
    original_grouped, sizes = tasks.grouped, []

    def measure_and_group(df, key):
        sizes.append(df.toArrow().nbytes)
        return original_grouped(df, key)

    monkeypatch.setattr(tasks, "grouped", measure_and_group)
    return sizes


def test_training_shuffle_encodes_frequent_words_compactly(long_docs, shuffled_bytes):
    model = ngram_model.train(long_docs)
    assert shuffled_bytes[-1] / model.n_tokens < 3.5


def test_scoring_shuffle_omits_data_derivable_within_block(long_docs, shuffled_bytes):
    model = ngram_model.train(long_docs, shard_tokens=10_000)
    ngram_model.score(long_docs, model, waves=1)
    assert shuffled_bytes[-1] / model.n_tokens < 3.5

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit, transform

from reviewlake.llm import quality
from reviewlake.llm.quality import Rule
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_document,
    create_documents_df,
    make_documents,
    generate_text,
    words,
)


def brute_force_quality_metrics(text: str | None) -> tuple:
    tokens = words(text)
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def test_counts_match_brute_force(spark, tiny_dir, tmp_path):
    repetitive_texts = [
        generate_text(seed, 5 + seed * 3, vocabulary=2) for seed in range(40)
    ]
    boundary_texts = ["a b c d e " * 2 + " ".join(map(str, range(n))) for n in (39, 40)]
    rows = corpus.read_rows(tiny_dir) + make_documents(
        [*EDGE_CASE_TEXTS, *repetitive_texts, *boundary_texts], 1000
    )
    results = collect_by_id(
        quality.document_quality(spark, corpus.write_corpus(tmp_path, rows))
    )
    assert {i: row[1:7] for i, row in results.items()} == {
        row["doc_id"]: brute_force_quality_metrics(row["text"]) for row in rows
    }
    assert not any(row.kept and row.base_failed for row in results.values())


def test_repeat_counts_are_exact_when_all_fingerprints_collide(spark, monkeypatch):
    original_fingerprints = quality._fingerprints
    monkeypatch.setattr(
        quality,
        "_fingerprints",
        lambda tokens: transform(original_fingerprints(tokens), lambda _: lit(0)),
    )
    texts = [generate_text(seed, seed * 4, vocabulary=2) for seed in range(20)] + [
        generate_text(1, 100)
    ]
    results = collect_by_id(
        quality.apply_rules(create_documents_df(spark, make_documents(texts)))
    )
    for doc_id, text in enumerate(texts):
        assert results[doc_id].n_repeat_words == brute_force_quality_metrics(text)[4]


def test_low_quality_texts_fail_expected_rules(spark):
    clean_text = generate_text(1, 200)
    lines = [generate_text(seed, 12) for seed in range(12)]
    low_quality_texts = {
        "symbol_ratio": clean_text.replace(" ", " | "),
        "capital_ratio": clean_text.upper(),
        "stop_word_ratio": re.sub(r"\b(the|of)\b", "wxyz", clean_text),
        "mean_word_length": " ".join(word * 5 for word in words(clean_text)),
        "non_letter_ratio": " ".join(map(str, range(1000, 1200))),
        "doubled_word_ratio": " ".join(f"{word} {word}" for word in words(clean_text)),
        "duplicate_line_ratio": clean_text + "\nhome" * 5,
        "bullet_line_ratio": "\n".join(f"- {line}" for line in lines),
        "ellipsis_line_ratio": "...\n".join(lines),
        "blocked_word_ratio": clean_text + " Jackpot!",
    }
    docs_df = create_documents_df(
        spark, make_documents([clean_text, *low_quality_texts.values()])
    )
    results = collect_by_id(quality.apply_rules(docs_df, blocked_words=["jackpot"]))
    assert results[0].kept and results[0].failed == []
    for doc_id, metric in enumerate(low_quality_texts, 1):
        assert metric in results[doc_id].failed and not results[doc_id].kept


def test_predictions_agree_with_labels(spark, sample_dir):
    results = collect_by_id(quality.document_quality(spark, sample_dir))
    labels = corpus.read_rows(sample_dir, "labels")
    for label, min_recall in ((1, 0.95), (0, 0.9)):
        is_correct = [
            results[r["doc_id"]].kept == label for r in labels if r["quality"] == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct)


def test_custom_rule_thresholds_are_inclusive(spark):
    docs_df = create_documents_df(
        spark, make_documents(["a", "a b", "a b c", "a b c d"])
    )
    filtered_df = quality.filter_by_quality(docs_df, rules=[Rule("n_words", 2, 3)])
    assert sorted(collect_by_id(filtered_df)) == [1, 2]
    assert quality.filter_by_quality(docs_df, rules=[]).count() == 4
    with pytest.raises(ValueError, match="n_pictures"):
        quality.apply_rules(docs_df, [Rule("n_pictures", maximum=1)])


def test_handles_edge_case_inputs_without_shuffle_or_python_udf(spark):
    rows = [make_document(None, generate_text(1, 50))] * 2 + [make_document(1, None)]
    docs_df = corpus.add_conflicting_columns(
        create_documents_df(spark, rows), "Kept", "n_words"
    )
    result_df = quality.apply_rules(docs_df)
    assert [(r.kept, r.n_words, r["a.b"]) for r in result_df.collect()] == [
        *[(True, 50, "mine")] * 2,
        (False, 0, "mine"),
    ]
    assert quality.filter_by_quality(docs_df).collect() == docs_df.collect()[:2]
    assert not re.search("Exchange|Python", corpus.get_executed_plan(result_df))
    assert quality.apply_rules(create_documents_df(spark, [])).count() == 0

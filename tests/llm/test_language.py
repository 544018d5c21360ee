from __future__ import annotations

import zlib

import numpy as np
import pytest

from reviewlake.llm import language
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_document,
    create_documents_df,
    make_documents,
)


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_held_out_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    rows = corpus.read_rows(sample_dir)
    masked_rows = [
        row | {"lang": "xx"} if is_held_out(row["doc_id"]) else row for row in rows
    ]
    predictions = collect_by_id(
        language.document_languages(spark, corpus.write_corpus(tmp_path, masked_rows))
    )
    assert all(
        row.held_out == is_held_out(i) and 0 <= row.score <= 1
        for i, row in predictions.items()
    )
    assert "xx" not in {row.lang_pred for row in predictions.values()}
    correct = [
        predictions[r["doc_id"]].lang_pred == r["lang"]
        for r in rows
        if is_held_out(r["doc_id"])
    ]
    assert len(predictions) == len(rows) and sum(correct) >= 0.98 * len(correct)


def test_matches_exact_kernel_ridge_when_all_examples_are_landmarks(spark, tiny_dir):
    rows = list(
        {r["text"][:300]: r["lang"] for r in corpus.read_rows(tiny_dir)}.items()
    )[:40]
    model = language.fit(
        create_documents_df(spark, [make_document(0, *row) for row in rows[:30]]),
        ridge=0.1,
    )

    def extract_char_ngrams(text: str) -> set[str]:
        text = f" {text.lower()} "
        return {
            text[i : i + n]
            for n in language.NGRAM_LENGTHS
            for i in range(len(text) - n + 1)
        }

    ngram_sets = [extract_char_ngrams(text) for text, _ in rows]
    kernel = np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets[:30]]
            for a in ngram_sets
        ]
    )
    targets = [[lang == name for name in model.languages] for _, lang in rows[:30]]
    expected = kernel[30:] @ np.linalg.solve(kernel[:30] + 0.1 * np.eye(30), targets)
    assert model.outputs([text for text, _ in rows[30:]]) == pytest.approx(
        expected, abs=0.02
    )


def test_ngram_extraction_does_not_truncate_long_texts():
    short_text, long_text = ("ab" * n + "xyzé" for n in (10, 300_000))
    assert np.array_equal(
        language.extract_ngrams(short_text), language.extract_ngrams(long_text)
    )


def test_small_training_sample_includes_rare_language(spark):
    common_docs = [
        make_document(i, corpus.generate_text(i, 30), "en") for i in range(300)
    ]
    rare_docs = [make_document(i, "привет мир " + "да" * i, "ru") for i in range(3)]
    model = language.fit(
        create_documents_df(spark, common_docs + rare_docs),
        max_examples=12,
        n_landmarks=8,
    )
    predictions = collect_by_id(
        language.identify_language(
            create_documents_df(spark, make_documents(["мир да", "the wabc of wdef"])),
            model,
        )
    )
    assert (predictions[0].lang_pred, predictions[1].lang_pred) == ("ru", "en")


def test_handles_edge_cases_and_empty_input(spark):
    examples = [make_document(None, "abc", "bb"), make_document(None, "abc", "aa")] * 2
    invalid_examples = [
        make_document(1, None, "cc"),
        make_document(2, "123", "dd"),
        make_document(3, "abc"),
    ]
    model = language.fit(
        corpus.add_conflicting_columns(
            create_documents_df(spark, examples + invalid_examples), "n", "turn"
        )
    )
    assert model.languages == ("aa", "bb")
    tied_model = language.LanguageModel(model.languages, model.weights[[0, 0]])
    rows = (
        make_documents([*EDGE_CASE_TEXTS, "12 !?"]) + [make_document(None, "abc")] * 2
    )
    predictions = language.identify_language(
        corpus.add_conflicting_columns(create_documents_df(spark, rows), "score"),
        tied_model,
    ).collect()
    assert [row.lang_pred for row in predictions] == ["und"] * 3 + ["aa"] * 6 + [
        "und",
        "aa",
        "aa",
    ]
    assert all(row.score == 0 for row in predictions if row.lang_pred == "und")

    empty_model = language.fit(create_documents_df(spark, []))
    assert (
        language.identify_language(
            create_documents_df(spark, make_documents(["abc"])), empty_model
        )
        .first()
        .lang_pred
        == "und"
    )
    assert (
        language.identify_language(create_documents_df(spark, []), model).count() == 0
    )

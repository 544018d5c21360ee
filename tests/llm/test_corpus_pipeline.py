from __future__ import annotations

from collections import Counter

import corpus_pipeline
from reviewlake.llm.tables import settle
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document,
    create_documents_df,
    make_documents,
    generate_text,
    words,
)


def test_each_stage_processes_previous_stage_output(spark):
    clean_docs = [
        make_document(i, generate_text(i + 1, 400), "en", "ab"[i % 2])
        for i in range(20)
    ]
    # The password is a dummy test value.
    doc_with_secret = make_document(
        None, generate_text(50, 100) + ' password = "k9fQ2xLm7w"', source="a"
    )
    rows = (
        clean_docs
        + clean_docs[:2]
        + [doc_with_secret, make_document(21, clean_docs[3]["text"] + " more")]
    )
    rows += make_documents([generate_text(60, 100).upper(), *EDGE_CASE_TEXTS], 100)
    docs = corpus.add_conflicting_columns(
        create_documents_df(spark, rows), "kept", "secrets", "size"
    )
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(settle(stage(spark, results[-1], "")))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    filtered, deduplicated, redacted, mixed, chunks = (
        result.collect() for result in results[1:]
    )

    expected_ids = Counter([*range(20), None, 109])
    assert Counter(row.doc_id for row in filtered) == expected_ids + Counter([0, 1, 21])
    assert Counter(row.doc_id for row in deduplicated) == expected_ids
    (changed_row,) = set(redacted) - set(deduplicated)
    assert changed_row.text.endswith('password = "[REDACTED]"')
    words_before, words_after = (
        sum(len(words(row.text)) for row in table) for table in (redacted, mixed)
    )
    assert abs(words_after - 1.5 * words_before) <= 1.5
    assert all(row.n_chars == len(row.text) for row in redacted + mixed)
    assert Counter(c.doc_id for c in chunks if c.start == 0) == Counter(
        r.doc_id for r in mixed
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, corpus.write_corpus(tmp_path, [])).count() == 0

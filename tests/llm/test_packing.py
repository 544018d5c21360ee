from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reviewlake.llm import packing, tokens
from reviewlake.session import overridden
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document,
    create_documents_df,
    make_documents,
    generate_text,
)


def get_tokenizer_path(name: str = tokens.DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_pieces_cover_every_token_exactly_once(spark, tiny_dir, tmp_path, encode):
    rows = corpus.read_rows(tiny_dir) + make_documents(EDGE_CASE_TEXTS, 1000)
    tokens_by_doc = {row["doc_id"]: encode(row["text"]) for row in rows}
    pieces = packing.packed_pieces(spark, corpus.write_corpus(tmp_path, rows)).collect()
    doc_offsets = defaultdict(int)
    seq_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.offset) == (
            doc_offsets[piece.doc_id],
            seq_lengths[piece.sequence_id],
        )
        piece_tokens = np.array(
            token_ids[piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(piece_tokens),
            len(token_ids),
        )
        doc_offsets[piece.doc_id] += piece.length
        seq_lengths[piece.sequence_id] += piece.length
    assert list(doc_offsets.items()) == [
        (doc_id, len(tokens_by_doc[doc_id])) for doc_id in sorted(tokens_by_doc)
    ]
    assert max(seq_lengths.values()) <= 4096 and sum(
        seq_lengths.values()
    ) > 0.98 * 4096 * len(seq_lengths)


def test_optimal_cuts_minimise_cost():
    rng = random.Random(0)
    for _ in range(200):
        positions = list(accumulate([0, *rng.choices(range(1, 8), k=9)]))
        penalty = dict(zip(positions, rng.choices([0, 2, 15], k=10)))

        def cost(cuts) -> float:
            spans = list(zip(cuts, cuts[1:]))
            fits = all(b - a <= 12 for a, b in spans)
            return sum(12 - (b - a) + penalty[b] for a, b in spans) if fits else np.inf

        candidates = (
            cuts for n in range(9) for cuts in combinations(positions[1:-1], n)
        )
        optimal_cuts = packing.find_optimal_cuts(positions, list(penalty.values()), 12)
        assert (optimal_cuts[0], optimal_cuts[-1]) == (0, positions[-1])
        assert cost(optimal_cuts) == min(
            cost([0, *cuts, positions[-1]]) for cuts in candidates
        )


def test_sequences_prefer_document_then_sentence_boundaries(spark, encode):
    texts = ["one two three. four five six."] * 3 + ["one two three four five. " * 6]
    sequences = packing.pack(
        create_documents_df(spark, make_documents(texts)), max_tokens=20
    ).collect()
    last_ids = [np.frombuffer(sequence.ids, "<u4")[-1] for sequence in sequences]
    assert set(last_ids) == set(encode("."))
    assert all(
        p.length == p.doc_tokens for s in sequences for p in s.pieces if p.doc_id < 3
    )


def test_packing_preserves_order_regardless_of_partitioning(spark, encode):
    texts = [generate_text(seed, 60) for seed in range(200)]
    docs_df = create_documents_df(spark, make_documents(texts))
    sequences = sorted(packing.pack(docs_df, max_tokens=256, lane_bytes=8000).collect())
    assert len({sequence.sequence_id >> 32 for sequence in sequences}) > 4
    token_ids = np.frombuffer(b"".join(sequence.ids for sequence in sequences), "<u4")
    assert token_ids.tolist() == [token for text in texts for token in encode(text)]
    with overridden(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned = packing.pack(
            docs_df.repartition(5), max_tokens=256, lane_bytes=8000
        ).collect()
    assert sorted(repartitioned) == sequences


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoding_matches_reference_tokenizer(spark, monkeypatch, name):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 2000)
    reference = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = tokens.Encoder(
        tokens.read_tokenizer(spark, "file://" + get_tokenizer_path(name))
    )
    for seed in range(5):
        texts = [
            *EDGE_CASE_TEXTS[:7],
            generate_text(seed, 300),
            "it's <|endoftext|>  \u0301a 'll",
        ]
        expected = [
            reference.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


def test_handles_edge_case_inputs(spark):
    rows = [make_document(None, None), make_document(1, "a b")] + [
        make_document(2, "a b c")
    ] * 900
    docs_df = corpus.add_conflicting_columns(
        create_documents_df(spark, rows), "lane", "ids", "size"
    )
    sequences = sorted(packing.pack(docs_df, lane_bytes=1000).collect())
    pieces = [(piece.doc_id, piece.length) for s in sequences for piece in s.pieces]
    assert pieces == [(None, 1), (1, 3)] + [(2, 4)] * 900
    assert max(len(sequence.pieces) for sequence in sequences) < 300
    assert [sequence.padded_length for sequence in sequences[:2]] == [4, 4096]
    assert packing.pack(create_documents_df(spark, [])).count() == 0

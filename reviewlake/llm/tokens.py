"""Text encoding with a public tokenizer, and sentence boundary detection."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from reviewlake.llm import tasks

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_CACHE_BYTES = 64 << 20
_ENCODE_BATCH = 4096
_SENTENCE_END = re.compile(r"""[.!?]["')\]]*(</w>)?$""")
_SPACING_PROBE = " It's  two\tlines,\n\nat 10 o'clock. "


def read_tokenizer(spark: SparkSession, path: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file from a Hadoop URI or a local path on the driver.

    Defaults to ``DEFAULT_TOKENIZER`` in the directory given by ``TOKENIZER_DIR``.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    if "://" in path:
        return spark.read.text(path, wholetext=True).first().value
    with open(path, encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Tokenizer wrapper that caches token ids per word if the tokenizer ignores whitespace."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.ends_sentence = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_sentence[
            [i for t, i in vocabulary.items() if _SENTENCE_END.search(t)]
        ] = True
        full_text_ids = self._encode(pa.array([_SPACING_PROBE]))
        per_word_ids = self._encode(pa.array(_SPACING_PROBE.split()))
        self._ignores_spacing = full_text_ids.flatten().equals(per_word_ids.flatten())
        self._words = pa.array([], pa.string())
        self._ids = self._encode(self._words)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's token ids, without special tokens. Null texts give empty arrays."""
        if self._ignores_spacing:
            vocabulary, indices, counts = tasks.split_words(texts)
            token_ids = self._recall(vocabulary.cast(pa.string())).take(indices)
        else:
            token_ids = self._encode(texts.fill_null(""))
            counts = np.ones(len(texts), int)
        end_offsets = token_ids.offsets.to_numpy()[np.cumsum(counts)]
        return np.split(token_ids.flatten().to_numpy(), end_offsets[:-1])

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up token ids for distinct words, encoding and caching any cache misses."""
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._ids = pa.concat_arrays([self._ids, self._encode(words.take(misses))])
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        return self._ids.take(cache_indices)

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        batches = (
            self._tokenizer.encode_batch_fast(
                texts[start : start + _ENCODE_BATCH].to_pylist(),
                add_special_tokens=False,
            )
            for start in range(0, len(texts), _ENCODE_BATCH)
        )
        return pa.array(
            [e.ids for e in chain.from_iterable(batches)], pa.list_(pa.uint32())
        )


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return one single-threaded encoder per worker process, so tasks share its word cache."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)

"""Language identification with a blended-spectrum string kernel.

The kernel measures the fraction of character n-grams that two texts share, over all lengths in
``NGRAM_LENGTHS``. A one-vs-rest kernel ridge regression is fitted for each language. The Nyström
approximation restricts the regressions to a few landmark texts, so training only sums small
matrices over the examples, and the fitted model has a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, when, xxhash64

from reviewlake.llm import tasks
from reviewlake.llm.tables import in_fold, read_documents, settle, expand_struct
from reviewlake.session import create_local_dataframe

UNDETERMINED = "und"
NGRAM_LENGTHS = range(1, 5)
MAX_LANGUAGES = 256

_FEATURE_BITS = 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BLOCK_CHARS = 1 << 18
_TRAINING_TASKS = 16


@dataclass(frozen=True)
class LanguageModel:
    """The fitted regressions in primal form, with one row of n-gram weights per language."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def outputs(self, texts: Sequence[str]) -> np.ndarray:
        """Return a row of scores per text: the sparse n-gram presence matrix times the weights."""
        ngram_sets = [extract_ngrams(text) for text in texts]
        sizes = np.array([len(ngrams) for ngrams in ngram_sets])
        columns = np.concatenate(ngram_sets).astype(np.intp)
        starts = tasks.start_offsets(sizes)
        sums = [np.add.reduceat(row.take(columns), starts) for row in self.weights]
        return (np.stack(sums) / np.sqrt(sizes)).T


def extract_ngrams(text: str) -> np.ndarray:
    """Return the distinct n-gram hashes of the full text, processing it in overlapping chunks."""
    text = f" {text.lower()} "
    ngrams = np.empty(0, np.uint32)
    for start in range(0, len(text), _BLOCK_CHARS):
        chunk = text[start : start + _BLOCK_CHARS + NGRAM_LENGTHS[-1]]
        chars = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        hashes, parts = np.ones_like(chars), [ngrams]
        for n in NGRAM_LENGTHS:
            last_chars = chars[n - 1 :]
            hashes = (hashes[: len(last_chars)] + last_chars) * _HASH_MULTIPLIER
            parts.append(hashes >> (32 - _FEATURE_BITS))
        ngrams = np.sort(np.concatenate(parts))
        ngrams = ngrams[tasks.run_start_mask(ngrams)]
    return ngrams


class Landmarks:
    """Landmark texts for the kernel approximation, stored as an n-gram by landmark bit matrix."""

    def __init__(self, ngram_sets: Sequence[np.ndarray]):
        self._norms = np.sqrt([len(ngrams) for ngrams in ngram_sets])
        self._bits = np.zeros(
            (1 << _FEATURE_BITS, (len(ngram_sets) + 7) // 8), np.uint8
        )
        for index, ngrams in enumerate(ngram_sets):
            self._bits[ngrams, index // 8] |= 0x80 >> index % 8

    def kernel(self, ngrams: np.ndarray) -> np.ndarray:
        """Compute the normalised presence kernel between one text and every landmark."""
        shared = np.unpackbits(self._bits[ngrams], axis=1, count=len(self._norms))
        return shared.sum(axis=0, dtype=np.int32) / (self._norms * np.sqrt(len(ngrams)))


def fit(
    train_df: DataFrame,
    max_examples: int = 10_000,
    n_landmarks: int = 256,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on at most ``max_examples`` distinct (``text``, ``lang``) pairs.

    Examples are sampled by hash, roughly balanced across languages, and never truncated. Rows with
    a null language or no letters are ignored, and duplicate rows count once. If there are no
    examples, the model has no languages.
    """
    valid_df = train_df.select("text", "lang").filter(
        col("lang").isNotNull() & _has_letter()
    )
    lang_counts = sorted(valid_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"More than {MAX_LANGUAGES} languages are labelled")
    languages = tuple(lang for lang, _ in lang_counts)
    weights = np.zeros((len(languages), 1 << _FEATURE_BITS), np.float32)
    if languages:
        examples = _balanced_sample(valid_df, lang_counts, max_examples)
        landmark_texts = (
            examples.orderBy("turn", "lang").limit(n_landmarks).select("text")
        )
        packed_rows = tasks.map_partitions(
            landmark_texts, _pack_ngrams, "ngrams binary"
        ).collect()
        ngram_sets = [np.frombuffer(row.ngrams, np.uint32) for row in packed_rows]
        for ngrams, duals in zip(
            ngram_sets, _solve_dual_weights(examples, languages, ngram_sets, ridge)
        ):
            weights[:, ngrams] += duals[:, None] / np.sqrt(len(ngrams))
    return LanguageModel(languages, weights)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _balanced_sample(
    df: DataFrame, lang_counts: list[tuple[str, int]], limit: int
) -> DataFrame:
    """Return the ``limit`` rows with the lowest ``turn``, a hash-based rank within a language."""
    counts_df = create_local_dataframe(
        df.sparkSession, lang_counts, "lang string, n bigint"
    )
    rank = (xxhash64("text", "lang") / 2.0**64 + 0.5) * col("n")
    ranked = df.join(broadcast(counts_df), "lang").select(
        "text", "lang", rank.alias("turn")
    )
    top_ranks = ranked.select("turn").distinct().orderBy("turn").limit(limit)
    return settle(
        ranked.filter(col("turn") <= top_ranks.agg(F.max("turn")).first()[0]).distinct()
    )


def _pack_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for text in batch["text"]:
            yield (extract_ngrams(text.as_py()).tobytes(),)


def _solve_dual_weights(
    examples: DataFrame,
    languages: tuple[str, ...],
    ngram_sets: list[np.ndarray],
    ridge: float,
) -> np.ndarray:
    """Solve ``(K'K + ridge * K_landmarks) A = K'Y`` for the landmarks' dual weights ``A``."""
    landmarks = Landmarks(ngram_sets)
    size = len(ngram_sets)
    landmarks_bc = examples.sparkSession.sparkContext.broadcast(landmarks)
    map_fn = partial(_normal_equations, landmarks=landmarks_bc, languages=languages)
    partials = tasks.map_partitions(
        examples.repartition(_TRAINING_TASKS), map_fn, "sums binary"
    )
    sums = sum(np.frombuffer(row.sums).reshape(size, -1) for row in partials.collect())
    landmarks_bc.unpersist()
    # Add diagonal jitter, since duplicate landmarks make the kernel matrix singular.
    penalty = ridge * np.stack(list(map(landmarks.kernel, ngram_sets))) + 1e-6 * np.eye(
        size
    )
    return np.linalg.solve(sums[:, :size] + penalty, sums[:, size:])


def _normal_equations(
    batches: Iterable[pa.RecordBatch], landmarks: Broadcast, languages: tuple[str, ...]
) -> Iterator[tuple]:
    """Yield ``K'K`` and ``K'Y`` for one partition, stacked horizontally."""
    sums = 0
    for block in tasks.text_blocks(batches, _BLOCK_CHARS):
        kernel = np.stack(
            [
                landmarks.value.kernel(extract_ngrams(t))
                for t in block["text"].to_pylist()
            ]
        )
        targets = np.eye(len(languages))[
            list(map(languages.index, block["lang"].to_pylist()))
        ]
        sums += kernel.T @ np.hstack([kernel, targets])
    if np.ndim(sums):
        yield (sums.tobytes(),)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its regression ``score``, clipped to [0, 1].

    Only ``text`` is read, in full, so duplicate rows and nulls in other columns are preserved. Text
    that is null or has no letters gets ``und`` with score 0, as does all text if the model has no
    languages. Ties go to the first language in alphabetical order. Output columns overwrite input
    columns of the same name.
    """
    tasks.ship_library(docs.sparkSession)
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        return _predict_languages(texts, model_bc.value)

    return expand_struct(docs, predict(when(_has_letter(), col("text"))))


def _predict_languages(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    labels = pa.array([*model.languages, UNDETERMINED])
    label_ids = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    for chunk in tasks.text_ranges(texts, _BLOCK_CHARS):
        rows = chunk.start + np.flatnonzero(texts[chunk].is_valid())
        if len(rows) and model.languages:
            outputs = model.outputs(texts.take(rows).to_pylist())
            label_ids[rows], scores[rows] = outputs.argmax(axis=1), outputs.max(
                axis=1
            ).clip(0, 1)
    return pa.StructArray.from_arrays(
        [labels.take(label_ids), scores], ["lang_pred", "score"]
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on the 75% that are not ``held_out``."""
    docs = read_documents(spark, data_dir).withColumn("held_out", in_fold(2, 4))
    model = fit(docs.filter(~col("held_out")))
    return identify_language(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )

"""Train an interpolated n-gram language model on a full corpus and score texts with it.

The model keeps every n-gram, so it grows with the corpus and does not fit on one machine. It is
sharded by first word into compact tries in the shared folder, and frequent first words are salted
with the second word. For scoring, blocks of documents send lookup requests to the shards, each task
memory-maps the shards it serves, and the responses are regrouped by block and combined.

Text is split on ASCII whitespace, with A to Z lowercased. Each text also gets an end token, which
doubles as the context of a text's first word.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    pmod,
    xxhash64,
)

from reviewlake.llm import tasks
from reviewlake.llm.ngram_trie import (
    CERTAIN,
    PROBABILITIES,
    NGrams,
    Trie,
    context_weights,
    quantise_probabilities,
)
from reviewlake.llm.tables import in_fold, read_documents, settle, shuffle_cleanup
from reviewlake.scratch import new_folder, store
from reviewlake.sources import files

# Maximum number of frequent words to salt across all shards.
MAX_SALTED_WORDS = 1 << 20

# This many of the most frequent words, and all salted words, are encoded by rank instead of hash.
# Small integers compress well in a shuffle, whereas hashes do not.
RANKED_WORDS = 1 << 16

_END_TOKEN = np.uint64(0)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_BYTES = 1 << 22
_MERGE_ROWS = 1 << 21

# A block header holds the document ids, tokens per text in ``counts`` and each token's shard in
# ``content``. A request holds n-grams, and its response holds word counts and probability codes.
_MESSAGE_SCHEMA = (
    "block long, shard int, doc_ids array<long>, counts binary, content binary"
)
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class NGramModel:
    """Picklable model metadata: shard locations and the routing of n-grams to shards."""

    folder: str
    order: int
    concentration: float
    n_shards: int
    n_tokens: int
    n_words: int
    spread_words: np.ndarray
    spread_counts: np.ndarray
    ranked_words: np.ndarray

    def ngrams_of(self, texts: pa.Array) -> tuple[NGrams, np.ndarray]:
        """Return each token's n-gram, with frequent words rank-encoded, and the tokens per text."""
        (heads, tails), lengths = _extract_ngrams(texts, self.order)
        short_hashes = (self.ranked_words >> 32).astype(np.uint32)
        tails = _hashes_to_ranks(tails, short_hashes)
        return NGrams(_hashes_to_ranks(heads, self.ranked_words), tails), lengths

    def route(self, ngrams: NGrams) -> np.ndarray:
        """Return the shard id of each n-gram."""
        is_salted = ngrams.heads < len(self.spread_words)
        shards = (
            _rehash(ngrams.heads) + _rehash(ngrams.tails[0]) * is_salted
        ) % self.n_shards
        return shards.astype(self.shard_type)

    @property
    def shard_type(self) -> np.dtype:
        return np.min_scalar_type(self.n_shards)

    def whole_counts(self, words: np.ndarray, default: np.ndarray | int) -> np.ndarray:
        """Return corpus-wide counts for salted words, whose per-shard counts are only partial."""
        indices = np.searchsorted(self.spread_words[:-1], words)
        return np.where(
            self.spread_words[indices] == words, self.spread_counts[indices], default
        )

    def write_shard(self, shard: int, content: bytes) -> None:
        """Write a shard via a temporary file, so failed or retried tasks leave no partial shard."""
        filesystem, path = self._locate(shard)
        temp_path = f"{path}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as stream:
            stream.write(content)
        filesystem.move(temp_path, path)

    def open_shard(self, shard: int) -> Trie:
        """Memory-map a shard on a mounted file system, or read it in full from any other store."""
        filesystem, path = self._locate(shard)
        opener = (
            pa.memory_map
            if filesystem.type_name == "local"
            else filesystem.open_input_file
        )
        with opener(path) as file:
            return Trie(file.read_buffer(), self.order)

    def _locate(self, shard: int) -> tuple[fs.FileSystem, str]:
        filesystem, folder = fs.FileSystem.from_uri(
            re.sub("^s3[an]:", "s3:", self.folder)
        )
        return filesystem, files.join(folder, f"{shard}.trie")


def train(
    docs: DataFrame,
    order: int = 3,
    concentration: float = 16.0,
    shard_tokens: int = 1 << 20,
    folder: str | None = None,
) -> NGramModel:
    """Count all n-grams in ``text`` and write the shards to ``folder`` or the shared folder.

    A null text is treated as empty and adds only its end token. Duplicate rows are counted each
    time. An empty table yields a model that assigns probability 1 to every text.
    """
    if order < 2:
        raise ValueError("The order must be at least 2")
    spark = docs.sparkSession
    texts = docs.select(col("text").cast("string"))
    with shuffle_cleanup(spark):
        folder = folder or new_folder(spark, "ngrams")
        model = _plan_model_layout(texts, order, concentration, shard_tokens, folder)
        model_bc = spark.sparkContext.broadcast(model)
        partial_counts = tasks.map_partitions(
            texts,
            partial(_count_ngrams, model=model_bc),
            "shard int, ngrams binary, counts binary",
        )
        empty = lit(_compress(b""))
        all_shards = spark.range(model.n_shards).select(
            col("id").cast("int"), empty, empty
        )
        build = partial(_build_shards, model=model_bc)
        by_shard = tasks.grouped(partial_counts.union(all_shards), "shard")
        store(tasks.map_partitions(by_shard, build, "shard int")).release()
    return model


def score(docs: DataFrame, model: NGramModel, waves: int = 3) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities for each ``text``.

    ``score`` uses the full model, and ``base_score`` only its add-one smoothed unigrams. Rows are
    scored in ``waves`` sequential passes, each freeing its shuffle files to reduce peak disk usage.

    A null text is treated as empty, so it has one token. Null ids and duplicate rows are scored
    normally, other columns are ignored, and an empty table yields no rows.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))

    def score_wave(wave: int) -> DataFrame:
        # A retried task must build the same blocks regardless of input row order.
        wave_texts = texts.where(pmod(xxhash64("doc_id"), lit(waves)) == wave)
        sorted_texts = wave_texts.sortWithinPartitions("doc_id", "text")
        requests = tasks.map_partitions(
            sorted_texts,
            partial(_build_lookup_requests, model=model_bc),
            _MESSAGE_SCHEMA,
        )
        # Any task can open any shard, so requests for a hot shard can be split across tasks.
        by_shard = requests.hint("rebalance", "shard").sortWithinPartitions("shard")
        responses = tasks.map_partitions(
            by_shard, partial(_serve_lookup_requests, model=model_bc), _MESSAGE_SCHEMA
        )
        combine = partial(_combine, model=model_bc)
        return settle(
            tasks.map_partitions(
                tasks.grouped(responses, "block"), combine, _SCORE_SCHEMA
            )
        )

    return reduce(DataFrame.union, map(score_wave, range(waves)))


def _plan_model_layout(
    texts: DataFrame, order: int, concentration: float, shard_tokens: int, folder: str
) -> NGramModel:
    """Size the model from exact word counts, and select the words to rank-encode and to salt."""
    partial_counts = tasks.map_partitions(
        texts, _count_words, "word array<long>, n array<long>"
    )
    by_word = partial_counts.select(inline(arrays_zip("word", "n"))).groupBy("word")
    with store(by_word.agg(F.sum("n").alias("n"))) as word_counts:
        n_words, n_tokens = word_counts.agg(
            count("*"), coalesce(F.sum("n"), lit(0))
        ).first()
        salt_threshold = shard_tokens // 16
        # Only a bounded number of words can exceed a fixed fraction of a corpus of any size.
        is_frequent = col("n") > min(salt_threshold, n_tokens // MAX_SALTED_WORDS)
        frequent_words = word_counts.where(
            is_frequent | (col("word") == int(_END_TOKEN))
        )
        top_words = (
            frequent_words.orderBy(desc("n"), "word").limit(MAX_SALTED_WORDS).toArrow()
        )
    hashes, counts = np.array(
        top_words.columns if n_words else [[int(_END_TOKEN)], [0]], np.int64
    )
    n_salted = max(np.count_nonzero(counts > salt_threshold), 1)
    salted_words = _rehash(np.arange(n_salted, dtype=np.uint64))
    sort_indices = np.argsort(salted_words)
    filesystem, location = files.resolve(texts.sparkSession, folder)
    filesystem.mkdirs(location)
    return NGramModel(
        folder=filesystem.makeQualified(location).toUri().toASCIIString(),
        order=order,
        concentration=concentration,
        n_shards=n_tokens // shard_tokens + 1,
        n_tokens=n_tokens,
        n_words=n_words,
        spread_words=salted_words[sort_indices],
        spread_counts=counts[sort_indices],
        ranked_words=hashes[: max(RANKED_WORDS, n_salted)].astype(np.uint64),
    )


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[NGrams, np.ndarray]:
    """Return the n-gram starting at each token and the token count of each text.

    Each text's end token is prepended to its words, so it also terminates the previous text.
    N-grams that cross a text boundary are padded with end tokens.
    """
    words, counts = tasks.hash_words(texts)
    heads = np.insert(words, tasks.start_offsets(counts), _END_TOKEN)
    tails = np.zeros((order - 1, len(heads)), np.uint32)
    in_same_text = np.ones(len(heads), bool)
    for offset, row in enumerate(tails, start=1):
        shifted = heads[offset:]
        in_same_text = in_same_text[: len(shifted)] & (shifted != _END_TOKEN)
        row[: len(shifted)] = (shifted >> 32) * in_same_text
    return NGrams(heads, tails), counts + 1


def _hashes_to_ranks(hashes: np.ndarray, ranked: np.ndarray) -> np.ndarray:
    """Replace each hash found in ``ranked`` with its index there.

    Any other hash that would collide with a rank is remapped to a value freed by a ranked word,
    so the mapping stays one-to-one.
    """
    ranks = np.arange(len(ranked), dtype=ranked.dtype)
    old_ids = pd.unique(np.append(ranked, ranks))
    new_ids = pd.unique(np.append(ranks, ranked))
    indices = pd.Index(old_ids).get_indexer(hashes.ravel()).reshape(hashes.shape)
    return np.where(indices < 0, hashes, new_ids[indices])


def _rehash(words: np.ndarray) -> np.ndarray:
    """Distribute ranks uniformly for routing and tries. The odd multiplier avoids collisions."""
    return words * _HASH_MULTIPLIER.astype(words.dtype)


def _rows_by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct shard id with its row indices in ascending order."""
    rows = np.argsort(shards, kind="stable")
    starts = np.flatnonzero(tasks.run_start_mask(shards[rows]))
    return zip(shards[rows[starts]].tolist(), np.split(rows, starts[1:]))


def _compress(content: bytes | np.ndarray) -> bytes:
    return zstandard.compress(content, 1)


def _decompress(content: bytes, dtype) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(content), dtype)


def _decode_ngrams(content: bytes, order: int) -> NGrams:
    """Deserialise a message's n-grams and rehash them to match the keys stored in the shards."""
    return NGrams(
        *map(_rehash, NGrams.from_bytes(zstandard.decompress(content), order))
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for block in tasks.text_blocks(batches, _BLOCK_BYTES):
        yield np.unique_counts(
            _extract_ngrams(block["text"], 1)[0].heads.view(np.int64)
        )


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], model: Broadcast
) -> Iterator[tuple]:
    for block in tasks.text_blocks(batches, _BLOCK_BYTES):
        ngrams, counts = model.value.ngrams_of(block["text"])[0].tallied()
        for shard, rows in _rows_by_shard(model.value.route(ngrams)):
            yield shard, _compress(ngrams.take(rows).to_bytes()), _compress(
                counts[rows]
            )


def _build_shards(
    batches: Iterable[pa.RecordBatch], model: Broadcast
) -> Iterator[tuple]:
    """Write each shard, merging counts incrementally so memory scales with its distinct n-grams."""
    layout = model.value
    for shard, rows in tasks.groups(batches, "shard"):
        parts, counts, n_unmerged = [], [], 0
        for row in rows:
            parts.append(_decode_ngrams(row["ngrams"], layout.order))
            counts.append(_decompress(row["counts"], np.int64))
            n_unmerged += len(counts[-1])
            if n_unmerged > max(_MERGE_ROWS, len(counts[0])):
                merged_ngrams, merged_counts = NGrams.joined(parts).tallied(
                    np.concatenate(counts)
                )
                parts = [merged_ngrams]
                counts = [merged_counts]
                n_unmerged = 0
        parts = NGrams.joined(parts)
        counts = np.concatenate(counts)
        content = Trie.build(parts, counts, layout.whole_counts, layout.concentration)
        layout.write_shard(shard, content)
        yield (shard,)


def _build_lookup_requests(
    batches: Iterable[pa.RecordBatch], model: Broadcast
) -> Iterator[tuple]:
    """For each block, yield a header and one request per shard with the n-grams routed to it."""
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, block in enumerate(
        tasks.text_blocks(batches, _BLOCK_BYTES), first_block_id
    ):
        ngrams, lengths = model.value.ngrams_of(block["text"])
        shards = model.value.route(ngrams)
        header_shard = hash((block_id,)) % model.value.n_shards
        yield block_id, header_shard, block["doc_id"].to_pylist(), _compress(
            lengths
        ), _compress(shards)
        for shard, rows in _rows_by_shard(shards):
            yield block_id, shard, None, None, _compress(ngrams.take(rows).to_bytes())


def _serve_lookup_requests(
    batches: Iterable[pa.RecordBatch], model: Broadcast
) -> Iterator[tuple]:
    for shard, messages in tasks.groups(batches, "shard"):
        trie = model.value.open_shard(shard)
        for message in messages:
            if message["doc_ids"] is None:
                message |= _look_up_ngrams(message["content"], trie, model.value)
            yield tuple(message.values())


def _look_up_ngrams(request: bytes, trie: Trie, model: NGramModel) -> dict[str, bytes]:
    """Build a response. The first code is omitted: a unigram's weight is derived from its count."""
    ngrams = _decode_ngrams(request, model.order)
    shard_counts, codes = trie.look_up(ngrams)
    # A salted word is missing from shards that hold no n-gram starting with it.
    counts = model.whole_counts(ngrams.heads, shard_counts)
    return {"counts": _compress(counts), "content": _compress(np.vstack(codes)[1:])}


def _combine(batches: Iterable[pa.RecordBatch], model: Broadcast) -> Iterator[tuple]:
    for _, messages in tasks.groups(batches, "block"):
        header, *responses = sorted(
            messages, key=lambda message: message["doc_ids"] is None
        )
        lengths = _decompress(header["counts"], np.int64)
        shards = _decompress(header["content"], model.value.shard_type)
        counts, codes = _restore_token_order(responses, shards, model.value)
        totals = _score_texts(counts, codes, lengths, model.value)
        yield from zip(
            header["doc_ids"], lengths.tolist(), *(total.tolist() for total in totals)
        )


def _restore_token_order(
    responses: list[dict], shards: np.ndarray, model: NGramModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's counts and codes in token order. Each response preserves request order."""
    shard_rows = dict(_rows_by_shard(shards))
    counts = np.empty(len(shards), np.int64)
    codes = np.full((2 * (model.order - 1), len(shards)), CERTAIN, np.uint8)
    for response in responses:
        rows = shard_rows[response["shard"]]
        counts[rows] = _decompress(response["counts"], np.int64)
        codes[1:, rows] = _decompress(response["content"], np.uint8).reshape(
            -1, len(rows)
        )
    is_known = counts > 0
    codes[0, is_known] = quantise_probabilities(
        context_weights(counts[is_known], model.concentration)
    )
    return counts, codes.reshape(-1, 2, len(shards))


def _score_texts(
    counts: np.ndarray, codes: np.ndarray, lengths: np.ndarray, model: NGramModel
) -> list[np.ndarray]:
    """Interpolate next-token probabilities from low to high order, then aggregate per text."""
    starts = tasks.start_offsets(lengths)
    next_counts = np.roll(counts, -1)
    unigram = (next_counts + 1) / (model.n_tokens + model.n_words + 1)
    position_in_text = tasks.concat_ranges(np.zeros_like(lengths), lengths)
    probability = unigram
    for lag, level in enumerate(codes):
        weight, share = PROBABILITIES[np.roll(level, lag, axis=1)]
        probability = np.where(
            position_in_text >= lag, share + weight * probability, probability
        )
    per_token = [
        next_counts > 0,
        np.log10(unigram),
        np.log10(np.minimum(probability, 1)),
    ]
    return [np.add.reduceat(values, starts) for values in per_token]


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on the six sevenths not ``held_out``."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 7)
    model = train(docs.where(~held_out))
    return score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )

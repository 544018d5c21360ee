"""Pack documents, in order, into fixed-length training sequences.

A cut is free at a document boundary, incurs a small penalty at a sentence boundary and a larger
one inside a long sentence. Each padding token costs 1. Dynamic programming finds the minimum-cost
cuts. For parallelism, the corpus is range-partitioned into similarly sized groups called lanes.
Only the last sequence in each run (a batch of millions of tokens) is left underfilled.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    crc32,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    substring,
    xxhash64,
)

from reviewlake.llm import tasks, tokens
from reviewlake.llm.expressions import text_or_empty
from reviewlake.llm.tables import read_documents, settle
from reviewlake.operators.ranking import rank_all

# The lane size is increased if the number of lanes would otherwise exceed this limit.
MAX_LANES = 1 << 16

_SAMPLES_PER_LANE = 16
_RUN_TOKENS = 1 << 22
_BLOCK_BYTES = 1 << 22
_SEQUENCE_BITS = 32

_ENCODED_SCHEMA = (
    "lane int, doc_id long, hash long, n_tokens long, ids binary, sentence_ends binary"
)
_SEQUENCE_SCHEMA = """
    sequence_id long, n_tokens long, padded_length long, ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>
"""


@dataclass(frozen=True)
class CutCosts:
    """Cut penalties, measured in padding tokens.

    A sentence longer than ``stride`` tokens may also be cut every ``stride`` tokens.
    """

    sentence_cut: int = 16
    forced_cut: int = 96
    stride: int = 64


def pack(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_tokens: int = 4096,
    end_id: int = 2,
    costs: CutCosts = CutCosts(),
    lane_bytes: int = 1 << 22,
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id`` and pack into sequences in ``doc_id`` order.

    Each sequence has an increasing ``sequence_id``, ``n_tokens``, unpadded ``ids`` as little-endian
    32-bit integers, and ``pieces``. Its ``padded_length`` is ``max_tokens``, unless its length is
    already a power of two. The output is deterministic regardless of the cluster.

    A null or empty text yields only ``end_id``, and a long text spans multiple sequences. Duplicate
    rows are packed each time. Null ids sort first, and ties on id are broken by text hash.
    Other columns are ignored, and an empty table yields no sequences.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    texts = texts.withColumn("hash", xxhash64("doc_id", "text"))
    encode = partial(
        _encode_documents,
        tokenizer=spark.sparkContext.broadcast(
            tokens.read_tokenizer(spark, tokenizer_path)
        ),
        lane_starts=_compute_lane_boundaries(texts, lane_bytes),
        end_id=end_id,
    )
    lanes = tasks.grouped(
        tasks.map_partitions(texts, encode, _ENCODED_SCHEMA), "lane", "doc_id", "hash"
    )
    pack_partition = partial(_pack_lanes, max_tokens=max_tokens, costs=costs)
    return tasks.map_partitions(lanes, pack_partition, _SEQUENCE_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per document piece in each sequence, with its ``ids`` and their CRC-32."""
    ids = substring(
        "ids", col("offset").cast("int") * 4 + 1, col("length").cast("int") * 4
    )
    return sequences.select("*", inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        crc32(ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "padded_length",
        ids.alias("ids"),
    )


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Return the minimum-cost cuts from the first position to the last, at most ``window`` apart.

    Tokens plus padding total ``window`` per sequence, so a cut adds ``window`` and its penalty to
    the cost of the cheapest cut in range. A monotonic queue tracks that sliding-window minimum.
    """
    predecessors = [0] * len(positions)
    min_queue = deque([(0, 0)])
    for i in range(1, len(positions)):
        while positions[i] - positions[min_queue[0][1]] > window:
            min_queue.popleft()
        cost, predecessors[i] = min_queue[0]
        cost += window + penalties[i]
        while min_queue and min_queue[-1][0] >= cost:
            min_queue.pop()
        min_queue.append((cost, i))
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def _compute_lane_boundaries(texts: DataFrame, lane_bytes: int) -> list[tuple]:
    """Return the sort keys at which lanes start, capped at roughly ``MAX_LANES``.

    Rows are sampled in proportion to size, with hash-based rounding, and every
    ``_SAMPLES_PER_LANE``-th sample starts a lane. A heavily duplicated row thus starts several.
    """
    size = F.sum(octet_length("text") + 1).alias("size")
    sizes = settle(texts.groupBy("doc_id", "hash").agg(size))
    total_bytes = sizes.agg(F.sum("size")).first()[0] or 0
    interval = max(lane_bytes, total_bytes // MAX_LANES) // _SAMPLES_PER_LANE + 1
    n_samples = ((col("size") + pmod("hash", lit(interval))) / interval).cast("int")
    samples = sizes.select("doc_id", "hash", explode(array_repeat(lit(0), n_samples)))
    starts = rank_all(samples, ["doc_id", "hash"]).filter(
        col("rank") % _SAMPLES_PER_LANE == 0
    )
    return sorted(_sort_key(row.doc_id, row.hash) for row in starts.collect())


def _sort_key(doc_id: int | None, text_hash: int) -> tuple:
    return doc_id is not None, doc_id or 0, text_hash


def _encode_documents(
    batches: Iterable[pa.RecordBatch],
    tokenizer: Broadcast,
    lane_starts: list[tuple],
    end_id: int,
) -> Iterator[tuple]:
    """Yield each document's lane, token ids in the smallest dtype that fits, and sentence ends."""
    encoder = tokens.shared_encoder(tokenizer.value)
    id_dtype = np.min_scalar_type(max(len(encoder.ends_sentence), end_id))
    documents = chain.from_iterable(
        zip(
            block["doc_id"].to_pylist(),
            block["hash"].to_pylist(),
            encoder.encode(block["text"]),
        )
        for block in tasks.text_blocks(batches, _BLOCK_BYTES)
    )
    for row_index, (doc_id, text_hash, ids) in enumerate(documents):
        key = _sort_key(doc_id, text_hash)
        last_lane = bisect_right(lane_starts, key)
        lane = last_lane - row_index % max(last_lane - bisect_left(lane_starts, key), 1)
        sentence_ends = (
            np.flatnonzero(encoder.ends_sentence[ids[:-1]]).astype(np.uint32) + 1
        )
        ids_with_end = np.append(ids, np.uint32(end_id)).astype(id_dtype)
        yield lane, doc_id, text_hash, len(
            ids_with_end
        ), ids_with_end.tobytes(), sentence_ends.tobytes()


def _pack_lanes(
    batches: Iterable[pa.RecordBatch], max_tokens: int, costs: CutCosts
) -> Iterator[tuple]:
    for lane, documents in tasks.groups(batches, "lane"):
        packed_runs = (
            _pack_run(run, max_tokens, costs) for run in _split_into_runs(documents)
        )
        for index, sequence in enumerate(chain.from_iterable(packed_runs)):
            yield (lane << _SEQUENCE_BITS) + index, *sequence


def _split_into_runs(documents: Iterable[dict]) -> Iterator[list[dict]]:
    """Split a lane into batches of whole documents that fit in memory."""
    run, size = [], 0
    for document in documents:
        run.append(document)
        size += document["n_tokens"] + 16
        if size >= _RUN_TOKENS:
            yield run
            run, size = [], 0
    if run:
        yield run


def _pack_run(run: list[dict], max_tokens: int, costs: CutCosts) -> Iterator[tuple]:
    ids = np.concatenate(
        [
            np.frombuffer(doc["ids"], f"u{len(doc['ids']) // doc['n_tokens']}")
            for doc in run
        ]
    )
    bounds = np.cumsum([0, *(doc["n_tokens"] for doc in run)]).tolist()
    cuts = find_optimal_cuts(
        *_find_candidate_cuts(run, bounds, max_tokens, costs), max_tokens
    )
    for seq_start, seq_end in zip(cuts, cuts[1:]):
        pieces = []
        for index in range(
            bisect_right(bounds, seq_start) - 1, bisect_left(bounds, seq_end)
        ):
            start = max(seq_start, bounds[index])
            end = min(seq_end, bounds[index + 1])
            doc_id = run[index]["doc_id"]
            doc_tokens = run[index]["n_tokens"]
            pieces.append(
                (
                    doc_id,
                    start - bounds[index],
                    end - start,
                    doc_tokens,
                    start - seq_start,
                )
            )
        n_tokens = seq_end - seq_start
        padded_length = n_tokens if n_tokens.bit_count() == 1 else max_tokens
        yield n_tokens, padded_length, ids[seq_start:seq_end].astype(
            "<u4"
        ).tobytes(), pieces


def _find_candidate_cuts(
    run: list[dict], bounds: list[int], max_tokens: int, costs: CutCosts
) -> tuple[list[int], list[int]]:
    """Return a run's candidate cut positions in ascending order, and their penalties."""
    sentence_ends = np.concatenate(
        [
            np.frombuffer(doc["sentence_ends"], np.uint32) + start
            for doc, start in zip(run, bounds)
        ]
    )
    boundary_cuts = np.sort(np.concatenate([bounds, sentence_ends]))
    stride = min(costs.stride, max_tokens)
    n_forced = (np.diff(boundary_cuts) - 1) // stride
    steps = tasks.concat_ranges(np.ones_like(n_forced), n_forced)
    forced_cuts = np.repeat(boundary_cuts[:-1], n_forced) + stride * steps
    cut_groups = [bounds, sentence_ends, forced_cuts]
    positions = np.concatenate(cut_groups)
    penalties = np.repeat(
        [0, costs.sentence_cut, costs.forced_cut], list(map(len, cut_groups))
    )
    sort_indices = np.argsort(positions)
    return positions[sort_indices].tolist(), penalties[sort_indices].tolist()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's location and checksum."""
    return explode_pieces(pack(read_documents(spark, data_dir))).drop("ids")

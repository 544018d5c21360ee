"""Latent Dirichlet allocation by batch variational inference (Blei, Ng and Jordan, JMLR 2003).

Each iteration is one Spark job: tasks allocate each document's mass (weighted term counts) to
topics, and the results are aggregated by feature. MLlib runs inference one document at a time, so
overhead dominates for short documents. This implementation batches documents of similar length.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct, when

from reviewlake.learning import SEED
from reviewlake.scratch import materialize

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRIES_PER_TASK = 4_000_000

# A document has converged once the mean absolute change in its topic masses is at most this value.
TOLERANCE = 1e-3

# Small enough for a block's feature rates to fit in the CPU cache.
_BLOCK_ENTRIES = 16_384

_ENTRY_DTYPE = np.dtype([("feature", "<i4"), ("mass", "<f8")])

Batches = Iterable[pa.RecordBatch]


def build_documents(masses: DataFrame, key: str) -> DataFrame:
    """Materialize one row per ``key`` with its ``mass`` and packed ``(feature, mass)`` entries."""
    entries = collect_list(when(col("mass") > 0, struct("feature", "mass")))
    grouped = masses.groupBy(key).agg(
        F.sum("mass").alias("mass"), entries.alias("entries")
    )
    schema = (
        grouped.select(key, "mass").schema.toDDL() + ", n_entries int, entries binary"
    )
    documents = materialize(
        grouped.mapInArrow(lambda batches: map(_pack_entries, batches), schema)
    )
    # Documents are small but CPU-intensive, so partitioning by file size would give too few tasks.
    (n_entries,) = documents.agg(F.sum("n_entries")).first()
    parallelism = masses.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = math.ceil((n_entries or 1) / ENTRIES_PER_TASK / parallelism)
    return documents.repartition(tasks_per_core * parallelism, key)


def fit(
    documents: DataFrame,
    shape: tuple[int, int],
    n_steps: int,
    document_prior: float,
    topic_prior: float,
) -> np.ndarray:
    """Run ``n_steps`` passes over all documents and return the topic-by-feature mass matrix."""
    topics = np.random.default_rng(SEED).gamma(100, 1 / 100, shape)
    for _ in range(n_steps):
        topics = topic_prior + compute_expected_masses(
            documents, topics, document_prior
        )
    return topics


def compute_expected_masses(
    documents: DataFrame, topics: np.ndarray, prior: float
) -> np.ndarray:
    """Run the E-step and return the expected mass per topic and feature across all documents."""
    broadcast_rates = documents.sparkSession.sparkContext.broadcast(
        _compute_feature_rates(topics)
    )
    topic_cols = [f"topic_{topic}" for topic in range(len(topics))]

    def run_e_step(batches: Batches) -> Batches:
        rates = broadcast_rates.value
        sums = np.zeros(rates.T.shape)
        for batch in batches:
            lengths, features, masses = _unpack_entries(batch)
            _, topic_weights, scaled = _infer_topics(
                lengths, features, masses, rates, prior
            )
            for total, weights in zip(sums, topic_weights.T):
                total += np.bincount(
                    features, np.repeat(weights, lengths) * scaled, len(rates)
                )
        ids = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [ids, *(sums * rates.T).take(ids, axis=1)], ["feature", *topic_cols]
        )

    schema = ", ".join(["feature long", *(f"{name} double" for name in topic_cols)])
    partial_sums = documents.select("n_entries", "entries").mapInArrow(
        run_e_step, schema
    )
    features, *columns = (
        partial_sums.groupBy("feature").sum(*topic_cols).toArrow().columns
    )
    broadcast_rates.destroy()
    expected_masses = np.zeros(topics.shape)
    expected_masses[:, features.to_numpy()] = [column.to_numpy() for column in columns]
    return expected_masses


def with_topic_shares(
    documents: DataFrame, topics: np.ndarray, prior: float
) -> DataFrame:
    """Replace each document's entries with ``shares``, its prior-smoothed topic distribution."""
    broadcast_rates = documents.sparkSession.sparkContext.broadcast(
        _compute_feature_rates(topics)
    )
    passthrough_schema = documents.drop("n_entries", "entries").schema

    def infer_shares(batches: Batches) -> Batches:
        for batch in batches:
            gamma, _, _ = _infer_topics(
                *_unpack_entries(batch), broadcast_rates.value, prior
            )
            shares = pa.array(list(gamma / gamma.sum(axis=1, keepdims=True)))
            yield batch.select(passthrough_schema.names).append_column("shares", shares)

    return documents.mapInArrow(
        infer_shares, passthrough_schema.toDDL() + ", shares array<double>"
    )


def _pack_entries(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Serialize entry lists to bytes, which are much faster to read in later iterations."""
    lengths = batch["entries"].value_lengths()
    flattened = batch["entries"].flatten()
    entries = np.empty(len(flattened), _ENTRY_DTYPE)
    for name in _ENTRY_DTYPE.names:
        entries[name] = flattened.field(name).to_numpy()
    packed = [
        chunk.tobytes()
        for chunk in np.split(entries, np.cumsum(lengths.to_numpy())[:-1])
    ]
    with_lengths = batch.drop_columns("entries").append_column("n_entries", lengths)
    return with_lengths.append_column("entries", pa.array(packed, pa.binary()))


def _unpack_entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    entries = np.frombuffer(b"".join(batch["entries"].to_pylist()), _ENTRY_DTYPE)
    return (
        batch["n_entries"].to_numpy(),
        entries["feature"].astype(np.intp),
        entries["mass"].copy(),
    )


def _compute_feature_rates(topics: np.ndarray) -> np.ndarray:
    """Return ``exp(E[log beta])``, the posterior geometric mean rate per feature and topic."""
    return np.ascontiguousarray(
        _exp_digamma(topics.T) / _exp_digamma(topics.sum(axis=1))
    )


def _infer_topics(
    lengths: np.ndarray,
    features: np.ndarray,
    masses: np.ndarray,
    rates: np.ndarray,
    prior: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run variational inference on a batch of documents.

    Return each document's topic masses (``gamma``) and unnormalised topic weights, and each
    entry's mass divided by its likelihood.
    """
    gamma = np.full((len(lengths), rates.shape[1]), float(prior))
    weights = np.zeros(gamma.shape)
    scaled = np.empty(len(masses))
    offsets = np.cumsum(lengths) - lengths
    for block in _batch_by_length(lengths):
        positions = np.arange(lengths[block].max())
        mask = positions < lengths[block, None]
        indices = offsets[block, None] + positions * mask
        doc_rates = rates.take(features[indices], axis=0)
        doc_masses = masses[indices] * mask
        weights[block] = _iterate_until_converged(doc_rates, doc_masses, prior)
        gamma[block], doc_scaled = _variational_update(
            doc_rates, doc_masses, weights[block], prior
        )
        scaled[indices[mask]] = doc_scaled[mask]
    return gamma, weights, scaled


def _batch_by_length(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the indices of non-empty documents, batched by similar length."""
    pending = np.argsort(-lengths)[: np.count_nonzero(lengths)]
    while len(pending):
        block, pending = np.split(
            pending, [math.ceil(_BLOCK_ENTRIES / lengths[pending[0]])]
        )
        yield block


def _iterate_until_converged(
    rates: np.ndarray, masses: np.ndarray, prior: float
) -> np.ndarray:
    """Update each document in a padded block until it converges, and return the topic weights."""
    gamma = np.ones((len(rates), rates.shape[2]))
    final_weights, rows, is_active = (
        gamma.copy(),
        np.arange(len(rates)),
        np.ones(len(rates), bool),
    )
    while len(rows):
        weights, prev_gamma = _exp_digamma(gamma), gamma
        gamma, _ = _variational_update(rates, masses, weights, prior)
        exceeds_tolerance = (
            np.abs(gamma - prev_gamma).sum(axis=1) > TOLERANCE * gamma.shape[1]
        )
        if (newly_converged := is_active & ~exceeds_tolerance).any():
            final_weights[rows[newly_converged]] = weights[newly_converged]
            is_active &= exceeds_tolerance
            # Dropping converged documents copies the rest, so wait until a third have converged.
            if 3 * np.count_nonzero(is_active) <= 2 * len(rows):
                state = rows, rates, masses, gamma, is_active
                rows, rates, masses, gamma, is_active = [
                    values[is_active] for values in state
                ]
    return final_weights


def _variational_update(
    rates: np.ndarray, masses: np.ndarray, weights: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    scaled = masses / (rates @ weights[:, :, None])[:, :, 0]
    return prior + weights * (scaled[:, None] @ rates)[:, 0], scaled


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate ``exp(digamma(x))`` to seven digits using the asymptotic series at ``x + 4``."""
    shifted, product = x + 3.5, x * (x + 3)
    inv_square = 1 / (shifted * shifted)
    series = inv_square * (1 / 24 - inv_square * (7 / 960 - inv_square * (31 / 8064)))
    return shifted * np.exp(
        series - (4 * x + 6) * (product + 1) / (product * (product + 2))
    )

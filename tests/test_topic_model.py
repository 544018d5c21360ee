"""Tests that topic inference and word counts are independent of batching and partitioning."""

from __future__ import annotations

import math

import numpy as np
import pytest

from reviewlake.learning import lda, topics
from reviewlake.session import create_local_dataframe
from tests.support import collect_sorted_rows


@np.vectorize
def digamma(x: float) -> float:
    step = x * 1e-5
    return (math.lgamma(x + step) - math.lgamma(x - step)) / (2 * step)


def compute_reference_topic_masses(model: np.ndarray, masses: np.ndarray) -> np.ndarray:
    """Compute one document's topic-feature masses using standard variational LDA with a prior of 1."""
    topic_word_weights = np.exp(
        digamma(model) - digamma(model.sum(axis=1, keepdims=True))
    )
    gamma = np.ones(len(model))
    while True:
        unnormalized_phi = topic_word_weights * np.exp(digamma(gamma))[:, None]
        topic_masses = masses * unnormalized_phi / unnormalized_phi.sum(axis=0)
        previous_gamma = gamma
        gamma = 1 + topic_masses.sum(axis=1)
        if np.abs(gamma - previous_gamma).mean() <= 1e-3:
            return topic_masses


def test_batch_inference_matches_per_document_reference(spark):
    rng = np.random.default_rng(0)
    model = rng.gamma(0.5, 20, (4, 30)) + 0.01
    masses = rng.gamma(2, 1, (100, 30)) * (rng.random((100, 30)) < rng.random((100, 1)))
    masses[0] = 0
    rows = [(*index, float(mass)) for index, mass in np.ndenumerate(masses)]
    documents = lda.build_documents(
        create_local_dataframe(spark, rows, "id int, feature int, mass double"), "id"
    )
    reference_masses = np.array(
        [compute_reference_topic_masses(model, document) for document in masses]
    )

    batch_masses = lda.compute_expected_masses(documents, model, 1.0)
    assert batch_masses.sum(axis=0) == pytest.approx(masses.sum(axis=0))
    assert batch_masses == pytest.approx(reference_masses.sum(axis=0))
    gamma = 1 + reference_masses.sum(axis=2)
    topic_shares = [
        row[-1]
        for row in collect_sorted_rows(lda.with_topic_shares(documents, model, 1.0))
    ]
    assert np.array(topic_shares) == pytest.approx(
        gamma / gamma.sum(axis=1, keepdims=True)
    )


def test_counts_words_for_high_and_low_volume_businesses(spark, monkeypatch):
    monkeypatch.setattr(topics, "TEXTS_PER_TASK", 2)
    rows = [("busy", "Tea, tea, cake")] * 3 + [
        ("quiet", "tea"),
        ("quiet", "12"),
        ("mute", None),
    ]
    word_counts_df = topics._count_words(
        create_local_dataframe(spark, rows, "business_id string, text string")
    )
    assert collect_sorted_rows(word_counts_df) == [
        ("busy", "cake", 3, 9),
        ("busy", "tea", 6, 9),
        ("mute", None, 1, None),
        ("quiet", "tea", 1, 1),
        ("quiet", None, 1, 1),
    ]

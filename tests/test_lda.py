"""Tests for the LDA updates against a per-document reference implementation."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from garimpo.models import lda, topics
from tests.support import create_df, get_physical_plan

NUM_FEATURES = 50


def generate_bags_of_words(lengths):
    rng = np.random.default_rng(3)
    return [
        {
            "id": id,
            "slots": rng.integers(NUM_FEATURES, size=n).tolist(),
            "weights": [*rng.random(n)],
        }
        for id, n in enumerate(lengths)
    ]


def digamma(values):
    shifted = values + 100
    recurrence_sum = (1 / (values[..., None] + np.arange(100))).sum(axis=-1)
    return np.log(shifted) - 1 / (2 * shifted) - 1 / (12 * shifted**2) - recurrence_sum


def run_reference_step(docs, counts):
    """Return updated topic-word counts and each document's topic distribution under `counts`."""
    log_beta = digamma(counts + 0.001) - digamma((counts + 0.001).sum(axis=0))
    updated_counts = np.zeros_like(counts)
    distributions = []
    for doc in docs:
        gamma, mean_change = np.ones(counts.shape[1]), 1
        while mean_change > 1e-3:
            doc_counts = np.exp(log_beta[doc["slots"]] + digamma(gamma))
            doc_counts *= (doc["weights"] / doc_counts.sum(axis=1))[:, None]
            new_gamma = 1 / len(gamma) + doc_counts.sum(axis=0)
            gamma, mean_change = new_gamma, np.abs(new_gamma - gamma).mean()
        np.add.at(updated_counts, doc["slots"], doc_counts)
        distributions.append(gamma / gamma.sum())
    return updated_counts, np.array(distributions)


def test_batched_updates_match_per_document_reference(spark):
    docs = generate_bags_of_words([*range(1, 60)] * 2 + [50_000, 700])
    docs_df = create_df(spark, docs, "id long, slots array<int>, weights array<double>")
    initial_counts = lda.fit_topics(docs_df, NUM_FEATURES, topics=3, steps=0, seed=1)
    counts = lda.fit_topics(docs_df, NUM_FEATURES, topics=3, steps=1, seed=1)
    assert counts == pytest.approx(
        run_reference_step(docs, initial_counts)[0], rel=1e-6
    )
    distributions = [
        row.mix
        for row in sorted(lda.infer_topic_distributions(docs_df, counts).collect())
    ]
    assert np.array(distributions) == pytest.approx(
        run_reference_step(docs, counts)[1], abs=1e-6
    )


def test_e_step_does_not_materialize_full_token_topic_matrix():
    batch = pa.RecordBatch.from_pylist(generate_bags_of_words([100] * 1000))
    weights = lda._topic_word_weights(
        np.random.default_rng(4).gamma(0.1, 100, (NUM_FEATURES, 16))
    )
    tracemalloc.start()
    try:
        lda._run_e_step(batch, weights)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 100 * 1000 * 16 * 8


def test_builds_complete_bags_of_words_with_one_shuffle(spark):
    words = [(id, n % 7, n / 4) for n in range(9000) for id in (1, 2, None)]
    docs_df = topics._build_bags_of_words(
        create_df(spark, words, "id long, slot int, weight double")
    )
    assert get_physical_plan(docs_df).count("Exchange") == 1
    actual = [
        (row.id, sorted(zip(row.weights, row.slots)))
        for row in docs_df.sort("id").collect()
    ]
    assert actual == [
        (id, [(n / 4, n % 7) for n in range(9000)]) for id in (None, 1, 2)
    ]

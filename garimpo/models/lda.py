"""Latent Dirichlet allocation using batch variational Bayes (Blei et al., 2003).

Each document is a bag of words: an `id`, one or more feature indices (`slots`), and their
`weights`, which may be fractional.

Spark's online LDA optimizer does not use all of this data. It samples documents with replacement,
even at a subsampling rate of 1, and ignores words whose count is very small in every topic.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructType

# The prior is small because most feature indices are unused.
_TOPIC_WORD_PRIOR = 0.001
_TOLERANCE = 1e-3
_WORDS_PER_SLICE = 1 << 19
# A block holds one value per word and topic, and should fit in the CPU cache.
_CELLS_PER_BLOCK = 1 << 17
# Compact a block once at most this fraction of its documents has yet to converge.
_COMPACTION_THRESHOLD = 0.6


def fit_topics(
    docs: DataFrame, vocab_size: int, topics: int, steps: int, seed: int
) -> np.ndarray:
    """Fit LDA and return the (feature, topic) count matrix. Each step scans every document once."""
    counts = np.random.default_rng(seed).gamma(100, 1 / 100, (vocab_size, topics))
    for _ in range(steps):
        counts = _update_topic_counts(docs, counts)
    return counts


def infer_topic_distributions(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """Return each document's `id` and topic distribution (`mix`), which sums to 1."""
    word_weights = docs.sparkSession.sparkContext.broadcast(_topic_word_weights(counts))

    def infer_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            gammas, _, _ = _run_e_step(batch, word_weights.value)
            probabilities = (gammas / gammas.sum(axis=0)).T.ravel()
            offsets = np.arange(len(batch) + 1) * len(gammas)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "mix": pa.ListArray.from_arrays(offsets, probabilities),
                }
            )

    schema = StructType([docs.schema["id"]]).add("mix", ArrayType(DoubleType()))
    return docs.mapInArrow(infer_partition, schema)


def _update_topic_counts(docs: DataFrame, counts: np.ndarray) -> np.ndarray:
    word_weights = docs.sparkSession.sparkContext.broadcast(_topic_word_weights(counts))

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(word_weights.value)
        for batch in _slice_batches(batches):
            sums += _expected_topic_counts(batch, word_weights.value)
        indices = np.flatnonzero(sums.T)
        yield pa.record_batch({"cell": indices, "n": sums.T.flat[indices]})

    indices, sums = (
        docs.mapInArrow(sum_counts, "cell long, n double")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    word_weights.unpersist()
    new_counts = np.zeros_like(counts)
    new_counts.flat[indices.to_numpy()] = sums.to_numpy()
    return new_counts


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slice_ids = (
            np.cumsum(batch["slots"].value_lengths().to_numpy()) // _WORDS_PER_SLICE
        )
        _, starts, sizes = np.unique(slice_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, sizes)


def _topic_word_weights(counts: np.ndarray) -> np.ndarray:
    """Return the (topic, feature) weight matrix exp(E[log beta]), rescaled per feature."""
    smoothed = np.ascontiguousarray(counts.T) + _TOPIC_WORD_PRIOR
    return _stable_exp(
        _digamma(smoothed) - _digamma(smoothed.sum(axis=1, keepdims=True))
    )


def _expected_topic_counts(
    docs: pa.RecordBatch, word_weights: np.ndarray
) -> np.ndarray:
    """Return the (topic, feature) matrix of expected counts for a batch of documents."""
    _, thetas, scales = _run_e_step(docs, word_weights)
    lengths = docs["slots"].value_lengths().to_numpy()
    feature_ids = docs["slots"].flatten().to_numpy().astype(np.intp)
    weights = (np.repeat(theta, lengths) * scales for theta in thetas)
    return word_weights * [
        np.bincount(feature_ids, w, word_weights.shape[1]) for w in weights
    ]


def _run_e_step(
    docs: pa.RecordBatch, word_weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run the variational E-step and return `gammas`, `thetas` and `scales`.

    `gammas` holds the expected count of each topic (row) in each document (column), plus the
    prior. `thetas` holds exp(E[log theta]), rescaled per document. A word's expected count in a
    topic is the product of its topic-word weight, the document's theta and the word's scale.

    Documents of similar length are processed as one dense block, padded with zero-weight words.
    They converge at very different rates, so unconverged documents are compacted into new blocks.
    """
    lengths = docs["slots"].value_lengths().to_numpy()
    feature_ids, weights = (
        docs[name].flatten().to_numpy() for name in ("slots", "weights")
    )
    pad_index = len(feature_ids)
    starts = np.cumsum(lengths) - lengths
    feature_ids, weights = np.append(feature_ids, 0), np.append(weights, 0)
    gammas = np.ones((len(word_weights), len(docs)))
    thetas = np.empty_like(gammas)
    scales = np.empty_like(weights)

    def update_block(block: np.ndarray) -> np.ndarray:
        positions = np.arange(lengths[block[-1]])[:, None]
        word_indices = np.where(
            positions < lengths[block], starts[block] + positions, pad_index
        )
        beta = word_weights.take(feature_ids[word_indices], axis=1)
        weight = weights[word_indices]
        gamma = gammas.take(block, axis=1)
        active = np.ones(len(block), bool)
        while np.count_nonzero(active) > _COMPACTION_THRESHOLD * len(block):
            theta = _stable_exp(_digamma(gamma))
            scale = weight / np.einsum("twb,tb->wb", beta, theta)
            new_gamma = 1 / len(gamma) + theta * np.einsum("twb,wb->tb", beta, scale)
            above_tolerance = np.abs(new_gamma - gamma).sum(axis=0) > _TOLERANCE * len(
                gamma
            )
            if (converged := np.flatnonzero(active & ~above_tolerance)).size:
                gammas[:, block[converged]] = new_gamma[:, converged]
                thetas[:, block[converged]] = theta[:, converged]
                scales[word_indices[:, converged]] = scale[:, converged]
            gamma = new_gamma
            active = active & above_tolerance
        gammas[:, block[active]] = gamma[:, active]
        return block[active]

    pending = np.argsort(lengths, kind="stable")
    while pending.size:
        blocks = _split_by_padded_size(
            lengths[pending], _CELLS_PER_BLOCK // len(word_weights)
        )
        pending = np.concatenate([update_block(pending[block]) for block in blocks])
    return gammas, thetas, scales[:pad_index]


def _split_by_padded_size(lengths: np.ndarray, max_words: int) -> Iterator[slice]:
    """Split ascending `lengths` into slices whose padded size is at most `max_words`.

    A document that exceeds the limit gets its own slice.
    """
    start = 0
    while start < len(lengths):
        padded_sizes = lengths[start:] * np.arange(1, len(lengths) - start + 1)
        end = start + max(1, np.searchsorted(padded_sizes, max_words, "right"))
        yield slice(start, end)
        start = end


def _stable_exp(log_values: np.ndarray) -> np.ndarray:
    """Exponentiate with each column scaled to a maximum of 1, so none underflows to all zeros."""
    return np.exp(log_values - log_values.max(axis=0))


def _digamma(values: np.ndarray) -> np.ndarray:
    """Approximate digamma with six recurrence steps, summed in pairs, and the asymptotic series."""
    product = values * (values + 5)
    recurrence_sum = (2 * values + 5) * (
        1 / product + 1 / (product + 4) + 1 / (product + 6)
    )
    inverse = 1 / (values + 6)
    inverse_sq = inverse * inverse
    series = inverse_sq * (1 / 12 - inverse_sq * (1 / 120 - inverse_sq * (1 / 252)))
    return -np.log(inverse) - 0.5 * inverse - series - recurrence_sum

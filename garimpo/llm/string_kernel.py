"""A word-level SVM with a subsequence kernel and a Nyström approximation.

The kernel measures word similarity by shared character subsequences, contiguous or not (Lodhi
et al., "Text classification using string kernels", 2002). A subsequence's weight decays with each
skipped character, so an insertion weakens a match without breaking it. The number of skips is
capped, which keeps the cost linear in word length.

The Nyström map represents a word by its kernel values against a few landmark words. A linear SVM
on these features reduces to a sum over landmark subsequences, so scoring needs one weight table.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, combinations

import numpy as np
import pandas as pd

from garimpo.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    slices_by_size,
    mix,
    lengths_to_segment_ids,
    concat_ranges,
)

SUBSEQUENCE_LENGTHS = (3, 4)
MAX_SKIPPED = 2
DECAY = 0.6
# Pads both ends of every word so that prefixes and suffixes become features too.
BOUNDARY_CHAR = " "

# Character offsets of each subsequence pattern, relative to its first character.
_OFFSET_PATTERNS = [
    (0, *rest)
    for length in SUBSEQUENCE_LENGTHS
    for rest in combinations(range(1, length + MAX_SKIPPED), length - 1)
]
_CHARACTERS_PER_SLICE = 1 << 16
_POINTS_PER_STEP = 1024


def _iter_subsequences(
    words: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the word indices, hash keys and weights of the subsequences for each offset pattern.

    Weights are normalised by word length, so a word with no repeated subsequences has unit norm.
    """
    lengths = np.array([len(word) + 2 for word in words], np.int64)
    text = "".join(f"{BOUNDARY_CHAR}{word}{BOUNDARY_CHAR}" for word in words)
    char_hashes = mix(np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64))
    word_ids = lengths_to_segment_ids(lengths)
    remaining_chars = lengths[word_ids] - concat_ranges(1, lengths)
    weights = [
        DECAY ** (pattern[-1] + 1 - len(pattern)) for pattern in _OFFSET_PATTERNS
    ]
    squared_norms = sum(
        w * w * np.maximum(lengths - pattern[-1], 0)
        for pattern, w in zip(_OFFSET_PATTERNS, weights)
    )
    scales = 1 / np.sqrt(np.maximum(squared_norms, 1))
    for span in sorted({pattern[-1] for pattern in _OFFSET_PATTERNS}):
        starts = np.flatnonzero(remaining_chars >= span)
        columns = [char_hashes[offset:].take(starts) for offset in range(span + 1)]
        span_word_ids = word_ids.take(starts)
        scale = scales.take(span_word_ids)
        for pattern, weight in zip(_OFFSET_PATTERNS, weights):
            if pattern[-1] == span:
                keys = columns[0]
                for offset in pattern[1:]:
                    keys = keys * GOLDEN_GAMMA + columns[offset]
                yield span_word_ids, keys, weight * scale


def _extract_features(words: Sequence[str]) -> list[np.ndarray]:
    return [np.concatenate(parts) for parts in zip(*_iter_subsequences(words))]


def kernel(words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
    """Compute the kernel matrix, with one row per word and one column per landmark."""
    columns, keys, weights = _extract_features(landmarks)
    key_order = np.argsort(keys)
    unique_keys, counts = np.unique(keys, return_counts=True)
    index = pd.Index(unique_keys)
    offsets = lengths_to_offsets(counts)
    values = np.zeros(len(words) * len(landmarks))
    for rows, word_keys, word_weights in _iter_subsequences(words):
        key_indices = index.get_indexer(word_keys)
        match_counts = np.where(key_indices < 0, 0, counts[key_indices])
        matches = key_order[concat_ranges(offsets[key_indices], match_counts)]
        flat_indices = np.repeat(rows, match_counts) * len(landmarks) + columns[matches]
        np.add.at(
            values,
            flat_indices,
            np.repeat(word_weights, match_counts) * weights[matches],
        )
    return values.reshape(len(words), len(landmarks))


@dataclass(frozen=True)
class WordMachine:
    """A trained word-level SVM, stored as one weight per landmark subsequence plus a bias."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, words: Sequence[str], signed_costs: np.ndarray, landmarks: Sequence[str]
    ) -> "WordMachine":
        """Fit the SVM. Each cost's sign is the class label and its magnitude the sample weight."""
        eigenvalues, eigenvectors = np.linalg.eigh(kernel(landmarks, landmarks))
        is_stable = eigenvalues > 1e-6 * eigenvalues[-1]
        nystrom = eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])
        features = np.ones((len(words), nystrom.shape[1] + 1))
        for chunk in slices_by_size(np.ones(len(words), int), _POINTS_PER_STEP):
            features[chunk, :-1] = kernel(words[chunk], landmarks) @ nystrom
        coef = _minimize_squared_hinge(
            features, np.sign(signed_costs), np.abs(signed_costs)
        )

        landmark_ids, keys, weights = _extract_features(landmarks)
        unique_keys, key_indices = np.unique(keys, return_inverse=True)
        key_weights = np.bincount(
            key_indices, weights * (nystrom @ coef[:-1])[landmark_ids]
        )
        return cls(unique_keys, key_weights, float(coef[-1]))

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """Return each word's decision value: about 1 for positives and -1 for negatives."""
        index = pd.Index(self.keys)
        weights = np.append(self.weights, 0)
        margins = np.full(len(words), self.bias)
        for chunk in _iter_word_slices(words):
            for rows, keys, feature_values in _iter_subsequences(words[chunk]):
                terms = weights.take(index.get_indexer(keys)) * feature_values
                margins[chunk] += np.bincount(rows, terms, chunk.stop - chunk.start)
        return margins


def _iter_word_slices(words: Sequence[str]) -> Iterator[slice]:
    return slices_by_size(
        np.array([len(word) + 2 for word in words], np.int64), _CHARACTERS_PER_SLICE
    )


def _minimize_squared_hinge(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Minimise `|w|^2 + sum(cost * max(0, 1 - label * dot(w, x))^2)` using Newton's method."""

    def compute_slacks(coef: np.ndarray) -> np.ndarray:
        return np.maximum(0, 1 - labels * (features @ coef))

    def loss(coef: np.ndarray) -> float:
        return coef @ coef + costs @ compute_slacks(coef) ** 2

    coef = np.zeros(features.shape[1])
    while True:
        active_costs = costs * (compute_slacks(coef) > 0)
        hessian = np.eye(len(coef))
        for support in map(
            list, batched(np.flatnonzero(active_costs), _POINTS_PER_STEP)
        ):
            hessian += (features[support].T * active_costs[support]) @ features[support]
        step = np.linalg.solve(hessian, (active_costs * labels) @ features) - coef
        while loss(coef + step) > loss(coef):
            step /= 2
        if loss(coef + step) >= (1 - 1e-6) * loss(coef):
            return coef + step
        coef += step

"""Similarity sketches and exact intersection sizes for sets of word shingles.

Implements Dahlgaard, Knudsen and Thorup, "Fast similarity sketching", 2017. Each round hashes every
element into one of `t` bins with a new seed, and a bin keeps the minimum value from the first round
that fills it. The first `t` rounds assign bins at random. Round `t + i` assigns every element to
bin `i`, which guarantees that all bins are filled; this usually takes about `t log t` hashes in
total. The probability that two sketches match in a bin equals their Jaccard similarity, and the
number of matching bins has the same concentration bounds as `t` independent MinHashes.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from garimpo.llm.arrays import (
    lengths_to_offsets,
    dense_ids,
    extend_hash,
    mix,
    lengths_to_segment_ids,
    segment_sums,
)
from garimpo.llm.bloom import cell_indices
from garimpo.llm.words import Windows, Words

EMPTY_BIN = np.iinfo(np.uint64).max

_VALUE_BITS = 48
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class ShingleSets:
    """Flattened shingle sets. Set `s` is the sorted slice `elements[bounds[s] : bounds[s + 1]]`."""

    elements: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, shingle_words: int, exact: bool = False
    ) -> "ShingleSets":
        """Build each text's set of word shingles, lowercasing ASCII letters only.

        A text with fewer than `shingle_words` words forms a single shingle. Elements are hashes
        or, if `exact` is set, collision-free IDs that are valid only within the batch.
        """
        shingles = Windows.of(
            Words.of(pc.ascii_lower(texts)), shingle_words, short_as_one=True
        )
        elements = shingles.ids() if exact else shingles.hashes()
        bounds = lengths_to_offsets(shingles.counts)
        for start, end in pairwise(bounds.tolist()):
            elements[start:end].sort()
        is_first = np.ones(len(elements) + 1, bool)
        is_first[1:-1] = elements[1:] != elements[:-1]
        is_first[bounds] = True
        return cls(
            elements[is_first[:-1]],
            lengths_to_offsets(segment_sums(is_first[:-1], bounds)),
        )

    def __getitem__(self, index: int) -> np.ndarray:
        return self.elements[self.bounds[index] : self.bounds[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The number of elements in each set."""
        return np.diff(self.bounds)

    def fingerprints(self) -> np.ndarray:
        """Return two 64-bit hashes per set. Equal sets have equal fingerprints."""
        hashes = self.elements, mix(self.elements)
        return np.column_stack(
            [segment_sums(values, self.bounds, np.uint64) for values in hashes]
        )

    def sketches(self, n_bins: int) -> np.ndarray:
        """Compute one sketch of `n_bins` values per set. Only empty sets produce `EMPTY_BIN`."""
        sketches = np.full((len(self.sizes), n_bins), EMPTY_BIN, np.uint64)
        active_sets = np.flatnonzero(self.sizes)
        elements = self.elements
        sizes = self.sizes[active_sets]
        for round_index in range(2 * n_bins):
            hashes = extend_hash(elements, round_index)
            bin_indices = (
                cell_indices(hashes, n_bins)
                if round_index < n_bins
                else round_index - n_bins
            )
            values = hashes & (1 << _VALUE_BITS) - 1 | round_index << _VALUE_BITS
            np.minimum.at(
                sketches.reshape(-1),
                np.repeat(active_sets * n_bins, sizes) + bin_indices,
                values,
            )
            has_empty_bin = sketches[active_sets].max(axis=1) == EMPTY_BIN
            if not has_empty_bin.any():
                break
            elements = elements[np.repeat(has_empty_bin, sizes)]
            active_sets = active_sets[has_empty_bin]
            sizes = sizes[has_empty_bin]
        return sketches

    def overlaps(self) -> np.ndarray:
        """Compute all pairwise intersection sizes as a product of incidence matrices."""
        n_sets = len(self.sizes)
        ids = dense_ids(self.elements)
        is_shared = np.bincount(ids)[ids] > 1
        rows = lengths_to_segment_ids(self.sizes)[is_shared]
        columns = dense_ids(ids[is_shared])
        block_width = max(1, min(_MATRIX_CELLS // n_sets, columns.max(initial=0) + 1))
        block_ids, columns = np.divmod(columns, block_width)
        overlaps = np.zeros((n_sets, n_sets), np.int64)
        for block_id in range(block_ids.max(initial=-1) + 1):
            incidence = np.zeros((n_sets, block_width), np.float32)
            incidence[rows[block_ids == block_id], columns[block_ids == block_id]] = 1
            overlaps += (incidence @ incidence.T).astype(np.int64)
        np.fill_diagonal(overlaps, self.sizes)
        return overlaps


@dataclass(frozen=True)
class Banding:
    """Locality-sensitive hashing (LSH) parameters: `bands` bands of `rows` bins each.

    Two sketches form a candidate pair if they match in every bin of at least one band.
    """

    bands: int
    rows: int

    @classmethod
    def for_threshold(
        cls, threshold: float, n_bins: int, max_false_negative_rate: float
    ) -> "Banding":
        """Choose the most rows per band that satisfy `max_false_negative_rate` at `threshold`."""
        for rows in range(n_bins, 0, -1):
            if (1 - threshold**rows) ** (n_bins // rows) <= max_false_negative_rate:
                return cls(n_bins // rows, rows)
        raise ValueError(f"{n_bins} bins are too few for a similarity of {threshold}")

    def keys(self, sets: ShingleSets) -> np.ndarray:
        """Return one LSH bucket key per set and band."""
        sketches = sets.sketches(self.bands * self.rows).reshape(
            -1, self.rows, self.bands
        )
        band_seeds = np.arange(self.bands, dtype=np.uint64)
        return reduce(extend_hash, sketches.transpose(1, 0, 2), band_seeds)

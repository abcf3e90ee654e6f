"""A blocked Bloom filter: each key sets five bits in one 64-bit cell, so a lookup takes one read.

Keys must be well-mixed 64-bit hashes. The high 32 bits select the cell and the low 32 bits
determine the bit mask.
"""

from functools import reduce

import numpy as np

_BITS_PER_KEY = 5


def empty_filter(num_bits: int) -> np.ndarray:
    """Allocate an empty filter with at least `num_bits` bits."""
    return np.zeros(num_bits // 64 + 1, np.uint64)


def cell_indices(keys: np.ndarray, num_cells: np.ndarray | int) -> np.ndarray:
    """Map keys uniformly to `0, ..., num_cells - 1`, preserving key order."""
    return ((keys >> 32) * np.asarray(num_cells, np.uint64) >> 32).view(np.int64)


def bit_masks(keys: np.ndarray) -> np.ndarray:
    """Return the bit mask that each key sets in its cell."""
    bits = (np.uint64(1) << (keys >> 6 * i & 63) for i in range(_BITS_PER_KEY))
    return reduce(np.bitwise_or, bits)


def insert(cells: np.ndarray, keys: np.ndarray) -> None:
    """Add keys to a filter in place."""
    np.bitwise_or.at(cells, cell_indices(keys, len(cells)), bit_masks(keys))


def contains(
    cells: np.ndarray, keys: np.ndarray, indices: np.ndarray | None = None
) -> np.ndarray:
    """Test each key for membership. False positives are possible, but false negatives are not.

    `indices` overrides the cell indices computed from the keys.
    """
    masks = bit_masks(keys)
    return (
        cells.take(cell_indices(keys, len(cells)) if indices is None else indices)
        & masks
        == masks
    )

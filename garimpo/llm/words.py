"""Vectorized tokenization that represents a batch's words as offsets into one byte buffer."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from garimpo.llm.arrays import (
    as_binary,
    lengths_to_offsets,
    dense_ids,
    extend_hash,
    mix,
    lengths_to_segment_ids,
    concat_ranges,
    raw_bytes,
    segment_sums,
)

# Default word separators.
WHITESPACE_BYTES = b" \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def isin_bytes(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that appear in `members`."""
    lookup_table = bytes(byte in members for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def utf8_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that start a UTF-8 code point."""
    return data & 0xC0 != 0x80


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts.

    Word `i` is `data[starts[i]:ends[i]]`, and `between` masks the separator bytes. Text `t` starts
    at byte offset `text_bounds[t]` and word index `bounds[t]`, and ends with a line feed.
    """

    data: np.ndarray
    between: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITESPACE_BYTES) -> "Words":
        """Split texts on runs of ASCII `separators`, which must include the line feed."""
        empty, line_feed = pa.array(["", "\n"], texts.type)
        data, text_bounds = raw_bytes(
            pc.binary_join_element_wise(texts, empty, line_feed)
        )
        is_sep = isin_bytes(data, separators)
        starts, ends = (
            np.flatnonzero(np.diff(is_sep, prepend=True)).reshape(-1, 2).T.copy()
        )
        return cls(
            data,
            is_sep,
            text_bounds,
            starts,
            ends,
            np.searchsorted(starts, text_bounds),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        word_bytes = self.data[~self.between]
        return as_binary(word_bytes, lengths_to_offsets(self.ends - self.starts)).view(
            pa.string()
        )

    def ids(self) -> np.ndarray:
        """Return a batch-local ID for each word. IDs match if and only if the words are equal."""
        return dense_ids(self.strings())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches. Reads eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        chunk_counts = (self.ends - self.starts + 7) >> 3
        positions = np.repeat(self.starts, chunk_counts) + 8 * concat_ranges(
            0, chunk_counts
        )
        remaining = np.repeat(self.ends, chunk_counts) - positions
        chunks = uint64_view[positions] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
        chunk_hashes = extend_hash(mix(chunks), remaining.view(np.uint64))
        return segment_sums(chunk_hashes, lengths_to_offsets(chunk_counts), np.uint64)


@dataclass(frozen=True)
class Windows:
    """Sliding windows (n-grams) of `size` words. Text `t` has `counts[t]` windows."""

    words: Words
    size: int
    counts: np.ndarray

    @classmethod
    def of(cls, words: Words, size: int, short_as_one: bool = False) -> "Windows":
        """Build the windows. With `short_as_one`, a non-empty text under `size` words gets one."""
        min_windows = np.sign(words.counts) if short_as_one else 0
        return cls(words, size, np.maximum(words.counts - size + 1, min_windows))

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each window."""
        return lengths_to_segment_ids(self.counts)

    @property
    def firsts(self) -> np.ndarray:
        """The index of the first word in each window."""
        return concat_ranges(self.words.bounds[:-1], self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each window, stable across batches."""
        return reduce(extend_hash, self._columns(self.words.hashes()))

    def ids(self) -> np.ndarray:
        """Return a batch-local ID per window. IDs match if and only if the windows are equal."""
        columns = self._columns(self.words.ids() + 1)
        return reduce(
            lambda prefix_ids, word_ids: dense_ids(prefix_ids << 32 | word_ids), columns
        )

    def _columns(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one array of word values per window position, zero-padded past a text's end."""
        padded = np.insert(values, np.repeat(self.words.bounds[1:], self.size - 1), 0)
        starts = self.firsts + self.owners * (self.size - 1)
        return (padded[offset:].take(starts) for offset in range(self.size))


class WordCache:
    """Memoizes an expensive function per distinct word within a task, up to a memory limit."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 16 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._results = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the result for each word, computing only the cache misses."""
        num_cached = len(self._words)
        encoded = pa.concat_arrays(
            [self._words, words.cast(pa.string())]
        ).dictionary_encode()
        results = pa.concat_arrays(
            [self._results, self._compute(encoded.dictionary[num_cached:])]
        )
        if encoded.dictionary.nbytes + results.nbytes <= self._max_bytes:
            self._words, self._results = encoded.dictionary, results
        return results.take(encoded.indices[num_cached:])

"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015), a self-indexed integer sequence.

Bit plane 0 holds the most significant bit of every value. The values are then stably sorted by
that bit, plane 1 holds their next bit, and so on. A rank query on one plane maps a position to the
next, so access, rank and select each take one step per plane. The planes use as many bits as the
values themselves, and the precomputed rank counts add 1/16 overhead.
"""

from dataclasses import dataclass

import numpy as np

_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK
_POSITIONS_PER_STEP = 1 << 16


@dataclass(frozen=True)
class WaveletMatrix:
    """`planes[level, block]` holds eight 64-bit words; `ones[level, block]` counts preceding 1s."""

    length: int
    planes: np.ndarray
    ones: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, n_levels: int) -> "WaveletMatrix":
        """Build a wavelet matrix from values below `2 ** n_levels`."""
        n_blocks = len(values) // _BLOCK_BITS + 1
        packed = np.zeros((n_levels, n_blocks * _BLOCK_BITS // 8), np.uint8)
        values = values.astype(np.min_scalar_type(2**n_levels - 1))
        for level in range(n_levels):
            zeros, ones = [values[:0]], []
            for start in range(0, len(values), _POSITIONS_PER_STEP):
                chunk = values[start : start + _POSITIONS_PER_STEP]
                bits = chunk & (1 << n_levels - 1 - level) != 0
                chunk_bytes = np.packbits(bits, bitorder="little")
                packed[level, start // 8 :][: len(chunk_bytes)] = chunk_bytes
                zeros.append(chunk.compress(~bits))
                ones.append(chunk.compress(bits))
            values = np.concatenate(zeros + ones)
        planes = packed.view("<u8").reshape(n_levels, n_blocks, _WORDS_PER_BLOCK)
        popcounts = np.bitwise_count(planes).sum(axis=2)
        return cls(
            len(values), planes, (popcounts.cumsum(axis=1) - popcounts).astype("<u4")
        )

    @classmethod
    def from_bytes(cls, length: int, planes: bytes, ones: bytes) -> "WaveletMatrix":
        """Deserialise a matrix from its `planes` and `ones` buffers."""
        n_blocks = length // _BLOCK_BITS + 1
        words = np.frombuffer(planes, "<u8").reshape(-1, n_blocks, _WORDS_PER_BLOCK)
        return cls(length, words, np.frombuffer(ones, "<u4").reshape(-1, n_blocks))

    def values(self) -> np.ndarray:
        """Decode the full sequence by undoing the stable sorts in reverse order."""
        dtype = np.min_scalar_type(2 ** len(self.planes) - 1)
        values = np.zeros(self.length, dtype)
        for shift, level in enumerate(reversed(range(len(self.planes)))):
            buckets = np.split(values, [self._zeros(level)])
            values = np.empty_like(values)
            buckets[1] |= 1 << shift
            plane_bytes = self.planes[level].view(np.uint8).ravel()
            for start in range(0, self.length, _POSITIONS_PER_STEP):
                chunk = values[start : start + _POSITIONS_PER_STEP]
                bits = np.unpackbits(
                    plane_bytes[start // 8 :], count=len(chunk), bitorder="little"
                )
                for bit, bucket in enumerate(buckets):
                    indices = np.flatnonzero(bits == bit)
                    chunk[indices], buckets[bit] = (
                        bucket[: len(indices)],
                        bucket[len(indices) :],
                    )
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        values = np.zeros(len(positions), np.int64)
        for level, plane in enumerate(self.planes):
            bits = plane.view(np.uint8).ravel()[positions >> 3] >> (positions & 7) & 1
            values = values << 1 | bits
            positions = self._descend(level, bits, positions)
        return values

    def rank(self, value: int, ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of `value` before each position in `ends`."""
        positions = self._follow(value, np.append(0, ends))
        return positions[1:] - positions[0]

    def select(self, value: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `value` for each 0-based k in `ranks`."""
        positions = self._follow(value, np.array([0])) + ranks
        for level, bit in reversed(list(enumerate(self._bits(value)))):
            block_ranks = self.ones[level].astype(np.int64)
            if bit:
                positions -= self._zeros(level)
            else:
                block_ranks = np.arange(len(block_ranks)) * _BLOCK_BITS - block_ranks
            for start in range(0, len(positions), _POSITIONS_PER_STEP):
                chunk = positions[start : start + _POSITIONS_PER_STEP]
                chunk[:] = self._select_bit(level, bit, block_ranks, chunk)
        return positions

    def _bits(self, value: int) -> list[int]:
        return [value >> shift & 1 for shift in reversed(range(len(self.planes)))]

    def _follow(self, value: int, positions: np.ndarray) -> np.ndarray:
        if not 0 <= value < 2 ** len(self.planes):
            return np.zeros_like(positions)
        for level, bit in enumerate(self._bits(value)):
            positions = self._descend(level, bit, positions)
        return positions

    def _descend(
        self, level: int, bits: np.ndarray | int, positions: np.ndarray
    ) -> np.ndarray:
        ones = self._ones_before(level, positions)
        return np.where(bits, self._zeros(level) + ones, positions - ones)

    def _zeros(self, level: int) -> int:
        return self.length - self._ones_before(level, np.array([self.length]))[0]

    def _ones_before(self, level: int, positions: np.ndarray) -> np.ndarray:
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        shifts = np.clip(
            64 * np.arange(1, _WORDS_PER_BLOCK + 1) - bit_offsets[:, None], 0, 64
        )
        words = self.planes[level, blocks] << shifts.astype(np.uint64)
        return self.ones[level, blocks] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )

    def _select_bit(
        self, level: int, bit: int, block_ranks: np.ndarray, ranks: np.ndarray
    ) -> np.ndarray:
        blocks = np.searchsorted(block_ranks, ranks, side="right") - 1
        unique_blocks, inverse = np.unique(blocks, return_inverse=True)
        bits = np.unpackbits(
            self.planes[level, unique_blocks].view(np.uint8), bitorder="little"
        )
        matches = np.flatnonzero(bits == bit)
        offsets = np.searchsorted(matches, inverse * _BLOCK_BITS)
        return (
            blocks * _BLOCK_BITS
            + matches[offsets + ranks - block_ranks[blocks]] % _BLOCK_BITS
        )

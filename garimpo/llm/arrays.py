"""NumPy and Arrow helpers for the work that a task does on one batch of rows."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = values ^ (values >> 30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def extend_hash(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """The hashes of sequences after one more value is appended to each."""
    return mix(hashes * GOLDEN_GAMMA + values)


def dense_ids(values: np.ndarray | pa.Array) -> np.ndarray:
    """Number the distinct values from 0, in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of the given lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges `start, ..., start + length - 1`, one after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each item of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each run of `values`; 0 for an empty run."""
    sums = np.zeros(len(bounds) - 1, dtype)
    filled = np.diff(bounds) > 0
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=dtype)
    return sums


def as_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """An Arrow array with one list per run."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """The runs of `lists.flatten()` that make up each list. A null list is empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def as_binary(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """An Arrow array with the bytes of each run."""
    offsets = (bounds * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def raw_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an Arrow array of strings or binaries, and the run of each value."""
    bounds = lengths_to_offsets(pc.binary_length(strings).fill_null(0).to_numpy())
    if not bounds[-1]:
        return np.empty(0, np.uint8), bounds
    wide = strings.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    first = np.frombuffer(offsets, np.int64)[wide.offset]
    return np.frombuffer(data, np.uint8, bounds[-1], first), bounds


def as_strings(strings: pa.Array) -> list[str]:
    """`to_pylist` for strings, several times as fast."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes, that of their last item aside, add up to under `limit`."""
    firsts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return (slice(*ends) for ends in pairwise([*firsts, len(sizes)]))


def iter_array_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """`cuts` for texts by their bytes, or for lists by their items.

    After the last one, freed memory goes back to the system. Workers outlive their tasks, and
    would otherwise each keep the most that they ever needed.
    """
    measure = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    yield from slices_by_size(measure(values).fill_null(0).to_numpy(), limit)
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], by: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches small enough that per-word arrays stay in the processor's cache."""
    return (
        batch[part] for batch in batches for part in iter_array_slices(batch[by], limit)
    )


def map_slices(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], dict],
    schema: str,
    by: str = "text",
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Replace each small batch of whole rows by the columns that `work` makes of it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(work(batch)) for batch in split_batches(batches, by, limit)
        )

    return rows.mapInArrow(run, schema)

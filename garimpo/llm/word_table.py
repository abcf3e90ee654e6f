"""A lookup table with one row per distinct word, split for skew-aware joins to word occurrences.

Word frequencies are highly skewed: a few words make up most of any text, while the vocabulary
grows without bound. The most frequent words, up to the broadcast limit, therefore use a broadcast
join. Only occurrences of the remaining words are shuffled, and none of those is a hot key.
"""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, log2, octet_length

from garimpo.llm.arrays import as_lists, lengths_to_offsets, list_offsets, segment_sums
from garimpo.operators.lookup import broadcast_limit

# Hash table overhead per row in bytes, excluding the values.
_ROW_OVERHEAD = 80


@dataclass(frozen=True)
class WordTable:
    """Rows of `word`, `count` and extra columns. `rare` is None if all words are `frequent`."""

    frequent: DataFrame
    rare: DataFrame | None
    distinct_words: int
    occurrences: int

    @classmethod
    def of(cls, words: DataFrame, value_bytes: Column | int = 0) -> "WordTable":
        """Split materialised `words` by frequency. `value_bytes` is the extra payload per row."""
        bucket = floor(2 * log2("count"))
        row_bytes = octet_length("word") + value_bytes + _ROW_OVERHEAD
        stats = (
            words.groupBy(bucket)
            .agg(F.sum(row_bytes), count("*"), F.sum("count"))
            .collect()
        )
        totals = sum(row[2] for row in stats), sum(row[3] for row in stats)
        remaining_bytes = broadcast_limit(words.sparkSession)
        for bucket_id, bucket_bytes, *_ in sorted(stats, reverse=True):
            remaining_bytes -= bucket_bytes
            if remaining_bytes < 0:
                return cls(
                    words.filter(bucket > bucket_id),
                    words.filter(bucket <= bucket_id),
                    *totals
                )
        return cls(words, None, *totals)

    def broadcast(self, value_col: str) -> Broadcast:
        """Broadcast the frequent words and `value_col` as two Arrow arrays for map-side joins."""
        columns = self.frequent.select("word", value_col).toArrow().columns
        arrays = tuple(column.combine_chunks() for column in columns)
        return self.frequent.sparkSession.sparkContext.broadcast(arrays)

    def join_rare(self, occurrences: DataFrame) -> DataFrame:
        """Inner join `occurrences` to the rare words on `word`."""
        return occurrences.join(self.rare.hint("merge"), "word")


def join_frequent(
    words: pa.ListArray, frequent: pa.Array
) -> tuple[pa.Array, pa.ListArray]:
    """Map-side hash join: return each word's `frequent` index and each list's unmatched words."""
    flat_words = words.flatten()
    indices = pc.index_in(flat_words, frequent)
    is_unmatched = indices.is_null()
    n_unmatched = segment_sums(
        is_unmatched.to_numpy(zero_copy_only=False), list_offsets(words)
    )
    return indices, as_lists(
        flat_words.filter(is_unmatched), lengths_to_offsets(n_unmatched)
    )

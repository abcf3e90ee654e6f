"""On-disk storage for a tokenised corpus, with one wavelet matrix per shard.

Each document's token ids are terminated with an end-of-document id and concatenated in `doc_id`
order. The sequence is sharded at document boundaries. Each shard is a compressed single-row
Parquet file in `shards/` holding the bit planes, their rank counts and the document metadata.
`index/` stores the global start offset of each shard. Tokens can be read, counted or located
without decoding the shard.

Spark writes both directories, so failed or retried tasks leave no partial files behind.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from garimpo.llm.arrays import as_binary, as_lists, lengths_to_offsets, split_batches
from garimpo.llm.byte_level import (
    PACKED_ID_DTYPE,
    encode_texts,
    encode_words,
    load_tokenizer,
    piece_lengths,
)
from garimpo.llm.corpus import keyed_texts
from garimpo.llm.wavelet import WaveletMatrix
from garimpo.llm.words import WordCache
from garimpo.operators.lookup import join_lookup
from garimpo.operators.ordered import OrderedGroups
from garimpo.sources.folders import require_complete, write_folder

_SHARD_SCHEMA = (
    "shard long, length long, doc_ids array<long>, doc_lengths array<long>, "
    "planes binary, ones binary"
)
_INDEX_SCHEMA = "shard long, start long, end long"
_SLICE_BYTES = 4 << 20


def write_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    path: str,
    eos_id: int,
    shard_tokens: int = 1 << 24,
) -> "TokenFiles":
    """Encode full texts with a byte-level BPE tokenizer and write the shards to a new `path`.

    A shard is flushed once it reaches `shard_tokens` ids or its partition ends, but never within a
    document. A null or empty text is encoded as just `eos_id`. Null `doc_id`s sort first. Rows with
    duplicate ids are all written, ordered by text hash. Extra columns are ignored, and empty input
    produces no shards.
    """
    spark = documents.sparkSession
    tokenizer = load_tokenizer(tokenizer_path)
    lengths = piece_lengths(tokenizer)
    tokenizer_broadcast = spark.sparkContext.broadcast((tokenizer, lengths))
    n_levels = max(len(lengths) - 1, eos_id).bit_length()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[_TokenChunk]:
        encode = WordCache(partial(encode_words, *tokenizer_broadcast.value))
        for batch in split_batches(batches, limit=min(shard_tokens, _SLICE_BYTES)):
            ids, offsets = encode_texts(batch["text"], encode)
            downcast_ids = ids.astype(np.min_scalar_type(2**n_levels - 1))
            yield _TokenChunk(
                batch["doc_id"],
                np.diff(offsets) + 1,
                np.insert(downcast_ids, offsets[1:], eos_id),
            )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_ids, chunks = count(TaskContext.get().partitionId() << 32), []
        for chunk in encode_batches(batches):
            chunks.append(chunk)
            if sum(len(c.ids) for c in chunks) >= shard_tokens:
                yield _shard_row(next(shard_ids), chunks, n_levels)
                chunks = []
        if chunks:
            yield _shard_row(next(shard_ids), chunks, n_levels)

    sort_keys = "doc_id", "text_hash"
    texts = (
        keyed_texts(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards = texts.select("doc_id", "text").mapInArrow(build_shards, _SHARD_SCHEMA)
    shards.write.option("maxRecordsPerFile", 1).parquet(
        f"{path}/shards", compression="zstd"
    )

    sizes = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{path}/shards")
        .select("shard", "length")
    )
    ends = (
        OrderedGroups.of(sizes, [], ["shard"])
        .with_running_total("end", col("length"))
        .rows
    )
    start = (col("end") - col("length")).alias("start")
    write_folder(ends.select("shard", start, "end"), f"{path}/index", "parquet")
    return TokenFiles(spark, path)


class _TokenChunk(NamedTuple):
    doc_ids: pa.Array
    doc_lengths: np.ndarray
    ids: np.ndarray


def _shard_row(
    shard_id: int, chunks: list[_TokenChunk], n_levels: int
) -> pa.RecordBatch:
    doc_ids, doc_lengths, ids = zip(*chunks)
    doc_ids = pa.concat_arrays(doc_ids)
    matrix = WaveletMatrix.of(np.concatenate(ids), n_levels)
    return pa.record_batch(
        {
            "shard": [shard_id],
            "length": [matrix.length],
            "doc_ids": as_lists(doc_ids, [0, len(doc_ids)]),
            "doc_lengths": [np.concatenate(doc_lengths)],
            "planes": [matrix.planes.tobytes()],
            "ones": [matrix.ones.tobytes()],
        }
    )


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: pa.Array
    doc_bounds: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def of(cls, row: pa.StructScalar) -> "_Shard":
        planes = row["planes"].as_buffer()
        ones = row["ones"].as_buffer()
        matrix = WaveletMatrix.from_bytes(row["length"].as_py(), planes, ones)
        doc_offsets = lengths_to_offsets(row["doc_lengths"].values.to_numpy())
        return cls(row["start"].as_py(), row["doc_ids"].values, doc_offsets, matrix)

    def count(self, token_id: int) -> int:
        return int(self.matrix.rank(token_id, self.doc_bounds[-1:])[0])


@dataclass(frozen=True)
class TokenFiles:
    """Query interface for the output of `write_tokens`. Each task processes whole shards."""

    spark: SparkSession
    path: str

    def documents(self) -> DataFrame:
        """Return `doc_id`, global `start`, `n_tokens` and little-endian 32-bit `packed_ids`."""

        def read_documents(shard: _Shard) -> dict:
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.doc_bounds[:-1],
                "n_tokens": np.diff(shard.doc_bounds),
                "packed_ids": as_binary(
                    shard.matrix.values().astype(PACKED_ID_DTYPE), shard.doc_bounds
                ),
            }

        return self._per_shard(
            read_documents, "doc_id long, start long, n_tokens long, packed_ids binary"
        )

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return the `token_id` at each `position` in `[start, end)`, clipped to the corpus."""

        def read_range(shard: _Shard) -> dict:
            local_range = np.array([start, end]) - shard.start
            local_pos = np.arange(*np.clip(local_range, 0, shard.matrix.length))
            return {
                "position": shard.start + local_pos,
                "token_id": shard.matrix.access(local_pos),
            }

        overlapping = self._read("index", _INDEX_SCHEMA).filter(
            f"start < {end:d} AND end > {start:d}"
        )
        min_shard, max_shard = overlapping.agg(F.min("shard"), F.max("shard")).first()
        shard_filter = col("shard").between(lit(min_shard), lit(max_shard))
        return self._per_shard(read_range, "position long, token_id long", shard_filter)

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return the occurrence `count` of each requested `token_id`."""
        unique_ids = np.unique(np.array(token_ids, np.int64))

        def count_in_shard(shard: _Shard) -> dict:
            counts = np.array(
                [shard.count(token_id) for token_id in unique_ids.tolist()], np.int64
            )
            return {"token_id": unique_ids, "count": counts}

        partial_counts = self._per_shard(count_in_shard, "token_id long, count long")
        return partial_counts.groupBy("token_id").agg(F.sum("count").alias("count"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every `position` of a token, with its `doc_id` and `offset` in that document."""

        def find_occurrences(shard: _Shard) -> dict:
            local_pos = shard.matrix.select(token_id, np.arange(shard.count(token_id)))
            doc_indices = np.searchsorted(shard.doc_bounds, local_pos, side="right") - 1
            return {
                "position": shard.start + local_pos,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": local_pos - shard.doc_bounds[doc_indices],
            }

        return self._per_shard(
            find_occurrences, "position long, doc_id long, offset long"
        )

    def _read(self, folder: str, schema: str) -> DataFrame:
        require_complete(self.spark, f"{self.path}/index")
        return self.spark.read.schema(schema).parquet(f"{self.path}/{folder}")

    def _per_shard(
        self,
        shard_fn: Callable[[_Shard], dict],
        schema: str,
        shard_filter: Column | str = "true",
    ) -> DataFrame:
        def map_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_struct_array())
            return (pa.record_batch(shard_fn(_Shard.of(row))) for row in rows)

        shards = self._read("shards", _SHARD_SCHEMA).filter(shard_filter)
        indexed_shards = join_lookup(
            shards, self._read("index", _INDEX_SCHEMA), ["shard"], "inner"
        )
        return indexed_shards.mapInArrow(map_shards, schema)

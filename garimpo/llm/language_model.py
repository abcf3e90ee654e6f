"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter.

Follows Talbot and Osborne, "Smoothed Bloom filter language models", 2007. A count `c` is quantised
to the level `1 + floor(log(c))`, and the n-gram is inserted once for each level up to that.
Probing level 1, 2, ... until the first miss recovers the level, which is never underestimated and
rarely overestimated. The n-grams themselves are not stored, so each takes about two bytes.

Every n-gram in the training texts is counted. The filter is hash-partitioned into shards, each
built by one task and sized to its contents, so the error rate is independent of corpus size.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    explode,
    length,
    lit,
    log10,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    translate,
    when,
    xxhash64,
)

from garimpo.llm.arrays import (
    GOLDEN_GAMMA,
    as_binary,
    as_lists,
    lengths_to_offsets,
    extend_hash,
    map_slices,
    concat_ranges,
    raw_bytes,
    segment_sums,
    split_batches,
)
from garimpo.llm.bloom import cell_indices, contains, empty_filter, insert
from garimpo.llm.corpus import ROW_KEY, keyed_texts, sanitize_text
from garimpo.llm.word_table import WordTable, join_frequent
from garimpo.llm.words import Words
from garimpo.sources.workspace import materialize

# The end-of-text token and its hash. Real words are never empty, so the token is unambiguous.
_END, _END_HASH = "", GOLDEN_GAMMA
_NGRAMS_PER_SHARD = 4_000_000
_MIN_SHARDS = 64
_SLICES_PER_COUNT = 16
_JOIN_SLICE_BYTES = 4 << 20
_BLOCK_BYTES = 8 << 20
_SCORES_SCHEMA = "doc_id long, id_hash int, text_hash long, n_tokens long, score double"


@dataclass(frozen=True)
class NgramOptions:
    """Hyperparameters of the n-gram model.

    `order` is the maximum n-gram length. `base` is the ratio between consecutive count levels.
    `bits_per_entry` sets the false-positive rate of a probe: about 1% at 12 bits and 0.1% at 24.
    `weight` is the interpolation weight of an observed context against the next shorter one.
    """

    order: int = 2
    base: float = 2.0
    bits_per_entry: int = 12
    weight: float = 0.3

    def __post_init__(self):
        if (
            self.order < 1
            or self.base <= 1
            or self.bits_per_entry < 4
            or not 0 <= self.weight < 1
        ):
            raise ValueError(f"unusable options: {self}")

    @property
    def level_floors(self) -> np.ndarray:
        """The minimum count of each level, starting at level 1."""
        return np.unique(
            np.ceil(self.base ** np.arange(math.log(2**63, self.base) + 1))
        )

    def level_of(self, counts: np.ndarray) -> np.ndarray:
        """Quantise counts to levels."""
        return np.searchsorted(self.level_floors, counts, side="right")

    def count_of(self, levels: np.ndarray) -> np.ndarray:
        """Estimate counts as the geometric mean of each level's bounds, or 0 for level 0."""
        floors = self.level_floors
        return np.append(0, np.sqrt(floors[:-1] * (floors[1:] - 1))).take(
            levels, mode="clip"
        )


@dataclass(frozen=True)
class NgramModel:
    """A fitted model: the Bloom filter as (`shard`, `cells`) rows, plus exact unigram counts."""

    shards: DataFrame
    shard_count: int
    tokens: WordTable
    options: NgramOptions


def fit(documents: DataFrame, options: NgramOptions = NgramOptions()) -> NgramModel:
    """Fit a model by counting all n-grams in the documents, including duplicate rows.

    Texts are split on whitespace, with only ASCII letters lowercased. An end token is appended,
    which also serves as the context of the first word. Null texts are treated as empty.
    """
    texts = documents.select(sanitize_text().alias("text"))
    tokens = WordTable.of(
        materialize(_explode_tokens(texts).groupBy("word").count(), "tokens")
    )
    shard_count = max(
        _MIN_SHARDS, options.order * tokens.occurrences // _NGRAMS_PER_SHARD
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(split_batches(batches), _SLICES_PER_COUNT):
            keys = np.concatenate(
                [_Ngrams.of(batch["text"], options.order).all for batch in chunk]
            )
            yield _pack_by_shard(*np.unique(keys, return_counts=True), shard_count)

    def build_shard(group: pa.Table) -> pa.Table:
        keys, inverse = np.unique(
            _unpack(group["keys"], np.uint64), return_inverse=True
        )
        levels = options.level_of(
            np.bincount(inverse, _unpack(group["values"], np.int64))
        )
        cells = empty_filter(int(levels.sum()) * options.bits_per_entry)
        for level in range(1, levels.max() + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            insert(cells, extend_hash(keys, level))
        return pa.table({"shard": group["shard"][:1], "cells": [cells.tobytes()]})

    partial_counts = texts.mapInArrow(
        count_ngrams, "shard long, keys binary, values binary"
    )
    shards = partial_counts.groupBy("shard").applyInArrow(
        build_shard, "shard long, cells binary"
    )
    return NgramModel(materialize(shards, "ngram-filter"), shard_count, tokens, options)


def score(
    documents: DataFrame, model: NgramModel, max_filter_bytes: int = 256 << 20
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row.

    `score` is the log10 probability of the whole text under the model, with each order
    interpolated with the one below. `base_score` is the log10 probability under exact unigram
    counts with add-0.5 smoothing, and `n_known` counts the tokens seen in training.

    A null or empty text is scored as just the end token. Duplicate rows and rows with a null id
    are scored normally, and extra columns are ignored. A model fitted on no documents returns 0.

    Filters of up to `max_filter_bytes` are broadcast. For larger filters, lookups are shuffled to
    the shards instead. Both strategies give the same results.
    """
    texts = keyed_texts(documents)
    tokens = model.tokens
    smoothed_total = tokens.occurrences + 0.5 * (tokens.distinct_words + 1)
    filter_bytes = model.shards.agg(F.sum(octet_length("cells"))).first()[0] or 0
    if filter_bytes <= max_filter_bytes:
        scores = _score_by_broadcast(texts, model, smoothed_total, filter_bytes)
    else:
        scores = _score_by_shuffle(texts, model, smoothed_total)
    unknown_score = (col("n_tokens") - col("n_known")) * math.log10(
        0.5 / smoothed_total
    )
    return (
        scores.join(_score_known_tokens(texts, tokens, smoothed_total), ROW_KEY)
        .withColumn("base_score", col("known_score") + unknown_score)
        .select("doc_id", "n_tokens", "n_known", "base_score", "score")
    )


def _score_known_tokens(
    texts: DataFrame, tokens: WordTable, smoothed_total: float
) -> DataFrame:
    """Count (`n_known`) and score (`known_score`) the in-vocabulary tokens for each `ROW_KEY`."""
    frequent_tokens = tokens.broadcast("count")

    def score_frequent_tokens(batch: pa.RecordBatch) -> dict:
        vocab, counts = frequent_tokens.value
        words = Words.of(pc.ascii_lower(batch["text"]))
        strings = pa.concat_arrays([words.strings(), pa.array([_END])])
        token_indices = np.insert(
            np.arange(len(words.starts)), words.bounds[1:], len(words.starts)
        )
        offsets = lengths_to_offsets(words.counts + 1)
        vocab_indices, unmatched = join_frequent(
            as_lists(strings.take(token_indices), offsets), vocab
        )
        token_counts = counts.take(vocab_indices).fill_null(0).to_numpy()
        return {name: batch[name] for name in ROW_KEY} | {
            "n_known": segment_sums(token_counts > 0, offsets),
            "known_score": segment_sums(
                np.log10((token_counts + 0.5) / smoothed_total) * (token_counts > 0),
                offsets,
                np.float64,
            ),
            "others": unmatched,
        }

    schema = "id_hash int, text_hash long, n_known long, known_score double, others array<string>"
    partial_scores = map_slices(
        texts, score_frequent_tokens, schema, limit=_JOIN_SLICE_BYTES
    )
    partial_scores = partial_scores.withColumn("copies", lit(1))
    if tokens.rare is not None:
        partial_scores = materialize(partial_scores, "frequent-tokens")
        unmatched = partial_scores.select(*ROW_KEY, explode("others").alias("word"))
        score_cols = {
            "n_known": lit(1),
            "known_score": log10((col("count") + 0.5) / smoothed_total),
        }
        rare_scores = unmatched.join(tokens.rare.hint("merge"), "word").withColumns(
            score_cols
        )
        partial_scores = partial_scores.unionByName(
            rare_scores, allowMissingColumns=True
        )
    # Duplicate rows share a key, so divide by the number of copies.
    return partial_scores.groupBy(ROW_KEY).agg(
        (F.sum("n_known") / F.sum("copies")).cast("long").alias("n_known"),
        (F.sum("known_score") / F.sum("copies")).alias("known_score"),
    )


def _explode_tokens(texts: DataFrame) -> DataFrame:
    """Explode texts into one row per token.

    `translate` is slow, so it is only used for non-ASCII words that contain ASCII capitals.
    """
    word = col("word")
    lowercased = (
        when(length(word) == octet_length(word), lower(word))
        .when(word.rlike("[A-Z]"), translate(word, ascii_uppercase, ascii_lowercase))
        .otherwise(word)
    )
    words = explode(regexp_extract_all("text", lit(r"\S++|\z"), 0)).alias("word")
    return texts.select(words).withColumn("word", lowercased)


@dataclass(frozen=True)
class _Ngrams:
    """Hash keys and validity masks of the n-grams ending at each token, one array per order."""

    keys: list[np.ndarray]
    exists: list[np.ndarray]
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> "_Ngrams":
        words = Words.of(pc.ascii_lower(texts))
        keys = [np.insert(words.hashes(), words.bounds[1:], _END_HASH)]
        while len(keys) < order:
            keys.append(extend_hash(np.roll(keys[-1], 1), keys[0]))
        positions = concat_ranges(0, words.counts + 1)
        return cls(
            keys,
            [positions >= context_size - 1 for context_size in range(order)],
            words.counts + 1,
        )

    @property
    def all(self) -> np.ndarray:
        return np.concatenate(
            [keys[exists] for keys, exists in zip(self.keys, self.exists)]
        )


def _score_batch(
    batch: pa.RecordBatch,
    lookup_levels: Callable[[np.ndarray], np.ndarray],
    options: NgramOptions,
    smoothed_total: float,
) -> dict:
    def estimate_counts(keys: np.ndarray) -> np.ndarray:
        encoded = pc.dictionary_encode(keys)
        return options.count_of(lookup_levels(encoded.dictionary.to_numpy())).take(
            encoded.indices
        )

    ngrams = _Ngrams.of(batch["text"], options.order)
    counts = estimate_counts(ngrams.keys[0])
    probs = np.minimum((counts + 0.5) / smoothed_total, 1)
    for keys, exists in zip(ngrams.keys[1:], ngrams.exists[1:]):
        context_counts = np.roll(counts, 1) * exists
        # An n-gram cannot be more frequent than its prefix or suffix. Applying this bound saves
        # probes and corrects false positives.
        counts = np.minimum(context_counts, counts)
        to_probe = np.flatnonzero(counts)
        counts[to_probe] = np.minimum(counts[to_probe], estimate_counts(keys[to_probe]))
        probs += (
            options.weight
            * (context_counts > 0)
            * (counts / np.maximum(context_counts, 1) - probs)
        )
    scores = segment_sums(
        np.log10(probs), lengths_to_offsets(ngrams.lengths), np.float64
    )
    key_cols = {name: batch[name] for name in ("doc_id", *ROW_KEY)}
    return key_cols | {"n_tokens": ngrams.lengths, "score": scores}


def _probe(
    cells: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Look up the level of each key. Shard `s` spans `sizes[s]` cells starting at `offsets[s]`."""
    shards = cell_indices(keys, len(sizes))
    levels = np.zeros(len(keys), np.int64)
    active, level = np.flatnonzero(sizes[shards]), 1
    while len(active):
        entries = extend_hash(keys[active], level)
        shard = shards[active]
        active = active[
            contains(
                cells, entries, offsets[shard] + cell_indices(entries, sizes[shard])
            )
        ]
        levels[active] = level
        level += 1
    return levels


def _score_by_broadcast(
    texts: DataFrame, model: NgramModel, smoothed_total: float, filter_bytes: int
) -> DataFrame:
    cells = np.empty(filter_bytes // 8, np.uint64)
    cursor = 0
    offsets, sizes = np.zeros((2, model.shard_count), np.int64)
    for shard, shard_data in model.shards.toLocalIterator():
        offsets[shard], sizes[shard] = cursor, len(shard_data) // 8
        cursor += sizes[shard]
        cells[offsets[shard] : cursor] = np.frombuffer(shard_data, np.uint64)
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(
        (cells, offsets, sizes)
    )
    options = model.options

    def score_slice(batch: pa.RecordBatch) -> dict:
        return _score_batch(
            batch,
            lambda keys: _probe(*broadcast_filter.value, keys),
            options,
            smoothed_total,
        )

    return map_slices(texts, score_slice, _SCORES_SCHEMA)


def _score_by_shuffle(
    texts: DataFrame, model: NgramModel, smoothed_total: float
) -> DataFrame:
    """Score texts in blocks, shuffling each block's distinct n-grams to the shards for lookup."""
    options = model.options
    shard_count = model.shard_count
    block_count = (
        texts.agg(F.sum(octet_length("text") + 64)).first()[0] or 0
    ) // _BLOCK_BYTES
    block_id = pmod(xxhash64(*ROW_KEY), lit(block_count + 1))
    blocks = texts.distinct().withColumn("block", block_id)
    response_schema = "shard long, keys binary, values binary, block long"

    def build_requests(block: pa.Table) -> pa.Table:
        ngrams = _Ngrams.of(block["text"].combine_chunks(), options.order)
        packed = pa.table(
            _pack_by_shard(*np.unique(ngrams.all, return_counts=True), shard_count)
        )
        block_ids = pa.repeat(block["block"][0], len(packed))
        return packed.drop_columns("values").append_column("block", block_ids)

    def probe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = cells = None
        for batch in batches:
            responses = []
            for row in batch.to_pylist():
                if row["cells"] is not None:
                    shard = row["shard"]
                    cells = np.frombuffer(row["cells"], np.uint64)
                elif row["shard"] == shard:
                    keys = np.frombuffer(row["keys"], np.uint64)
                    levels = _probe(cells, np.array([0]), np.array([len(cells)]), keys)
                    hits = keys[levels > 0].tobytes(), levels[levels > 0].tobytes()
                    responses.append((shard, *hits, row["block"]))
            if responses:
                yield pa.record_batch(
                    list(zip(*responses)), ["shard", "keys", "values", "block"]
                )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        known_keys = pa.array(_unpack(responses["keys"], np.uint64))
        levels = pa.array(_unpack(responses["values"], np.int64))

        def lookup_levels(keys: np.ndarray) -> np.ndarray:
            return levels.take(pc.index_in(keys, known_keys)).fill_null(0).to_numpy()

        return pa.table(
            _score_batch(
                block.combine_chunks().to_batches()[0],
                lookup_levels,
                options,
                smoothed_total,
            )
        )

    requests = blocks.groupBy("block").applyInArrow(
        build_requests, "shard long, keys binary, block long"
    )
    responses = (
        model.shards.unionByName(requests, allowMissingColumns=True)
        .repartition("shard")
        .sortWithinPartitions("shard", asc_nulls_first("block"))
        .mapInArrow(probe_shards, response_schema)
    )
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    scores = cogrouped.applyInArrow(score_block, _SCORES_SCHEMA).drop("doc_id")
    return texts.select("doc_id", *ROW_KEY).join(
        scores.dropDuplicates(ROW_KEY), ROW_KEY
    )


def _pack_by_shard(
    keys: np.ndarray, values: np.ndarray, shard_count: int
) -> pa.RecordBatch:
    """Pack sorted keys and their values into one row per shard."""
    shards = cell_indices(keys, shard_count)
    offsets = np.flatnonzero(np.diff(shards, prepend=-1, append=shard_count))
    packed = {"keys": as_binary(keys, offsets), "values": as_binary(values, offsets)}
    return pa.record_batch({"shard": shards[offsets[:-1]]} | packed)


def _unpack(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return raw_bytes(column.combine_chunks())[0].view(dtype)

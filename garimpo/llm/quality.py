"""Quality filtering with two fixed rules and outlier detection per language and source.

Distributions vary by language and source, so outlier detection has no fixed per-feature thresholds.
A document is rejected when its feature vector lies far from the robust center of its group. The
estimate tolerates up to 25% outliers in a group.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asin,
    col,
    log,
    sqrt,
    struct,
    to_json,
    try_divide,
    when,
)

from garimpo.llm.arrays import as_binary, dense_ids, map_slices, segment_sums
from garimpo.llm.corpus import sanitize_text
from garimpo.llm.robust import chi_square_quantile, fit_estimates, squared_distance
from garimpo.llm.words import Windows, Words, isin_bytes, utf8_start_mask
from garimpo.operators.lookup import join_lookup
from garimpo.sources.workspace import materialize

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Differences in the transformed features below these values are considered negligible.
TOLERANCES = {
    "word_length": 0.04,
    "symbols": 0.02,
    "non_letters": 0.03,
    "capitals": 0.04,
    "repeated_lines": 0.12,
    "repeated_words": 0.10,
}

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
)
_REPEAT_WINDOW = 3
_VISIBLE_ASCII = [bytes([byte]) for byte in range(0x21, 0x7F)]
_CAPITALS = b"".join(filter(bytes.isupper, _VISIBLE_ASCII))
_NON_LETTERS = b"".join(byte for byte in _VISIBLE_ASCII if not byte.isalpha())


def text_statistics(documents: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `lang`, `source` and counts computed over its full text.

    `n_words` counts whitespace-separated words and `word_chars` their code points. `n_lines` counts
    non-blank lines and `n_dup_lines` those that duplicate an earlier line. `n_repeat_words` counts
    words covered by a repeated word trigram. `n_symbols`, `n_capitals` and `n_non_letters` count
    ASCII characters. All counts are 0 for null or empty text.
    """
    metadata_columns = ["doc_id", "lang", "source"]
    metadata_fields = [
        f"{name} {dtype}" for name, dtype in documents.select(metadata_columns).dtypes
    ]
    schema = ", ".join(metadata_fields + [f"{name} long" for name in _COUNT_COLUMNS])

    def compute_statistics(batch: pa.RecordBatch) -> dict:
        return {name: batch[name] for name in metadata_columns} | dict(
            zip(_COUNT_COLUMNS, _compute_text_counts(batch["text"]))
        )

    return map_slices(
        documents.select(*metadata_columns, sanitize_text().alias("text")),
        compute_statistics,
        schema,
    )


def evaluate_quality(
    documents: DataFrame, false_positive_rate: float = 1e-9, support: float = 0.75
) -> DataFrame:
    """Return `text_statistics` with `base_failed`, the robust `distance` and a `kept` flag.

    A document fails the base rules if it is too short (including null or empty) or too repetitive,
    and then has a null distance. All other rows, including duplicates, are used to fit the estimate
    for their language and source, with null treated as a regular grouping value. They are kept
    unless the p-value of their distance, assuming normality, is below `false_positive_rate`. Groups
    with one document or only identical documents have no outliers. Extra columns are ignored.
    """
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    stats = text_statistics(documents).withColumn("base_failed", base_failed)
    group_key = to_json(struct("lang", "source"))
    features = materialize(
        stats.withColumns({"group": group_key} | _transformed_features()),
        "text-statistics",
    )

    base_passed = ~col("base_failed")
    estimates = fit_estimates(features.filter(base_passed), TOLERANCES, support)
    distance = when(base_passed, sqrt(squared_distance(list(TOLERANCES))))
    max_distance = chi_square_quantile(1 - false_positive_rate, len(TOLERANCES)) ** 0.5
    return (
        join_lookup(features, estimates, ["group"])
        .select(*stats.columns, distance.alias("distance"))
        .withColumn("kept", base_passed & (col("distance") <= max_distance))
    )


def _transformed_features() -> dict[str, Column]:
    """Transform the counts into features that are roughly normally distributed for typical text."""

    def ratio(numerator: str, denominator: str) -> Column:
        return try_divide(numerator, denominator)

    def arcsine_sqrt_ratio(numerator: str, denominator: str) -> Column:
        return asin(sqrt(ratio(numerator, denominator)))

    return {
        "word_length": log(ratio("word_chars", "n_words")),
        "symbols": arcsine_sqrt_ratio("n_symbols", "word_chars"),
        "non_letters": arcsine_sqrt_ratio("n_non_letters", "word_chars"),
        "capitals": arcsine_sqrt_ratio("n_capitals", "word_chars"),
        "repeated_lines": arcsine_sqrt_ratio("n_dup_lines", "n_lines"),
        "repeated_words": arcsine_sqrt_ratio("n_repeat_words", "n_words"),
    }


def _compute_text_counts(texts: pa.Array) -> tuple[np.ndarray, ...]:
    words = Words.of(texts)

    def count_per_text(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), words.text_bounds))

    n_symbols, n_capitals, n_non_letters = (
        count_per_text(isin_bytes(words.data, char_class))
        for char_class in (SYMBOLS, _CAPITALS, _NON_LETTERS)
    )
    word_bytes = segment_sums(words.ends - words.starts, words.bounds)
    word_chars = word_bytes - count_per_text(~utf8_start_mask(words.data))
    n_lines, n_dup_lines = _line_counts(words)
    n_repeat_words = _count_repeated_words(words)
    return (
        words.counts,
        word_chars,
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        n_lines,
        n_capitals,
        n_non_letters,
    )


def _line_counts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines and how many of them duplicate an earlier line."""
    line_offsets = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
    has_word = np.diff(np.searchsorted(words.starts, line_offsets)) > 0
    text_indices = (
        np.searchsorted(words.text_bounds, line_offsets[:-1], side="right") - 1
    )
    line_keys = (text_indices << 32 | dense_ids(as_binary(words.data, line_offsets)))[
        has_word
    ]
    n_lines, n_distinct = (
        np.bincount(keys >> 32, minlength=len(words.counts))
        for keys in (line_keys, pc.unique(line_keys).to_numpy())
    )
    return n_lines, n_lines - n_distinct


def _count_repeated_words(words: Words) -> np.ndarray:
    ngrams = Windows.of(words, _REPEAT_WINDOW)
    text_ngram_ids = dense_ids(ngrams.owners << 32 | ngrams.ids())
    repeat_starts = ngrams.firsts[np.bincount(text_ngram_ids)[text_ngram_ids] > 1]
    is_repeated = np.zeros(len(words.starts), bool)
    for offset in range(_REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return segment_sums(is_repeated, words.bounds)

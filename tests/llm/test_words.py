"""Test the vectorized helpers against pure-Python reference implementations."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from garimpo.llm.arrays import slices_by_size, mix
from garimpo.llm.bloom import contains, empty_filter, insert
from garimpo.llm.words import Windows, WordCache, Words
from tests.llm import plain

FRAGMENTS = ["a", "b", "é", "\0", " ", "\n", "\xa0", "12345678"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1
)


def assert_same_equivalence_classes(keys, values):
    assert len(keys) == len(values)
    assert len(set(keys)) == len(set(values)) == len(set(zip(keys, values)))


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS, st.integers(1, 4))
def test_window_hashes_and_ids_match_iff_ngrams_are_equal(texts, size):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    tokenized = [plain.words(text) for text in texts]
    assert words.counts.tolist() == [len(tokens) for tokens in tokenized]
    windows = Windows.of(words, size, short_as_one=True)
    expected = [
        ngram
        for tokens in tokenized
        if tokens
        for ngram in plain.ngrams(tokens, min(size, len(tokens)))
    ]
    assert_same_equivalence_classes(windows.hashes().tolist(), expected)
    assert_same_equivalence_classes(windows.ids().tolist(), expected)


def test_slices_cover_input_without_splitting_items():
    slices = list(slices_by_size(np.array([4, 0, 5, 1, 90, 0, 3]), 10))
    assert [(s.start, s.stop) for s in slices] == [(0, 4), (4, 5), (5, 7)]
    assert list(slices_by_size(np.array([], int), 10)) == []


def test_full_cache_computes_misses_without_storing_them():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pc.binary_length(words)

    cache = WordCache(compute_lengths, max_bytes=100)
    long_word = "x" * 200
    results = [
        cache(pa.array(batch)).to_pylist()
        for batch in (["a", "bb", "a"], [long_word, "a"], [long_word])
    ]
    assert results == [[1, 2, 1], [200, 1], [200]]
    assert cache_misses == ["a", "bb", long_word, long_word]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    present, absent = mix(np.arange(200_000, dtype=np.uint64)).reshape(2, -1)
    bloom_filter = empty_filter(12 * len(present))
    insert(bloom_filter, present)
    assert contains(bloom_filter, present).all()
    assert contains(bloom_filter, absent).mean() < 0.015

"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import numpy as np
import pyarrow as pa
import pytest

from garimpo.llm import near_duplicates, queries
from garimpo.llm.near_duplicates import (
    SimilarityOptions,
    drop_near_duplicates,
    find_groups,
)
from garimpo.llm.sketching import EMPTY_BIN, Banding, ShingleSets
from tests.llm import plain
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    replace_random_words,
    create_edge_case_documents,
    generate_text,
    run_sql,
)
from tests.support import assert_rows_equal


def make_number_sequence(start, end):
    return " ".join(map(str, range(start, end)))


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_sketches_are_dense_and_as_accurate_as_independent_hashes(size):
    starts = [10_000 * pair + shift for pair in range(300) for shift in (0, size // 3)]
    shingle_sets = ShingleSets.of(
        pa.array([make_number_sequence(start, start + size) for start in starts]), 1
    )
    sketches = shingle_sets.sketches(128)
    jaccard_estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert (sketches != EMPTY_BIN).all()
    assert jaccard_estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert jaccard_estimates.var() < 1.2 * 0.25 / 128


def test_union_sketch_equals_elementwise_minimum():
    first, second, union = ShingleSets.of(
        pa.array(["a", "b c d", "d c b A"]), 1
    ).sketches(64)
    assert (np.minimum(first, second) == union).all()


def test_banding_is_derived_from_threshold():
    assert Banding.for_threshold(0.85, 256, 1e-5) == Banding(bands=36, rows=7)
    with pytest.raises(ValueError, match="too few"):
        Banding.for_threshold(0.1, 16, 1e-5)


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    texts = {
        3: make_number_sequence(0, 19),
        2: make_number_sequence(0, 22),
        1: make_number_sequence(3, 22),
        4: make_number_sequence(2, 20) + " x y",
    }
    groups_df = find_groups(documents(spark, texts.items()), SimilarityOptions(3, 0.85))
    assert_rows_equal(
        groups_df,
        [(1, 17, 1, True), (2, 20, 1, False), (3, 17, 1, False), (4, 18, 4, True)],
    )


def test_groups_match_reference_for_large_mixed_buckets(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_BLOCK_WEIGHT", 20_000)
    texts = [
        replace_random_words(generate_text(1, 120), seed, 1 + seed % 4)
        for seed in range(120)
    ]
    texts += [replace_random_words(texts[seed], -seed, 1) for seed in range(60)]
    texts += [
        f"{generate_text(2, 100)} {generate_text(seed, 4 + seed % 40)}"
        for seed in range(100, 200)
    ]
    texts_by_id = dict(enumerate(texts + texts[:20]))
    expected = plain.duplicate_groups(texts_by_id, 3, 0.85)
    assert 10 < sum(row[-1] for row in expected) < 200
    assert_rows_equal(
        find_groups(documents(spark, texts_by_id.items()), SimilarityOptions(3, 0.85)),
        expected,
    )


def test_find_groups_handles_edge_case_rows(spark):
    groups_df = find_groups(create_edge_case_documents(spark)).drop("n_shingles")
    canonical_rows = [
        (doc_id, doc_id, True)
        for doc_id in (1, 2, 3, 4, 5, 5, 7, 7, None, None, -9, 10, 11, 2**62)
    ]
    assert_rows_equal(groups_df, [*canonical_rows, (6, 5, False)])


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    deduplicated_df = drop_near_duplicates(create_edge_case_documents(spark))
    assert deduplicated_df.columns == create_edge_case_documents(spark).columns
    expected_ids = 1, 2, 3, 4, 5, 7, None, None, -9, 10, 11, 2**62
    assert_rows_equal(
        deduplicated_df.select("doc_id", *CONFLICTING_COLUMNS),
        [(doc_id, *["extra"] * len(CONFLICTING_COLUMNS)) for doc_id in expected_ids],
    )


def test_short_texts_form_one_shingle_and_case_folding_is_ascii_only(spark):
    texts = dict(enumerate(["a b", "A\n B", "b a", "ab", "É", "é", "", " ", None]))
    assert_rows_equal(
        find_groups(documents(spark, texts.items())),
        plain.duplicate_groups(texts, 5, 0.8),
    )


def test_empty_input(spark):
    assert_rows_equal(drop_near_duplicates(documents(spark, [])), [])


def test_sample_groups(spark, medium_data):
    expected = run_sql(medium_data, queries.NEAR_DUPLICATE_GROUPS_SQL)
    assert_rows_equal(queries.near_duplicate_groups(spark, medium_data), expected)

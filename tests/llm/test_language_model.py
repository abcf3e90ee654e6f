"""Test the Bloom filter language model against a dictionary-based reference model."""

import zlib

import numpy as np
import pytest

from garimpo.llm import queries
from garimpo.llm.language_model import NgramOptions, fit, score
from garimpo.operators.lookup import BROADCAST_SETTING
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
    read_sample_texts,
)
from tests.support import assert_rows_equal


def compute_reference_scores(train_texts, texts, options):
    def quantise(count):
        return float(quantised_counts[count])

    quantised_counts = options.count_of(options.level_of(np.arange(100_000)))
    return list(
        plain.ngram_scores(train_texts, texts, options.order, options.weight, quantise)
    )


@pytest.mark.parametrize(
    ("order", "filter_bytes", "word_bytes"),
    [(1, 1 << 28, 1 << 26), (3, 1 << 28, 9000), (3, 0, 0)],
)
def test_large_bloom_filter_matches_reference(
    spark, as_if_large, order, filter_bytes, word_bytes
):
    spark.conf.set(BROADCAST_SETTING, word_bytes)
    options = NgramOptions(order=order, bits_per_entry=4096)
    train_texts = [text for _, text in EDGE_CASE_ROWS]
    rows = [*EDGE_CASE_ROWS, (20, "UM ação nova"), (21, generate_text(1))]
    model = fit(create_edge_case_documents(spark), options)
    texts = [text for _, text in rows]
    expected = zip(
        rows,
        plain.unigram_scores(train_texts, texts),
        compute_reference_scores(train_texts, texts, options),
    )
    assert_rows_equal(
        score(create_edge_case_documents(spark, rows), model, filter_bytes),
        [
            (row[0], *unigram_stats, ngram_score)
            for row, unigram_stats, ngram_score in expected
        ],
    )


@pytest.mark.parametrize("base", [1.2, 2.0])
def test_quantisation_error_is_within_half_a_level(base):
    options = NgramOptions(base=base)
    counts = np.array([*range(1, 5000), 10**15])
    ratios = options.count_of(options.level_of(counts)) / counts
    assert ratios[0] == 1 and (np.abs(np.log(ratios)) <= np.log(base) / 2 + 1e-9).all()


@pytest.mark.parametrize("filter_bytes", [1 << 28, -1])
def test_empty_tables(spark, filter_bytes):
    empty_df = documents(spark, [])
    docs_df = documents(spark, [(1, "a b")])
    assert_rows_equal(
        score(docs_df, fit(empty_df), filter_bytes), [(1, 3, 0, 0.0, 0.0)]
    )
    assert_rows_equal(score(empty_df, fit(docs_df), filter_bytes), [])


def test_sample_scores(spark, medium_data):
    texts = read_sample_texts(medium_data)
    held_out_mask = [zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in texts]
    train_texts = [
        text
        for text, is_held_out in zip(texts.values(), held_out_mask)
        if not is_held_out
    ]
    n_train_tokens = sum(len(plain.words(text)) + 1 for text in train_texts)
    unigram_rows = zip(
        texts, held_out_mask, plain.unigram_scores(train_texts, texts.values())
    )
    scores_df = queries.language_model_scores(spark, medium_data)
    expected = [
        (doc_id, is_held_out, *stats[:2], n_train_tokens, stats[2])
        for doc_id, is_held_out, stats in unigram_rows
    ]
    assert_rows_equal(scores_df.drop("score"), expected)

    held_out_rows = scores_df.filter("held_out").collect()
    reference_scores = compute_reference_scores(
        train_texts, [texts[row.doc_id] for row in held_out_rows], NgramOptions()
    )
    assert sum(row.score for row in held_out_rows) == pytest.approx(
        sum(reference_scores), rel=0.01
    )
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )

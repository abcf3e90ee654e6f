"""Test text statistics against a Python reference, and robust estimates with injected outliers."""

import math
from itertools import combinations

import numpy as np
import pytest

from garimpo.llm import queries
from garimpo.llm.quality import evaluate_quality
from garimpo.llm.robust import chi_square_cdf, chi_square_quantile, fit_estimates
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
    read_sample_texts,
)
from tests.support import assert_rows_equal, create_df, read_table_rows

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def make_expected_base_row(doc_id, text):
    counts = plain.quality_counts(text)
    return doc_id, *counts, counts[0] < 50 or 2 * counts[4] > counts[0]


def test_base_rules_handle_edge_case_rows_and_boundary_values(spark, as_if_large):
    def make_number_sequence(start, end):
        return " ".join(map(str, range(start, end)))

    rows = EDGE_CASE_ROWS + [
        (20, make_number_sequence(0, 49)),
        (21, make_number_sequence(0, 50)),
        (22, f"{make_number_sequence(0, 45)} {make_number_sequence(0, 15)}"),
        (23, f"{make_number_sequence(0, 44)} {make_number_sequence(0, 15)}"),
        (24, "a#*\n \n \na#*\r\na#*\nA#*\n$%&|<>\na#*"),
    ]
    quality_df = evaluate_quality(create_edge_case_documents(spark, rows))
    assert_rows_equal(
        quality_df.select(BASE_COLUMNS), [make_expected_base_row(*row) for row in rows]
    )
    assert [make_expected_base_row(*row)[-1] for row in rows[-5:-1]] == [
        True,
        False,
        False,
        True,
    ]
    assert quality_df.filter(
        "kept IS NULL OR base_failed AND (kept OR distance >= 0)"
    ).isEmpty()


def test_detects_outliers_per_language_and_source(spark):
    def generate_noisy_text(seed):
        return generate_text(seed).upper().replace(" ", "! ")

    rows = [(n, generate_text(n), "pt", "news") for n in range(60)]
    rows += [(n, generate_noisy_text(n), "pt", "news") for n in range(60, 75)]
    rows += [(n, generate_noisy_text(n), "pt", None) for n in range(100, 130)] + [
        (130, generate_text(0), "pt", None)
    ]
    rows += [(200, generate_noisy_text(0), None, "pt")] + [
        (n, generate_text(0), "es", "news") for n in (300, 301)
    ]
    rejected_df = (
        evaluate_quality(documents(spark, rows)).filter("NOT kept").select("doc_id")
    )
    assert_rows_equal(rejected_df, [(n,) for n in [*range(60, 75), 130]])


def estimate_centre_and_covariance(spark, points):
    points_df = create_df(
        spark, [("g", *point) for point in points], "group string, x double, y double"
    )
    [estimate] = fit_estimates(
        points_df.repartition(3), {"x": 0.001, "y": 0.001}
    ).table.collect()
    whitening = np.reshape(estimate.whitening, (2, 2))
    return np.array(estimate.centre), np.linalg.inv(whitening.T @ whitening)


def test_centre_matches_minimum_covariance_determinant_subset(spark):
    points = np.random.default_rng(3).normal(size=(12, 2)) @ [[1, 1], [0, 0.2]]
    points[:3] += [[2, -2], [3, -2], [-40, 9]]
    best_subset = min(
        combinations(points, 9),
        key=lambda subset: np.linalg.det(np.cov(subset, rowvar=False)),
    )
    assert estimate_centre_and_covariance(spark, points)[0] == pytest.approx(
        np.mean(best_subset, axis=0)
    )


def test_recovers_centre_and_covariance_of_normal_data(spark):
    true_cov = np.array([[4, 1.8], [1.8, 1]])
    points = np.random.default_rng(4).multivariate_normal([5, -1], true_cov, 20_000)
    centre, estimated_cov = estimate_centre_and_covariance(spark, points)
    assert centre == pytest.approx([5, -1], abs=0.1) and estimated_cov == pytest.approx(
        true_cov, rel=0.15
    )


def test_chi_square():
    assert chi_square_cdf(3.0, 2) == pytest.approx(1 - math.exp(-1.5))
    assert chi_square_quantile(0.975, 5) == pytest.approx(12.8325, abs=1e-3)


def test_empty_input(spark):
    assert_rows_equal(evaluate_quality(documents(spark, [])), [])


def test_sample_verdicts_match_labels(spark, medium_data):
    quality_df = queries.quality_verdicts(spark, medium_data)
    assert_rows_equal(
        quality_df.select(BASE_COLUMNS),
        [
            make_expected_base_row(*row)
            for row in read_sample_texts(medium_data).items()
        ],
    )
    verdicts = {
        row.doc_id: row.kept for row in quality_df.filter("NOT base_failed").collect()
    }
    labels = [
        row
        for row in read_table_rows(medium_data, "labels")
        if row["doc_id"] in verdicts
    ]
    low_quality_kept, high_quality_kept = (
        [verdicts[row["doc_id"]] for row in labels if row["quality"] == q]
        for q in (0, 1)
    )
    assert np.mean(high_quality_kept) > 0.99 and np.mean(low_quality_kept) < 0.15

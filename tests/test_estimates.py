"""Test that approximate results stay within their error bounds of the exact results."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from garimpo.analytics.similarity import similar_postings
from garimpo.analytics.sketches import (
    daily_summaries,
    employers_by_skill,
    posting_reach,
)
from garimpo.queries import history, salaries, skills, sql
from garimpo.vocabulary import SKILLS
from tests.support import collect_dicts, create_df, posting, run_sql, read_table_rows


@pytest.fixture(params=["large_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows):
    return {tuple(row.values())[:-1]: tuple(row.values())[-1] for row in rows}


def assert_close_counts(estimates, exact):
    estimates = index_by_key(collect_dicts(estimates))
    exact = index_by_key(exact)
    assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_approx_employers_by_skill_is_within_tolerance(spark, data_dir):
    exact_query = f"""SELECT skill, localizacao, count(*), count(DISTINCT empresa)
        FROM {sql.POSTING_SKILLS} WHERE empresa <> '' GROUP BY ALL"""
    assert_close_counts(
        skills.approx_employers_by_skill(spark, data_dir),
        run_sql(data_dir, exact_query),
    )


def test_duplicate_employers_do_not_change_distinct_count_estimate(spark):
    def estimate_employers(num_postings, num_partitions):
        silver_df = spark.range(0, num_postings, 1, num_partitions).selectExpr(
            "string(id % 20000) AS empresa",
            "'sql' AS descricao_vaga",
            "'Natal' AS localizacao",
        )
        return employers_by_skill(silver_df).first().employers

    assert (
        estimate_employers(20_000, 1)
        == estimate_employers(50_000, 3)
        == pytest.approx(20_000, rel=0.05)
    )


def test_approx_posting_reach_is_within_tolerance(spark, data_dir):
    exact_query = f"""
        SELECT site, grain, CAST(date_trunc(grain, {sql.utc_day("scraped_at")}) AS DATE),
            count(DISTINCT url)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM bronze_postings)
        GROUP BY ALL"""
    assert_close_counts(
        history.approx_posting_reach(spark, data_dir), run_sql(data_dir, exact_query)
    )


def test_sketch_size_is_bounded_and_duplicates_are_not_double_counted(spark):
    bronze_df = spark.range(300_000).selectExpr(
        "'alfa' AS site", "string(id) AS url", "timestamp_seconds(0) AS scraped_at"
    )
    sketches_df = daily_summaries(bronze_df)
    assert len(sketches_df.first().sketch) < 20_000
    reach = [
        row.postings for row in posting_reach(sketches_df.union(sketches_df)).collect()
    ]
    assert reach == pytest.approx([300_000] * 3, rel=0.05)


def test_salary_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    salaries_by_location = defaultdict(list)
    for row in read_table_rows(data_dir, "silver_archive"):
        if (row["salario"] or 0) > 0:
            salaries_by_location[row["localizacao"]].append(row["salario"])
    quantile_rows = salaries.approx_salary_quantiles(spark, data_dir).collect()
    assert {row[0]: row[1] for row in quantile_rows} == {
        location: len(g) for location, g in salaries_by_location.items()
    }
    for location, n, *values in quantile_rows:
        for quantile, value in zip((0.1, 0.5, 0.9, 0.99), values):
            ranks = [
                rank
                for rank, salary in enumerate(sorted(salaries_by_location[location]), 1)
                if salary == value
            ]
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.005 * n + 1


def check_and_score_recommendations(rows, recommendations_df):
    """Validate recommendations and return their total Jaccard similarity relative to the optimum."""
    eligible = {}
    for row in rows:
        tokens = re.split(r"[ \t-\r]", row["descricao_vaga"] or "")
        matched_skills = {token.lower() for token in tokens if token in SKILLS}
        if matched_skills and row["empresa"]:
            title_words = re.findall("[a-z]+", row["nome_vaga"].lower())
            eligible[row["id"]] = row["empresa"], matched_skills.union(title_words)
    neighbors = defaultdict(list)
    actual_total = 0.0
    optimal_total = 0.0
    for id, similar_id, rank, similarity in recommendations_df.collect():
        neighbors[id].append((-similarity, similar_id, rank))
    assert neighbors.keys() <= eligible.keys()
    vocabulary = sorted(set().union(*(features for _, features in eligible.values())))
    feature_matrix = np.array(
        [[term in features for term in vocabulary] for _, features in eligible.values()]
    )
    employer_ids = np.unique(
        [employer for employer, _ in eligible.values()], return_inverse=True
    )[1]
    index_by_id = {id: row for row, id in enumerate(eligible)}
    set_sizes = feature_matrix.sum(axis=1)
    inverted_index = feature_matrix.T.copy()
    for id, row in index_by_id.items():
        overlap = inverted_index[feature_matrix[row]].sum(axis=0) * (
            employer_ids != employer_ids[row]
        )
        jaccard = overlap / (set_sizes + set_sizes[row] - overlap)
        expected_count = min(5, np.count_nonzero(jaccard))
        assert (
            len({neighbor_id for _, neighbor_id, _ in neighbors[id]})
            == len(neighbors[id])
            == expected_count
        )
        for expected_rank, (neg_similarity, neighbor_id, rank) in enumerate(
            sorted(neighbors[id]), 1
        ):
            assert (rank, -neg_similarity) == (
                expected_rank,
                jaccard[index_by_id[neighbor_id]],
            ) and neg_similarity
            actual_total -= neg_similarity
        optimal_total += np.sort(jaccard)[-5:].sum()
    return actual_total / optimal_total


@pytest.mark.parametrize(
    "data", ["small_data", "medium_data", "large_data", "awkward_data"]
)
def test_similar_postings_score_at_least_90_percent_of_optimum(request, spark, data):
    data_dir = request.getfixturevalue(data)
    recommendations_df = skills.similar_postings(spark, data_dir)
    assert (
        check_and_score_recommendations(
            read_table_rows(data_dir, "silver_archive"), recommendations_df
        )
        >= 0.9
    )


def test_full_quality_is_exact_with_long_titles_and_employer_skew(spark, as_if_large):
    rng = random.Random(6)
    words = [first + second for first in "abcdefgh" for second in "abcdefgh"]
    lengths = [0, 1, 2, 3, 60]
    rows = [
        posting(
            id,
            nome_vaga=" ".join(
                [*rng.sample(words, rng.choice(lengths)), "x" * (id % 50)]
            ),
            empresa=rng.choice(["Agência"] * 5 + ["B", "C", "D", None]),
            descricao_vaga=" ".join(rng.sample(SKILLS[:3], rng.randint(0, 2))),
        )
        for id in range(120)
    ]
    rows.append(posting(-1, nome_vaga="Sozinho", descricao_vaga="docker"))
    recommendations_df = similar_postings(
        create_df(spark, rows, "silver_archive"), quality=1.0
    )
    assert check_and_score_recommendations(rows, recommendations_df) == pytest.approx(
        1.0
    )


def test_similar_postings_prunes_candidates_before_shuffle(spark, monkeypatch):
    rng = random.Random(7)
    rows = [
        posting(
            id,
            empresa=f"Loja {id % 40}",
            descricao_vaga=" ".join(rng.sample(SKILLS[:11], 4)),
        )
        for id in range(400)
    ]
    postings_df = create_df(spark, rows, "silver_archive")
    shuffle_row_counts = []
    original_repartition = type(postings_df).repartition

    def repartition_spy(df, *keys):
        shuffle_row_counts.append(df.count())
        return original_repartition(df, *keys)

    monkeypatch.setattr(type(postings_df), "repartition", repartition_spy)
    assert check_and_score_recommendations(rows, similar_postings(postings_df)) >= 0.9
    assert 0 < max(shuffle_row_counts) <= 4 * 5 * len(rows)

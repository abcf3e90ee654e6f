"""Evaluate the models on held-out data or against reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import mean, median

import numpy as np
import pytest

from garimpo.analytics.occupations import title_taxonomy
from garimpo.models.classifiers import classify_data_jobs, classify_seniority
from garimpo.models.forecast import forecast_demand
from garimpo.models.related_terms import related_skill_terms
from garimpo.models.salary import estimate_salaries
from garimpo.models.segments import skill_segments
from garimpo.models.topics import description_topics
from garimpo.queries import inputs, market, models, sql
from garimpo.sources.tables import read_table
from garimpo.vocabulary import SKILLS
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    create_df,
    posting,
    run_sql,
    make_sighting,
    read_table_rows,
)


def split(rows):
    """Return the training and test rows, asserting that about 20% of labelled rows are held out."""
    train_rows = [row for row in rows if row.label is not None and not row.held_out]
    test_rows = [row for row in rows if row.held_out]
    assert all(row.label is not None for row in test_rows)
    assert 0.1 <= len(test_rows) / (len(test_rows) + len(train_rows)) <= 0.3
    return train_rows, test_rows


@pytest.mark.parametrize(("data", "gain"), [("medium_data", 0.1), ("large_data", 0.35)])
def test_seniority_classifier_beats_default_baseline(request, spark, data, gain):
    data_dir = request.getfixturevalue(data)
    result = classify_seniority(inputs.bronze(spark, data_dir))
    rows = result.rows.collect()
    train_rows, test_rows = split(rows)
    urls = {row["url"] for row in read_table_rows(data_dir, "bronze_postings")}
    assert sorted(row.url for row in rows) == sorted(urls)
    assert {row.predicted for row in rows} <= {row.label for row in train_rows}
    assert result.quality == {
        "held_out": len(test_rows),
        "accuracy": pytest.approx(
            mean(row.predicted == row.label for row in test_rows)
        ),
        "default_accuracy": pytest.approx(
            mean(row.label == "Pleno" for row in test_rows)
        ),
    }
    assert result.quality["accuracy"] >= result.quality["default_accuracy"] + gain


def test_held_out_labels_do_not_leak_into_training(spark):
    def classify(label_fn):
        rows = [
            make_sighting(
                1, n, str(n), nome_vaga="ab"[n % 2], nivel_experiencia=label_fn(n)
            )
            for n in range(60)
        ]
        return sorted(
            classify_seniority(create_df(spark, rows, "bronze_postings")).rows.collect()
        )

    original = classify(lambda n: "AB"[n % 2])
    held_out_ids = {int(row.url) for row in original if row.held_out}
    relabelled = classify(lambda n: "Outro" if n in held_out_ids else "AB"[n % 2])
    assert held_out_ids and [row[2:] for row in original] == [
        row[2:] for row in relabelled
    ]


@pytest.mark.parametrize(("label", "answer"), [(" ", None), ("Sênior", "Sênior")])
def test_seniority_classifier_with_fewer_than_two_classes(spark, label, answer):
    rows = [
        make_sighting(1, n, str(n), nivel_experiencia=label, descricao_vaga=None)
        for n in range(9)
    ]
    result = classify_seniority(create_df(spark, rows, "bronze_postings"))
    assert_rows_equal(result.rows.select("predicted"), [(answer,)] * 9)


def encode_as_letters(number):
    return "".join(chr(ord("a") + int(digit)) for digit in f"{number:03}")


def test_seniority_classifier_handles_high_cardinality_labels(spark, as_if_large):
    rows = [
        make_sighting(
            1,
            n,
            str(n),
            nome_vaga=encode_as_letters(n % 40),
            nivel_experiencia=f"N{n % 40}",
        )
        for n in range(600)
    ]
    result = classify_seniority(create_df(spark, rows, "bronze_postings"))
    assert len({row.predicted for row in result.rows.collect()}) == 40
    assert result.quality["accuracy"] == 1


def compute_roc_auc(rows):
    positive_scores = np.array([row.score for row in rows if row.label])
    negative_scores = np.array([row.score for row in rows if not row.label])
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


@pytest.mark.parametrize("data", ["medium_data", "large_data"])
def test_data_jobs_are_ranked_above_other_jobs(request, spark, data):
    data_dir = request.getfixturevalue(data)
    reviews_df = read_table(spark, data_dir, "role_reviews")
    result = classify_data_jobs(inputs.bronze(spark, data_dir), reviews_df)
    rows = result.rows.collect()
    train_rows, test_rows = split(rows)
    assert compute_roc_auc(train_rows + test_rows) >= 0.8
    assert all(0 <= row.score <= 1 for row in rows)
    assert compute_roc_auc(test_rows) >= 0.8
    assert result.quality["auc"] == pytest.approx(compute_roc_auc(test_rows), abs=0.01)


def test_label_comes_from_latest_non_null_review(spark):
    bronze_df = create_df(
        spark,
        [make_sighting(1, n, url) for n, url in enumerate("abc")],
        "bronze_postings",
    )
    reviews = [
        (1, "a", timestamp_at(2), False),
        (2, "a", timestamp_at(2), True),
        (3, "a", timestamp_at(1), False),
        (4, "a", timestamp_at(3), None),
        (5, "b", timestamp_at(1), None),
        (6, "unknown", timestamp_at(1), False),
    ]
    result_df = classify_data_jobs(
        bronze_df, create_df(spark, reviews, "role_reviews")
    ).rows
    scored_df = result_df.dropna(subset="score").select("url", "label")
    assert_rows_equal(scored_df, [("a", True), ("b", None), ("c", None)])


@pytest.mark.parametrize(
    ("data", "ratio"), [("medium_data", 0.75), ("large_data", 0.5)]
)
def test_salary_model_beats_median_baseline(request, spark, data, ratio):
    archive_df = inputs.archive(spark, request.getfixturevalue(data))
    result = estimate_salaries(archive_df.drop("faixa_salario"))
    rows = result.rows.collect()
    train_rows, test_rows = split(rows)
    median_salary = median(row.label for row in train_rows)
    median_error = median(abs(row.label - row.predicted) for row in test_rows)
    assert len(rows) == archive_df.count() and all(
        0 < row.predicted < 1e6 for row in rows
    )
    assert median_error <= ratio * median(
        abs(row.label - median_salary) for row in test_rows
    )
    assert result.quality["median_error"] == pytest.approx(median_error, rel=0.05)


def test_salary_model_fits_extreme_salaries_and_rare_locations(spark):
    rng = random.Random(1)
    offers = [("Diretor", "Natal", 30_000)] * 200 + [
        ("Estagiario", "Natal", 1500)
    ] * 800
    offers += [("Estagiario", "Vila Rara", 3000)] * 4 + [
        ("Estagiario", "Natal", 1)
    ] * 20
    rows = [
        posting(
            n,
            nome_vaga=title,
            localizacao=location,
            salario=round(salary * rng.gauss(1, 0.05)),
        )
        for n, (title, location, salary) in enumerate(offers)
    ]
    result_df = estimate_salaries(create_df(spark, rows, "silver_archive")).rows
    predicted = dict(result_df.select("id", "predicted").collect())
    assert [predicted[0], predicted[200]] == pytest.approx([30_000, 1500], rel=0.1)
    assert 1700 < predicted[1000] < 3000


@pytest.mark.parametrize(("salary", "answer"), [(0, None), (4000, 4000.0)])
def test_salary_model_with_missing_or_constant_labels(spark, salary, answer):
    rows = [posting(n, salario=salary, empresa=None) for n in range(9)]
    result = estimate_salaries(create_df(spark, rows, "silver_archive"))
    assert_rows_equal(result.rows.select("predicted"), [(answer,)] * 9)


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_pay_effects_match_dense_ridge_regression(request, spark, data):
    data_dir = request.getfixturevalue(data)
    rows = run_sql(data_dir, "FROM silver_archive WHERE salario > 0 AND empresa <> ''")
    feature_index = defaultdict(lambda: len(feature_index))
    employer_indices = [feature_index[row["empresa"]] for row in rows]
    job_indices = [
        feature_index[row["nome_vaga"], row["nivel_experiencia"]] for row in rows
    ]
    identity = np.eye(len(feature_index))
    design = identity[employer_indices] + identity[job_indices]
    log_pay = np.log([float(row["salario"]) for row in rows])
    effects = np.linalg.solve(
        design.T @ design + 5 * identity, design.T @ (log_pay - log_pay.mean())
    )

    actual = models.employer_pay_effects(spark, data_dir).collect()
    assert {row.empresa: row.postings for row in actual} == Counter(
        row["empresa"] for row in rows
    )
    expected = np.exp([effects[feature_index[row.empresa]] for row in actual])
    assert [row.pay_factor for row in actual] == pytest.approx(expected, rel=1e-7)


@pytest.mark.parametrize("data", ["medium_data", "large_data"])
def test_within_segment_variance_is_below_total_variance(request, spark, data):
    data_dir = request.getfixturevalue(data)
    result = skill_segments(inputs.archive(spark, data_dir))
    rows = sorted(result.postings.collect())
    skills_sql = f"SELECT id, list(skill) AS skills FROM {sql.POSTING_SKILLS} GROUP BY id ORDER BY id"
    skill_rows = run_sql(data_dir, skills_sql)
    assert [row[:2] for row in rows] == [
        (row["id"], len(row["skills"])) for row in skill_rows
    ]

    vectors = np.array(
        [[skill in row["skills"] for skill in SKILLS] for row in skill_rows], float
    )
    clusters = np.array([row.cluster for row in rows])
    centroids = {n: vectors[clusters == n].mean(axis=0) for n in set(clusters.tolist())}
    distances = [
        ((vector - centroids[n]) ** 2).sum() for vector, n in zip(vectors, clusters)
    ]
    assert centroids.keys() <= set(range(8))
    assert len({*map(tuple, vectors)}) == len({*zip(map(tuple, vectors), clusters)})
    assert [row.distance for row in rows] == pytest.approx(distances, abs=1e-6)
    assert sum(distances) <= 0.72 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    expected_profiles = [
        (cluster, int((clusters == cluster).sum()), skill, share)
        for cluster, centroid in centroids.items()
        for skill, share in zip(SKILLS, centroid.tolist())
    ]
    assert_rows_equal(result.profiles, expected_profiles)


@pytest.mark.parametrize(("data", "ratio"), [("medium_data", 1.0), ("large_data", 0.7)])
def test_forecast_beats_recent_mean_baseline(request, spark, data, ratio):
    data_dir = request.getfixturevalue(data)
    dated_rows = run_sql(data_dir, f"SELECT nivel_experiencia, day FROM {sql.DATED}")
    counts = Counter(tuple(row.values()) for row in dated_rows)
    days = [max(day for _, day in counts) - timedelta(offset) for offset in range(56)]
    baseline = {
        level: mean(counts[level, day] for day in days[28:]) for level, _ in counts
    }
    observed = [
        (level, day, counts[level, day]) for level in baseline for day in days[:28]
    ]

    result = forecast_demand(inputs.archive(spark, data_dir))
    assert_rows_equal(result.rows.drop("forecast"), observed)
    assert result.quality == {
        "error": pytest.approx(
            sum(abs(r.actual - r.forecast) for r in result.rows.collect())
        ),
        "baseline_error": pytest.approx(
            sum(abs(n - baseline[level]) for level, _, n in observed)
        ),
    }
    assert result.quality["error"] <= ratio * result.quality["baseline_error"]


def test_holdout_period_does_not_leak_into_forecast(spark):
    mondays = [date(2024, 1, 1) + timedelta(weeks=n) for n in range(21)]
    rows = [
        posting(data_publicacao=f"{day:%d/%m/%Y}")
        for day in mondays * 3 + mondays[-4:] * 50
    ]
    rows.append(
        posting(data_publicacao=f"{mondays[-1]:%d/%m/%Y}", nivel_experiencia="Novo")
    )
    result_df = forecast_demand(create_df(spark, rows, "silver_archive")).rows
    assert result_df.count() == 56
    assert_rows_equal(
        result_df.filter("forecast <> 0"),
        [("Sênior", day, 53, 3.0) for day in mondays[-4:]],
    )


def test_oldest_history_affects_forecast(spark):
    def forecast_total(extra_early_postings):
        mondays = [date(2022, 1, 3) + timedelta(weeks=n) for n in range(120)]
        days = mondays * 30 + mondays[:30] * extra_early_postings
        rows = [posting(data_publicacao=f"{day:%d/%m/%Y}") for day in days]
        result_df = forecast_demand(create_df(spark, rows, "silver_archive")).rows
        return sum(row.forecast for row in result_df.collect())

    assert forecast_total(60) < forecast_total(0) == 4 * 30


def test_topic_model_keeps_single_document_terms(spark):
    rows = [
        posting(n, descricao_vaga=f"tema{encode_as_letters(n)}") for n in range(6000)
    ]
    result = description_topics(
        create_df(spark, rows, "silver_archive"), topics=2, steps=1
    )
    assert result.postings.filter("mix IS NOT NULL").count() == 6000


def test_single_document_term_is_weighted_alongside_title_correlated_terms(spark):
    term_by_title = {"Analista": "painel", "Cientista": "modelo", "Engenheiro": "nuvem"}
    term_by_title |= {
        "Motorista": "estrada",
        "Cozinheiro": "panela",
        "Contador": "imposto",
    }
    docs = [*term_by_title.items()] * 10 + [("Analista", "raridade")]
    rows = [
        posting(n, nome_vaga=title, descricao_vaga=text)
        for n, (title, text) in enumerate(docs)
    ]
    result = description_topics(create_df(spark, rows, "silver_archive"))
    *_, rare_term_row = topic_rows = sorted(result.postings.collect())
    assert all(row.mix is not None for row in topic_rows)
    assert "raridade" in rare_term_row.terms
    same_title_probability = (5 * 10 * 9 + 11 * 10) / (61 * 60)
    weight = 0.01 / (0.01 - 60 / 61 * np.log(same_title_probability))
    assert rare_term_row.weight == pytest.approx((1 / 8 + weight) / (1 + weight))


def test_most_sample_topics_exclude_boilerplate(spark, large_data):
    result = description_topics(inputs.archive(spark, large_data))
    boilerplate = set(
        "respondemos uteis selecao conversas leitura prazos atende decada".split()
    )
    assert (
        sum(boilerplate.isdisjoint(row.terms) for row in result.topics.collect()) >= 7
    )


def test_sample_terms_include_multiword_aliases_and_exclude_filler(spark, large_data):
    rows = models.related_skill_terms(spark, large_data).collect()
    assert {(row.skill, row.term) for row in rows if row.kind == "alias"} >= {
        ("machineLearning", "machine learning"),
        ("businessIntelligence", "business intelligence"),
        ("dataAnalysis", "data analysis"),
        ("dataVisualization", "data visualization"),
    }
    term_counts = Counter(row.term for row in rows)
    assert max(term_counts.values()) < len(SKILLS) and not term_counts.keys() & {
        "usamos",
        "chave",
    }


def test_topic_model_recovers_synthetic_topics(spark):
    rng = random.Random(8)
    topic_terms = [
        [stem + letter for letter in "abcdefgh"]
        for stem in ("nuvem", "painel", "modelo")
    ]
    texts = {
        n: "Empresa de " + " ".join(rng.sample(topic_terms[n % 3], 4))
        for n in range(450)
    }
    rows = [
        posting(id, descricao_vaga=text) for id, text in {**texts, -1: None}.items()
    ]
    result = description_topics(create_df(spark, rows, "silver_archive"), topics=4)
    null_text_row, *topic_rows = sorted(result.postings.collect())
    assert tuple(null_text_row) == (-1, None, None, None, None)
    assert all(sum(row.mix) == pytest.approx(1) for row in topic_rows)
    assert all(row.mix[row.topic] == row.weight for row in topic_rows)
    assert (
        mean(set(row.terms[:3]) <= set(topic_terms[row.id % 3]) for row in topic_rows)
        > 0.9
    )


def test_related_terms_find_tools_in_similar_contexts(spark):
    rows = [
        posting(descricao_vaga=f"{template.format(tool)} Código {n}.")
        for n in range(3)
        for template, tools in [
            ("Criar painéis {} para diretoria.", ["powerBi", "Power BI", "Looker"]),
            ("Consumir filas {} sem atraso.", ["kafka", "RabbitMQ"]),
        ]
        for tool in tools
    ]
    related_df = related_skill_terms(create_df(spark, rows * 2, "silver_archive"))
    related_df = related_df.filter("similarity > 0.99")
    expected = [("powerBi", "power bi", "alias"), ("powerBi", "looker", "candidate")]
    expected += [("kafka", "rabbitmq", "candidate")]
    assert_rows_equal(
        related_df.select("skill", "term", "kind", "uses"),
        [(*row, 3) for row in expected],
    )


def test_titles_are_grouped_across_language_gender_and_level(spark):
    occupations = {
        "engenheiro de dados": [
            "Engenheiro de Dados Sênior - Cód. 123",
            "ENGENHEIRO(A) DE DADOS PLENO/SÊNIOR",
            "Engenheira de Dados (AWS)",
            "Sr. Data Engineer",
            "Estágio - Engenharia de Dados",
            "Engenheiro de Dados Geoespaciais",
        ],
        "analista de bi": [
            "Analista de BI",
            "analista de bi jr",
            "Business Intelligence Analyst",
        ],
        "engenheiro civil": ["Engenheiro Civil"],
        "informatica": ["Vaga de Estágio em Informática"],
        "nao informado": ["", "Júnior"],
    }
    expected = [
        (title, occupation, 1, 900.0, len(titles), 900.0)
        for occupation, titles in occupations.items()
        for title in titles
    ]
    rows = [
        make_sighting(1, id, url=title, nome_vaga=title, faixa_salario="R$ 900")
        for id, (title, *_) in enumerate(expected)
    ]
    assert_rows_equal(
        title_taxonomy(create_df(spark, rows * 2, "bronze_postings")), expected
    )


def test_reviewed_occupations_generalise_to_held_out_titles(spark, large_data):
    reviews_df = read_table(spark, large_data, "title_reviews")
    holdout_filter = "crc32(nome_vaga) % 4 = 0"
    taxonomy_df = title_taxonomy(
        inputs.bronze(spark, large_data), reviews_df.filter(f"NOT {holdout_filter}")
    )
    predicted = dict(taxonomy_df.select("nome_vaga", "occupation").collect())
    test_rows = reviews_df.filter(holdout_filter).dropna().collect()
    assert (
        mean(predicted.get(row.nome_vaga) == row.occupation for row in test_rows) > 0.8
    )


def test_taxonomy_reduces_title_cardinality(spark, large_data):
    rows = market.title_taxonomy(spark, large_data).collect()
    assert len({row.nome_vaga for row in rows}) == len(rows)
    assert len({row.occupation for row in rows}) < len(rows) / 20

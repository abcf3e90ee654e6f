"""Test the gold layer and reports on small synthetic inputs with hand-computed results."""

import random
from datetime import date

import pytest

from garimpo.analytics import (
    demand,
    employers,
    history,
    matching,
    salaries,
    search,
    skills,
)
from garimpo.analytics.learning_path import skill_learning_path
from garimpo.plans import quality
from garimpo.plans.gold import enrich
from garimpo.plans.refresh import Refresh
from garimpo.plans.silver import clean_scraped_records
from garimpo.plans.star import ReferentialIntegrityError, StarSchema
from garimpo.schema import GOLD_MEASURES
from garimpo.vocabulary import SKILLS
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    create_df,
    get_physical_plan,
    posting,
    make_sighting,
    write_table,
)
from tests.uploads import to_csv_text


@pytest.fixture
def archive(spark):
    """Return a factory that builds a silver DataFrame from column names and rows; ids start at 1."""

    def create_silver_df(columns, *rows):
        overrides = (dict(zip(columns.split(), row)) for row in rows)
        return create_df(
            spark,
            [posting(n, **fields) for n, fields in enumerate(overrides, 1)],
            "silver_archive",
        )

    return create_silver_df


@pytest.fixture
def bronze(spark):
    """Return a factory like `archive` for bronze DataFrames, with one run per row."""

    def create_bronze_df(columns, *rows):
        overrides = (dict(zip(columns.split(), row)) for row in rows)
        return create_df(
            spark,
            [make_sighting(n, 1, **fields) for n, fields in enumerate(overrides)],
            "bronze_postings",
        )

    return create_bronze_df


def test_gold_counts_include_empty_strings_and_exclude_nulls(archive):
    silver_df = archive(
        "nome_vaga localizacao modelo_contrato nivel_experiencia descricao_vaga salario",
        ("A", "", "CLT", "Pleno", "sql Python sql, aws sql", 1000),
        ("A", "", None, "Pleno", None, None),
        ("A", None, "CLT", "Pleno", "", 0),
        ("a", "HOME OFFICE híbrido", "", "Pleno", "etl\tgcp", None),
        ("B", "Híbrido", "CLT", "Senior", "powerbi", 7),
    )
    assert_rows_equal(
        enrich(silver_df).select("id", *GOLD_MEASURES.names),
        [
            (1, ["aws", "sql", "sql"], 500.0, 2, 3, 4, "Presencial", 0.6, 3),
            (2, [], 500.0, 2, None, 4, "Presencial", 0.6, 3),
            (3, [], 500.0, None, 3, 4, "Presencial", 0.6, 3),
            (4, ["etl", "gcp"], None, 1, 1, 4, "Home Office", 0.2, 1),
            (5, [], 7.0, 1, 3, 1, "Híbrido", 0.2, 1),
        ],
    )


def test_competing_postings_are_at_most_14_days_apart(archive):
    silver_df = archive(
        "empresa data_publicacao salario",
        ("A", "01/03/2024", 100),
        ("A", "02/03/2024", 300),
        ("B", "15/03/2024", None),
        ("C", "16/03/2024", 900),
        ("", "15/03/2024", 5),
        ("D", "31/02/2024", 5),
    )
    expected = [(1, 1, None), (2, 2, 900.0), (3, 3, 1300 / 3), (4, 2, 300.0)]
    assert_rows_equal(demand.competing_postings(silver_df), expected)


def test_salary_at_exactly_five_times_median_is_not_an_outlier(archive):
    silver_df = archive(
        "salario", *zip([0, 199, 200, 1000, 1000, 1000, 5000, 5001, None])
    )
    expected = [(1, 0, "low"), (2, 199, "low"), (8, 5001, "high")]
    assert_rows_equal(
        salaries.salary_outliers(silver_df).select("id", "salario", "direction"),
        expected,
    )


def test_previous_offer_is_latest_from_an_earlier_day(archive):
    days = ["01/03/2024", "01/03/2024", "04/03/2024"]
    silver_df = archive("data_publicacao salario", *zip(days, [100, 200, 300]))
    expected = [(1, None, None, None), (2, None, None, None), (3, 2, 3, 1.5)]
    assert_rows_equal(salaries.salary_vs_previous_offer(silver_df), expected)


def test_weekly_rolling_window_spans_seven_days(archive):
    silver_df = archive(
        "data_publicacao", *zip(["01/03/2024", "07/03/2024", "08/03/2024"])
    )
    totals_df = demand.rolling_demand(silver_df).select("last_7_days", "last_28_days")
    assert_rows_equal(totals_df, [(1, 1), (2, 2), (2, 3)])


def test_top_skills_breaks_ties_by_code_point(archive):
    silver_df = archive(
        "descricao_vaga", ("deepLearning dataWarehouse dataMining sql",), ("sql",)
    )
    top_df = skills.top_skills_by_title(silver_df, 3).select("rank", "skill", "share")
    assert_rows_equal(
        top_df, [(1, "sql", 1.0), (2, "dataMining", 0.5), (3, "dataWarehouse", 0.5)]
    )


def test_cube_distinguishes_null_location_from_grand_total(archive):
    rows = (None, "A", 10), ("", "A", 30), ("", None, None)
    cube_df = demand.market_cube(
        archive("localizacao empresa salario", *rows), ["localizacao"]
    )
    assert_rows_equal(
        cube_df, [(0, None, 1, 1, 10.0), (0, "", 2, 1, 30.0), (1, None, 3, 1, 20.0)]
    )


def test_employer_ranking_and_concentration_by_location(archive):
    silver_df = archive("empresa", *zip(["a", "a", "Z", "Z", "É", "", None]))
    top_df = employers.top_employers_by_location(silver_df, 2).select(
        "rank", "empresa", "share"
    )
    assert_rows_equal(top_df, [(1, "Z", 0.4), (2, "a", 0.4)])
    concentration_df = employers.employer_concentration(silver_df).drop(
        "nome_vaga", "localizacao"
    )
    assert_rows_equal(concentration_df, [(5, 3, 0.36, 0.4)])


def test_cohorts_count_calendar_months(archive):
    days = ["31/01/2024", "01/02/2024", "29/02/2024", "01/01/2024"]
    cohorts_df = employers.employer_cohorts(
        archive("empresa data_publicacao", *zip("AAAB", days))
    )
    assert_rows_equal(
        cohorts_df, [(date(2024, 1, 1), 0, 2, 2, 1.0), (date(2024, 1, 1), 1, 1, 2, 0.5)]
    )


def test_skill_metrics(archive):
    silver_df = archive(
        "descricao_vaga localizacao data_publicacao salario",
        ("sql aws aws", "X", "31/01/2024", 300),
        ("sql", "X", "01/02/2024", 100),
        ("etl", "Y", "02/02/2024", 50),
        ("SQL", "Y", "01/04/2024", 0),
    )
    assert_rows_equal(skills.skill_pairs(silver_df), [("aws", "sql", 1, 1.5, 0.5)])
    assert_rows_equal(
        skills.skill_specialisation(silver_df, ["sql"]), [("X", "sql", 2, 2, 2.0)]
    )
    premium_df = skills.skill_salary_premium(silver_df, ["sql"])
    assert_rows_equal(premium_df, [("Sênior", "sql", 2, 200.0, 50.0, 4.0)])
    trend_df = skills.skill_trends(silver_df, ["sql"]).select("share", "previous_share")
    assert_rows_equal(trend_df, [(1.0, None), (0.5, 1.0), (0.0, None)])


def test_search_overlap_includes_disjoint_pairs(bronze):
    overlap_df = search.search_overlap(
        bronze("busca url", "a1", "a1", "a2", "B2", "B3", "c4")
    )
    expected = [
        ("B", "a", 2, 2, 1, 1 / 3),
        ("B", "c", 2, 1, 0, 0.0),
        ("a", "c", 2, 1, 0, 0.0),
    ]
    assert_rows_equal(overlap_df.drop("site"), expected)


def test_profile_computes_column_statistics(bronze):
    bronze_df = bronze(
        "empresa beneficios", *((v, None) for v in [None, "", "  ", "\t", *"éZéZ"])
    )
    profile_df = quality.profile(bronze_df.union(bronze_df)).drop("site")
    assert_rows_equal(
        profile_df.filter("column_name IN ('empresa', 'beneficios')"),
        [("empresa", 8, 1, 2, 5, 2, "Z", 2), ("beneficios", 8, 8, 0, 0, None, None, 0)],
    )


def test_role_filter_misses_reports_case_only_mismatches(bronze):
    titles = [
        "ESTÁGIO",
        "ESTAGIO",
        "Analista de BI",
        "analista de bi",
        "Vendedor",
        None,
    ]
    bronze_df = bronze("nome_vaga", *zip(titles))
    misses_df = quality.role_filter_misses(bronze_df.union(bronze_df))
    assert_rows_equal(misses_df, [("ESTAGIO", 2, 1), ("Analista de BI", 1, 1)])


def test_history_reports_track_posting_lifecycle(bronze):
    bronze_df = bronze(
        "url hours empresa", ("a", 0, None), ("b", 23, "B"), ("a", 72, "")
    )
    changes_df = history.daily_changes(bronze_df).select("url", "change", "fields")
    expected = [
        ("a", "new", []),
        ("b", "new", []),
        ("a", "edited", ["empresa"]),
        ("b", "gone", []),
    ]
    assert_rows_equal(changes_df, expected)
    open_postings_df = history.open_postings_daily(bronze_df).select(
        "open_postings", "opened", "closing"
    )
    assert_rows_equal(open_postings_df, [(2, 2, 1), (1, 0, 0), (1, 0, 0), (1, 0, 1)])
    survival_df = history.posting_survival(bronze_df).drop("site")
    assert_rows_equal(survival_df, [(1, 2, 1, 0, 0.5), (4, 1, 0, 1, 0.5)])


def test_cross_site_matches_are_at_most_14_days_apart(bronze):
    bronze_df = bronze(
        "site url hours empresa",
        ("alfa.example", "a", 0, "ACAO-EXEMPLO"),
        ("alfa.example", "Z", 23, "Ação Exemplo"),
        ("beta.example", "near", 14 * 24 + 23, "Ação Exemplo"),
        ("beta.example", "far", 15 * 24, "Ação Exemplo"),
    )
    assert_rows_equal(
        matching.cross_site_matches(bronze_df), [("near", "Z", 14), ("far", None, None)]
    )


def test_change_between_null_and_empty_string_creates_new_version(bronze):
    versions_df = history.posting_versions(
        bronze("hours empresa", *enumerate([None, None, "", None]))
    )
    assert_rows_equal(
        versions_df.select("version", "empresa", "valid_from", "valid_to", "sightings"),
        [
            (1, None, timestamp_at(0), timestamp_at(2), 2),
            (2, "", timestamp_at(2), timestamp_at(3), 1),
            (3, None, timestamp_at(3), None, 1),
        ],
    )


def test_missing_state_is_imputed_with_most_frequent_state_for_city(bronze):
    locations = [
        "Natal, RN, BR ",
        "Natal SP",
        "Natal",
        "NATAL",
        "Híbrido, SP",
        "40h",
        None,
    ]
    counts_df = demand.demand_by_state(
        bronze("url localizacao", *zip("abcdefg", locations))
    )
    expected = [
        ("RN", "Presencial", 2, 1),
        ("SP", "Presencial", 1, 0),
        ("SP", "Híbrido", 1, 0),
    ]
    expected += [(None, "Presencial", 2, 0), (None, "Home Office", 1, 0)]
    assert_rows_equal(counts_df, [(*row, row[2] / 7) for row in expected])


def test_vacancy_demand_uses_location_of_latest_posting(bronze):
    bronze_df = bronze(
        "url hours localizacao", ("a", 0, "X"), ("b", 1, "Y"), ("c", 2, "Y")
    )
    locations_df = (
        demand.vacancy_demand(bronze_df)
        .filter("dimension = 'localizacao'")
        .drop("dimension")
    )
    assert_rows_equal(locations_df, [("X", 1, 0, None), ("Y", 2, 1, 2.0)])


def test_salary_index_compares_same_job_across_months(archive):
    silver_df = archive(
        "nome_vaga data_publicacao salario",
        ("A", "31/01/2024", 100),
        ("A", "01/02/2024", 100),
        ("A", "29/02/2024", 400),
        ("A", "29/02/2024", 90_000),
        ("B", "01/03/2024", 400),
    )
    expected = [(1, 1, 1, 50.0), (2, 2, 2, 200.0), (3, 1, 0, None)]
    assert_rows_equal(
        salaries.salary_index(silver_df),
        [(date(2024, m, 1), *rest) for m, *rest in expected],
    )


def test_learning_path_matches_reference_greedy_search(archive):
    rng = random.Random(2)
    postings = [
        (rng.choice("AB"), rng.sample(SKILLS[:6], rng.randint(0, 4))) for _ in range(40)
    ]
    expected = []
    for level in "AB":
        skill_sets = [
            set(required)
            for posting_level, required in postings
            if posting_level == level and required
        ]
        learned, covered = set(), 0
        while remaining_skills := sorted(set().union(*skill_sets) - learned):
            gains = {
                s: sum(required - learned == {s} for required in skill_sets)
                for s in remaining_skills
            }
            best = max(
                remaining_skills,
                key=lambda s: (gains[s], sum(s in required for required in skill_sets)),
            )
            learned, covered = learned | {best}, covered + gains[best]
            step = (
                level,
                len(learned),
                best,
                gains[best],
                covered,
                covered / len(skill_sets),
            )
            expected.append(step)
    rows = ((level, " ".join(required)) for level, required in postings)
    assert_rows_equal(
        skill_learning_path(archive("nivel_experiencia descricao_vaga", *rows)),
        expected,
    )


def test_surrogate_keys_are_unique_and_stable_across_refreshes(
    spark, archive, tmp_path
):
    star = StarSchema(spark, tmp_path.as_uri())
    names = [None, "", "a", "A", "a ", "a"]
    star.publish(
        archive("empresa descricao_vaga", *((name, "sql aws sql") for name in names))
    )
    star_df = star.read()
    assert_rows_equal(
        star_df.select("empresa", "skills"), [(name, ["aws", "sql"]) for name in names]
    )
    employer_keys = dict(star_df.select("empresa", "employer_key").collect())
    assert len(set(employer_keys.values()) - {None}) == 5

    star.publish(archive("empresa descricao_vaga", ("A", None)))
    refreshed_df = star.read().select("employer_key", "day", "skills")
    assert_rows_equal(refreshed_df, [(employer_keys["A"], timestamp_at(96).date(), [])])
    duplicate_key_df = create_df(
        spark, [(employer_keys["A"], "B")], "employer_key long, empresa string"
    )
    duplicate_key_df.write.mode("append").parquet(f"{star.root}/employer")
    with pytest.raises(ReferentialIntegrityError, match="employer_key"):
        star.check()


def test_run_and_date_filters_are_pushed_down(spark, tmp_path):
    rows = [
        make_sighting(run_id, 1, hours=hours)
        for run_id, hours in enumerate([-0.1, 0, 23.9, 24, 48])
    ]
    bronze_df = spark.read.parquet(write_table(tmp_path, "bronze_postings", rows))
    run_filtered_df = clean_scraped_records(bronze_df, runs=[3])
    date_filtered_df = clean_scraped_records(
        bronze_df, days=[timestamp_at(0).date(), timestamp_at(48).date()]
    )
    assert "EqualTo(run_id,3)" in get_physical_plan(run_filtered_df)
    assert "GreaterThanOrEqual(scraped_at" in get_physical_plan(date_filtered_df)
    assert_rows_equal(date_filtered_df.select("run_id"), [(1,), (2,), (4,)])


def test_all_layers_accept_uri_paths(spark, tmp_path):
    text = to_csv_text([posting(empresa="a\r\nb").values()], "\r\n")
    (tmp_path / "in.csv").write_bytes(text.encode())
    refresh = Refresh(spark, f"{tmp_path.as_uri()}/lake", date(2024, 11, 13))
    assert refresh.from_files(f"{tmp_path.as_uri()}/*.csv").first().empresa == "A\r\nB"

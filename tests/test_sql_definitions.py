"""Test that every query expressible in SQL matches its DuckDB reference query."""

import pytest

from garimpo.queries import (
    cleaning,
    extraction,
    history,
    layers,
    market,
    salaries,
    skills,
    streams,
)
from tests.support import assert_rows_equal, get_physical_plan, run_sql

SQL_BY_QUERY = {
    extraction.search_pages: extraction.SEARCH_PAGES_SQL,
    layers.csv_sink: layers.EXPORTED_ARCHIVE_SQL,
    layers.csv_round_trip: layers.EXPORTED_POSTINGS_SQL,
    layers.parquet_scan: layers.ARCHIVE_SQL,
    layers.parquet_sink: layers.ARCHIVE_SQL,
    layers.silver_table: layers.SILVER_SQL,
    layers.gold_table: layers.GOLD_SQL,
    layers.gold_with_repairs: layers.REPAIRED_GOLD_SQL,
    layers.daily_refresh_resume: layers.DAILY_RECONCILIATION_SQL,
    layers.postings_upsert: layers.CURRENT_POSTINGS_SQL,
    layers.demand_counts_incremental: layers.RUNNING_DEMAND_SQL,
    cleaning.fold_accents: cleaning.FOLDED_TITLES_SQL,
    cleaning.fold_string_columns: cleaning.FOLDED_ROWS_SQL,
    cleaning.dedup_rows: cleaning.DISTINCT_ROWS_SQL,
    cleaning.fold_and_dedup: cleaning.FOLDED_RECORDS_SQL,
    cleaning.dedup_ignoring_id: cleaning.POSTINGS_PER_RUN_SQL,
    cleaning.role_filter: cleaning.DATA_ROLES_SQL,
    cleaning.role_filter_misses: cleaning.MISSED_ROLES_SQL,
    cleaning.upper_company: cleaning.EMPLOYER_NAMES_SQL,
    cleaning.normalize_date: cleaning.PUBLICATION_DATES_SQL,
    cleaning.normalize_contract: cleaning.CONTRACT_WORDINGS_SQL,
    cleaning.normalize_location: cleaning.LOCATION_WORDINGS_SQL,
    cleaning.fill_experience: cleaning.FILLED_SENIORITY_SQL,
    cleaning.fill_benefits: cleaning.FILLED_BENEFITS_SQL,
    cleaning.seniority_from_title: cleaning.INFERRED_SENIORITY_SQL,
    cleaning.parse_salary: cleaning.SALARY_RANGES_SQL,
    cleaning.validate_bronze: cleaning.RECORD_PROBLEMS_SQL,
    cleaning.bronze_profile: cleaning.COLUMN_PROFILE_SQL,
    skills.explode_tokens: skills.TOKEN_COUNTS_SQL,
    skills.skill_token_filter: skills.SKILL_OCCURRENCES_SQL,
    skills.skill_tokens: skills.SKILL_TOKENS_SQL,
    skills.skills_by_description: skills.SKILLS_BY_DESCRIPTION_SQL,
    skills.skill_mentions: skills.SKILL_MENTIONS_SQL,
    skills.skill_phrases: skills.SKILL_PHRASES_SQL,
    skills.top_skills_by_title: skills.TOP_SKILLS_SQL,
    skills.skill_pairs: skills.SKILL_PAIRS_SQL,
    skills.skill_trends: skills.SKILL_TRENDS_SQL,
    skills.skill_specialisation: skills.SKILL_SPECIALISATION_SQL,
    skills.skill_salary_premium: skills.SKILL_PREMIUM_SQL,
    skills.skill_bundles: skills.SKILL_BUNDLES_SQL,
    skills.frequent_unlisted_terms: skills.UNLISTED_TERMS_SQL,
    market.work_mode: market.WORK_MODES_SQL,
    market.work_mode_share: market.WORK_MODE_SHARE_SQL,
    market.count_by_location: market.LOCATION_COUNTS_SQL,
    market.count_by_contract: market.CONTRACT_COUNTS_SQL,
    market.count_by_experience: market.SENIORITY_COUNTS_SQL,
    market.count_by_title: market.TITLE_COUNTS_SQL,
    market.attach_group_metric: market.POSTINGS_WITH_LOCATION_COUNT_SQL,
    market.demand_counts: market.DEMAND_COUNTS_SQL,
    market.market_cube: market.MARKET_CUBE_SQL,
    market.rolling_demand: market.ROLLING_DEMAND_SQL,
    market.benefit_frequency: market.BENEFIT_FREQUENCY_SQL,
    market.competing_postings: market.RIVAL_OFFERS_SQL,
    market.top_employers_by_location: market.TOP_EMPLOYERS_SQL,
    market.employer_concentration: market.EMPLOYER_CONCENTRATION_SQL,
    market.employer_cohorts: market.EMPLOYER_COHORTS_SQL,
    market.search_overlap: market.SEARCH_OVERLAP_SQL,
    market.search_ranking: market.SEARCH_RANKING_SQL,
    market.demand_by_state: market.STATE_DEMAND_SQL,
    salaries.avg_salary_by_title: salaries.MEAN_SALARY_SQL,
    salaries.advertised_salary_by_title: salaries.ADVERTISED_SALARY_SQL,
    salaries.salary_percentiles: salaries.SALARY_PERCENTILES_SQL,
    salaries.salary_outliers: salaries.SALARY_OUTLIERS_SQL,
    salaries.salary_vs_previous_offer: salaries.PREVIOUS_OFFER_SQL,
    salaries.salary_index: salaries.SALARY_INDEX_SQL,
    history.posting_versions: history.POSTING_VERSIONS_SQL,
    history.daily_changes: history.DAILY_CHANGES_SQL,
    history.open_postings_daily: history.OPEN_POSTINGS_SQL,
    history.posting_survival: history.POSTING_SURVIVAL_SQL,
    history.cross_site_matches: history.CROSS_SITE_MATCHES_SQL,
    history.employer_groups: history.EMPLOYER_GROUPS_SQL,
    history.repost_chains: history.REPOST_CHAINS_SQL,
    history.vacancy_demand: history.VACANCY_DEMAND_SQL,
    streams.stream_silver: layers.SILVER_SQL,
    streams.stream_daily_demand: streams.DAILY_DEMAND_SQL,
    streams.stream_skill_windows: streams.SKILL_WINDOWS_SQL,
    streams.stream_posting_spells: streams.POSTING_SPELLS_SQL,
    streams.stream_salary_changes: streams.SALARY_CHANGES_SQL,
    streams.stream_high_pay_alerts: streams.HIGH_PAY_ALERTS_SQL,
}
parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


def check(spark, data_dir, query):
    result_df = query(spark, data_dir)
    expected = run_sql(data_dir, SQL_BY_QUERY[query])
    assert expected
    assert result_df.columns == list(expected[0])
    assert_rows_equal(result_df, expected)
    for slow_operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert slow_operator not in get_physical_plan(result_df)


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, medium_data, query):
    check(spark, medium_data, query)


@parametrize_queries
def test_matches_sql_on_edge_cases_without_broadcasts(
    spark, as_if_large, awkward_data, query
):
    check(spark, awkward_data, query)

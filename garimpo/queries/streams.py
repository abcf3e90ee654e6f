"""Queries that run each streaming job over a stored table until all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from garimpo.queries import inputs, sql
from garimpo.queries.salaries import MEAN_SALARY_SQL
from garimpo.sources.workspace import new_shared_path
from garimpo.streaming.crawl import CardFetchStream
from garimpo.streaming.demand import DailyDemandStream, SkillWindowStream
from garimpo.streaming.layers import BronzeStream, ExtractStream, SilverStream
from garimpo.streaming.postings import (
    HighPayAlertStream,
    SalaryChangeStream,
    SpellStream,
)


def stream_drops_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV uploads as they arrive. A newer upload of a file replaces its records."""
    job = BronzeStream(spark, new_shared_path(spark, "bronze-stream"))
    return job.catch_up(inputs.read_stream(spark, data_dir, "csv_drops"))


def stream_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract postings from pages as they are fetched, keeping the latest valid version of each."""
    job = ExtractStream(spark, new_shared_path(spark, "extract-stream"))
    return job.catch_up(inputs.read_stream(spark, data_dir, "board_pages"))


def stream_card_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each listing card's detail page was fetched within an hour of the listing."""
    job = CardFetchStream(spark, new_shared_path(spark, "card-fetches"))
    return job.catch_up(inputs.read_stream(spark, data_dir, "board_pages"))


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bronze rows into silver incrementally. The result matches the batch silver table."""
    job = SilverStream(spark, new_shared_path(spark, "silver-stream"))
    return job.catch_up(inputs.read_stream(spark, data_dir, "bronze_postings"))


def stream_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late-arriving data-job records by day, job board and work mode."""
    job = DailyDemandStream(spark, new_shared_path(spark, "daily-demand"))
    return job.catch_up(inputs.read_stream(spark, data_dir, "bronze_postings"))


DAILY_DEMAND_SQL = f"""
    SELECT {sql.utc_day("scraped_at")} AS day, site, {sql.RAW_WORK_MODE} AS modalidade_trabalho,
        count(*) FILTER (loaded_at <= scraped_at + INTERVAL 48 HOURS) AS on_time,
        count(*) FILTER (loaded_at > scraped_at + INTERVAL 48 HOURS) AS late
    FROM {sql.DATA_JOBS} GROUP BY ALL"""


def stream_skill_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct postings per skill over a seven-day sliding window."""
    job = SkillWindowStream(spark, new_shared_path(spark, "skill-windows"))
    return job.catch_up(inputs.read_stream(spark, data_dir, "bronze_postings"))


SKILL_WINDOWS_SQL = f"""
    SELECT day - CAST(back AS INTEGER) AS window_start, skill, count(DISTINCT url) AS postings
    FROM (SELECT *, unnest(range(7)) AS back
          FROM (SELECT url, {sql.utc_day("scraped_at")} AS day,
                    unnest({sql.skill_tokens()}) AS skill
                FROM {sql.DATA_JOBS}))
    GROUP BY ALL"""


def stream_posting_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each posting into continuous online periods to identify reopened vacancies."""
    job = SpellStream(spark, new_shared_path(spark, "spells"))
    return job.catch_up(inputs.read_stream(spark, data_dir, "bronze_postings"))


POSTING_SPELLS_SQL = f"""
    WITH gaps AS (
        SELECT url, scraped_at, scraped_at - INTERVAL 72 HOURS
            > lag(scraped_at) OVER (PARTITION BY url ORDER BY scraped_at) AS after_gap
        FROM {sql.RECORDS})
    SELECT url, {sql.utc_timestamp("min(scraped_at)")} AS first_seen,
        {sql.utc_timestamp("max(scraped_at)")} AS last_seen, count(*) AS sightings
    FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY url ORDER BY scraped_at) AS spell
          FROM gaps)
    GROUP BY url, spell"""


def stream_salary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event whenever a posting's advertised salary changes."""
    job = SalaryChangeStream(spark, new_shared_path(spark, "salary-changes"))
    return job.catch_up(inputs.read_stream(spark, data_dir, "bronze_postings"))


SALARY_CHANGES_SQL = f"""
    SELECT run_id, id, url, {sql.utc_timestamp("scraped_at")} AS scraped_at,
        lag(salario) OVER (PARTITION BY url ORDER BY scraped_at, run_id, id) AS old_salary,
        salario AS new_salary
    FROM {sql.SALARIES} WHERE salario IS NOT NULL QUALIFY abs(new_salary - old_salary) > 0.001"""


def stream_high_pay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per posting whose salary is well above the archive mean for its title."""
    job = HighPayAlertStream(
        spark, new_shared_path(spark, "alerts"), inputs.archive(spark, data_dir)
    )
    return job.catch_up(inputs.read_stream(spark, data_dir, "bronze_postings"))


HIGH_PAY_ALERTS_SQL = f"""
    SELECT url, {sql.utc_timestamp("scraped_at")} AS scraped_at, means.nome_vaga, salario, media_salarial
    FROM {sql.SALARIES} AS offers
    JOIN ({MEAN_SALARY_SQL}) AS means ON means.nome_vaga = {sql.fold("offers.nome_vaga")}
    WHERE media_salarial > 0 AND salario > 1.25 * media_salarial
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY scraped_at, run_id, id) = 1"""

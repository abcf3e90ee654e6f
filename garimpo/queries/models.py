"""Queries that train a model, apply it to the full dataset and log its evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession

from garimpo.models import (
    classifiers,
    forecast,
    pay_effects,
    related_terms,
    salary,
    segments,
    topics,
)
from garimpo.queries import inputs
from garimpo.sources.tables import read_table, ensure_min_partitions, write_parquet
from garimpo.sources.workspace import new_shared_path


def seniority_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict seniority for every posting, training on the postings that specify it."""
    return classifiers.classify_seniority(inputs.bronze(spark, data_dir)).rows


def data_job_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each posting is a data job, training on manual labels."""
    labels = read_table(spark, data_dir, "role_reviews")
    return classifiers.classify_data_jobs(inputs.bronze(spark, data_dir), labels).rows


def salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the monthly salary of every posting, whether or not it lists one."""
    return salary.estimate_salaries(
        ensure_min_partitions(inputs.archive(spark, data_dir))
    ).rows


def employer_pay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each employer's pay relative to the market, controlling for job mix."""
    return pay_effects.employer_pay_effects(inputs.archive(spark, data_dir))


def skill_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster postings into eight skill profiles, write the profiles and return the assignments."""
    clusters = segments.skill_segments(
        ensure_min_partitions(inputs.archive(spark, data_dir))
    )
    write_parquet(clusters.profiles, new_shared_path(spark, "skill-profiles"))
    return clusters.postings


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four weeks of daily posting counts per seniority from the preceding history."""
    return forecast.forecast_demand(inputs.archive(spark, data_dir)).rows


def description_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic distribution of each posting's description and its main topic's terms."""
    return topics.description_topics(
        ensure_min_partitions(inputs.archive(spark, data_dir))
    ).postings


def related_skill_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest aliases and new skills by finding terms used in similar contexts to known skills."""
    return related_terms.related_skill_terms(inputs.bronze(spark, data_dir))

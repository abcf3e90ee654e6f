"""Employer reports. Each pre-aggregates postings to one row per employer and group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    months_between,
    trunc,
)

from garimpo.analytics.selection import filter_valid_date, filter_non_empty
from garimpo.operators.ranking import top_per_group
from garimpo.operators.totals import count_by


def top_employers_by_location(postings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top employers by posting count in each location, with their share of postings."""
    valid_postings = filter_non_empty(postings, "localizacao", "empresa")
    employer_counts = valid_postings.groupBy("localizacao", "empresa").agg(
        count("*").alias("postings"), count_distinct("nome_vaga").alias("titles")
    )
    return (
        top_per_group(
            employer_counts, ["localizacao"], [desc("postings"), "empresa"], top_n
        )
        .join(count_by(valid_postings, "localizacao", name="total"), "localizacao")
        .withColumn("share", col("postings") / col("total"))
        .select("localizacao", "rank", "empresa", "postings", "titles", "share")
    )


def employer_concentration(postings: DataFrame) -> DataFrame:
    """Compute the Herfindahl-Hirschman index and top employer's share per title and location."""
    market_keys = ["nome_vaga", "localizacao"]
    employer_counts = count_by(
        filter_non_empty(postings, "localizacao", "empresa"),
        *market_keys,
        "empresa",
        name="n"
    )
    return employer_counts.groupBy(market_keys).agg(
        F.sum("n").alias("postings"),
        count("*").alias("employers"),
        (F.sum(F.pow("n", 2)) / F.pow(F.sum("n"), 2)).alias("hhi"),
        (F.max("n") / F.sum("n")).alias("top_share"),
    )


def employer_cohorts(postings: DataFrame) -> DataFrame:
    """Compute monthly employer retention, with cohorts defined by the month of first posting."""
    valid_postings = filter_valid_date(
        filter_non_empty(postings, "empresa")
    ).withColumn("month", trunc("day", "month"))
    months_since = months_between("month", "cohort").cast("int")
    # All employers post in month 0, so the max is the cohort size. Windows run over monthly rows.
    cohort_size = F.max("employers").over(Window.partitionBy("cohort"))
    return (
        count_by(valid_postings, "empresa", "month")
        .withColumn("cohort", F.min("month").over(Window.partitionBy("empresa")))
        .groupBy("cohort", months_since.alias("months_since"))
        .agg(count("*").alias("employers"), F.sum("postings").alias("postings"))
        .withColumn("retention", col("employers") / cohort_size)
    )

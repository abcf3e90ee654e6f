"""Salary reports: means, percentiles, outliers and trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    exp,
    isnotnull,
    lag,
    log,
    max_by,
    struct,
    trunc,
    try_divide,
    when,
)

from garimpo.analytics.selection import (
    filter_valid_date,
    filter_positive_salary,
    filter_non_empty,
)
from garimpo.functions.pay import monthly_salary
from garimpo.operators.lookup import join_lookup, join_lookup_null_safe
from garimpo.operators.percentiles import exact_percentiles
from garimpo.operators.ranking import latest
from garimpo.plans.silver import filter_data_roles
from garimpo.schema import SCRAPE_ORDER


def mean_salary_by_title(postings: DataFrame) -> DataFrame:
    """Compute the mean salary per title, ignoring nulls."""
    return postings.groupBy("nome_vaga").agg(avg("salario").alias("media_salarial"))


def advertised_salary_by_title(bronze: DataFrame) -> DataFrame:
    """Compute the mean advertised salary per data-job title, using each posting's latest scrape."""
    scrapes = bronze.select("url", *SCRAPE_ORDER, "nome_vaga", "faixa_salario")
    return (
        filter_data_roles(latest(scrapes, ["url"], SCRAPE_ORDER))
        .withColumn("salario", monthly_salary())
        .groupBy("nome_vaga")
        .agg(
            count("*").alias("postings"),
            count("salario").alias("with_salary"),
            avg("salario").alias("media_salarial"),
        )
    )


def salary_percentiles(postings: DataFrame) -> DataFrame:
    """Compute the exact salary quartiles and 90th percentile per title and seniority."""
    job_keys = ["nome_vaga", "nivel_experiencia"]
    histogram = filter_positive_salary(postings).groupBy(*job_keys, "salario").count()
    probabilities = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
    percentiles = exact_percentiles(histogram, job_keys, "salario", probabilities)
    return percentiles.withColumnRenamed("count", "postings")


def salary_outliers(postings: DataFrame, factor: float = 5) -> DataFrame:
    """Find salaries that would distort an average, such as yearly figures, cents and placeholders.

    A salary is flagged if it is not positive, or more than `factor` times above or below the
    median of the postings with the same seniority and contract type.
    """
    peer_keys = ["nivel_experiencia", "modelo_contrato"]
    salaries = postings.filter(isnotnull("salario")).select("id", "salario", *peer_keys)
    histogram = salaries.groupBy(*peer_keys, "salario").count()
    medians = exact_percentiles(histogram, peer_keys, "salario", {"peer_median": 0.5})
    salary = col("salario").cast("double")
    median = col("peer_median")
    direction = when((salary <= 0) | (salary < median), "low").otherwise("high")
    return (
        join_lookup_null_safe(
            salaries, medians.withColumnRenamed("count", "peers"), peer_keys
        )
        .filter((salary <= 0) | (salary > median * factor) | (salary * factor < median))
        .select("id", "salario", "peers", "peer_median", direction.alias("direction"))
    )


def salary_vs_previous_offer(postings: DataFrame) -> DataFrame:
    """Compare each offer with the employer's last offer for the same title on an earlier day.

    The window runs over one row per day, regardless of how many offers an employer makes.
    """
    vacancy_keys = ["empresa", "nome_vaga"]
    offers = filter_valid_date(
        filter_positive_salary(filter_non_empty(postings, "empresa"))
    ).select("id", "salario", "day", *vacancy_keys)
    last_daily_offer = struct(
        "day", F.max("id").alias("id"), max_by("salario", "id").alias("pay")
    )
    previous_offer = lag(last_daily_offer).over(
        Window.partitionBy(vacancy_keys).orderBy("day")
    )
    vacancy_days = offers.groupBy(*vacancy_keys, "day").agg(
        previous_offer.alias("previous")
    )
    return join_lookup(
        offers, vacancy_days.filter(isnotnull("previous")), [*vacancy_keys, "day"]
    ).select(
        "id",
        col("previous.id").alias("previous_id"),
        datediff("day", "previous.day").alias("days_between"),
        (col("salario") / col("previous.pay")).alias("salary_ratio"),
    )


def salary_index(postings: DataFrame) -> DataFrame:
    """Compute a monthly `pay_index` adjusted for job mix, with a baseline of 100.

    Each non-outlier salary is `compared` with the geometric mean for the same title and
    seniority in all other months. The window runs over one row per month.
    """
    job_keys = ["nome_vaga", "nivel_experiencia"]
    posting_count = col("postings")
    offers = filter_valid_date(filter_positive_salary(postings)).select(
        "id", "salario", "day", *job_keys
    )
    monthly_totals = (
        join_lookup(offers, salary_outliers(postings).select("id"), ["id"], "left_anti")
        .groupBy(*job_keys, trunc("day", "month").alias("month"))
        .agg(count("*").alias("postings"), F.sum(log("salario")).alias("log_pay"))
    )

    def sum_other_months(name: str) -> Column:
        return F.sum(name).over(Window.partitionBy(job_keys)) - col(name)

    log_baseline = try_divide(sum_other_months("log_pay"), sum_other_months("postings"))
    compared_count = F.sum(when(isnotnull("excess"), posting_count).otherwise(0))
    return (
        monthly_totals.withColumn(
            "excess", col("log_pay") - posting_count * log_baseline
        )
        .groupBy("month")
        .agg(
            F.sum(posting_count).alias("postings"),
            compared_count.alias("compared"),
            (100 * exp(try_divide(F.sum("excess"), compared_count))).alias("pay_index"),
        )
    )

"""Queries for salary statistics, outliers and trends."""

from pyspark.sql import DataFrame, SparkSession

from garimpo.analytics import salaries, sketches
from garimpo.queries import inputs, sql


def avg_salary_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean salary per title from the archive."""
    return salaries.mean_salary_by_title(inputs.archive(spark, data_dir))


MEAN_SALARY_SQL = (
    "SELECT nome_vaga, avg(salario) AS media_salarial FROM silver_archive GROUP BY 1"
)


def advertised_salary_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean advertised salary per title from deduplicated bronze postings."""
    return salaries.advertised_salary_by_title(inputs.bronze(spark, data_dir))


ADVERTISED_SALARY_SQL = f"""
    WITH last_seen AS (
        SELECT {sql.fold("nome_vaga")} AS nome_vaga, salario FROM {sql.SALARIES}
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY {sql.LATEST_FIRST}) = 1)
    SELECT nome_vaga, count(*) AS postings, count(salario) AS with_salary,
        avg(salario) AS media_salarial
    FROM last_seen WHERE {sql.is_data_role("nome_vaga")} GROUP BY 1"""


def salary_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact salary quartiles and the 90th percentile per title and seniority."""
    return salaries.salary_percentiles(inputs.archive(spark, data_dir))


SALARY_PERCENTILES_SQL = """
    SELECT nome_vaga, nivel_experiencia, count(*) AS postings,
        quantile_cont(salario, 0.25) AS p25, quantile_cont(salario, 0.5) AS p50,
        quantile_cont(salario, 0.75) AS p75, quantile_cont(salario, 0.9) AS p90
    FROM silver_archive WHERE salario > 0 GROUP BY ALL"""


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate salary quantiles per location, with bounded rank error."""
    return sketches.salary_quantiles(inputs.archive(spark, data_dir))


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the salary outliers that would distort the averages in the gold table."""
    return salaries.salary_outliers(inputs.archive(spark, data_dir))


SALARY_OUTLIERS_SQL = """
    WITH compared AS (
        SELECT id, salario, count(*) OVER peer AS peers, median(salario) OVER peer AS peer_median
        FROM silver_archive WHERE salario IS NOT NULL
        WINDOW peer AS (PARTITION BY nivel_experiencia, modelo_contrato))
    SELECT *,
        CASE WHEN salario <= 0 OR salario < peer_median THEN 'low' ELSE 'high' END AS direction
    FROM compared WHERE salario <= 0 OR salario > 5 * peer_median OR salario < peer_median / 5"""


def salary_vs_previous_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each posting's salary with the previous posting for the same employer and title."""
    return salaries.salary_vs_previous_offer(inputs.archive(spark, data_dir))


PREVIOUS_OFFER_SQL = f"""
    WITH offers AS (SELECT * FROM {sql.DATED} WHERE salario > 0 AND empresa <> '')
    SELECT offers.id, earlier.id AS previous_id,
        CAST(offers.day - earlier.day AS INTEGER) AS days_between,
        offers.salario / earlier.salario AS salary_ratio
    FROM offers LEFT JOIN offers AS earlier ON earlier.empresa = offers.empresa
        AND earlier.nome_vaga = offers.nome_vaga AND earlier.day < offers.day
    QUALIFY row_number() OVER (
        PARTITION BY offers.id ORDER BY earlier.day DESC, earlier.id DESC) = 1"""


def salary_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly salary index, controlling for title and seniority."""
    return salaries.salary_index(inputs.archive(spark, data_dir))


SALARY_INDEX_SQL = f"""
    WITH offers AS (
        SELECT *, CAST(date_trunc('month', day) AS DATE) AS month FROM {sql.DATED}
        WHERE salario IS NOT NULL AND id NOT IN (SELECT id FROM ({SALARY_OUTLIERS_SQL})))
    SELECT month, count(*) AS postings, count(benchmark) AS compared,
        100 * exp(avg(ln(salario / benchmark))) AS pay_index
    FROM (SELECT *, (SELECT exp(avg(ln(salario))) FROM offers AS other
                     WHERE other.nome_vaga = offers.nome_vaga AND other.month <> offers.month
                         AND other.nivel_experiencia = offers.nivel_experiencia) AS benchmark
          FROM offers)
    GROUP BY month"""

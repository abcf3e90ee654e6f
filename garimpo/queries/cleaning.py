"""Queries for the individual cleaning rules and the bronze data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline

from garimpo.functions import dates, fields, text
from garimpo.functions.pay import salary_range
from garimpo.plans import quality, silver
from garimpo.queries import inputs, sql
from garimpo.schema import RECORD_KEY, TEXT_COLUMNS
from garimpo.sources.tables import ensure_min_partitions
from garimpo.sources.workspace import new_shared_path


def _read_bronze_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        inputs.bronze(spark, data_dir).select(*RECORD_KEY, *TEXT_COLUMNS)
    )


def _read_distinct_records(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return silver.deduplicate_records(inputs.bronze(spark, data_dir), *columns)


def fold_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct title with and without accents."""
    titles = inputs.bronze(spark, data_dir).select("nome_vaga").distinct()
    return titles.withColumn("folded", text.fold_accents("nome_vaga"))


FOLDED_TITLES_SQL = f"""
    SELECT DISTINCT nome_vaga, {sql.fold("nome_vaga")} AS folded FROM bronze_postings"""


def fold_string_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip accents from all text columns of every bronze row."""
    return silver.fold_columns(_read_bronze_rows(spark, data_dir))


FOLDED_ROWS_SQL = f"SELECT run_id, id, {sql.FOLDED_TEXTS} FROM bronze_postings"


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the bronze records."""
    return _read_distinct_records(spark, data_dir, *TEXT_COLUMNS)


DISTINCT_ROWS_SQL = (
    f"SELECT DISTINCT run_id, id, {sql.TEXT_COLUMN_LIST} FROM bronze_postings"
)


def fold_and_dedup(spark: SparkSession, data_dir: str, *extra_columns) -> DataFrame:
    """Deduplicate records and strip accents, without filtering by role."""
    return silver.fold_columns(
        _read_distinct_records(spark, data_dir, *TEXT_COLUMNS, *extra_columns)
    )


FOLDED_RECORDS_SQL = f"SELECT DISTINCT * FROM ({FOLDED_ROWS_SQL})"


def dedup_ignoring_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate postings per run, even if several searches returned them with different IDs."""
    return silver.merge_duplicates(
        fold_and_dedup(spark, data_dir, silver.posting_group())
    )


POSTINGS_PER_RUN_SQL = f"""
    SELECT run_id, min(id) AS id, {sql.TEXT_COLUMN_LIST}, count(*) AS copies FROM {sql.FOLDED} GROUP BY ALL"""


def role_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose title contains a data-role term."""
    return silver.filter_data_roles(
        _read_distinct_records(spark, data_dir, "nome_vaga")
    )


DATA_ROLES_SQL = f"SELECT run_id, id, nome_vaga FROM {sql.DATA_JOBS}"


def role_filter_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data-role titles missed by the case-sensitive role filter."""
    return quality.role_filter_misses(
        ensure_min_partitions(inputs.bronze(spark, data_dir))
    )


MISSED_ROLES_SQL = f"""
    SELECT nome_vaga, count(*) AS records, count(DISTINCT url) AS postings FROM {sql.FOLDED}
    WHERE {sql.is_data_role("nome_vaga", any_case=True)} AND NOT {sql.is_data_role("nome_vaga")}
    GROUP BY ALL"""


def upper_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's employer in upper case, without accents."""
    records = silver.fold_columns(_read_distinct_records(spark, data_dir, "empresa"))
    return records.withColumn("empresa", fields.normalize_company("empresa"))


EMPLOYER_NAMES_SQL = (
    f"SELECT run_id, id, {sql.upper('empresa')} AS empresa FROM {sql.FOLDED}"
)


def normalize_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise publication dates to dd/MM/yyyy, resolving relative ones against the scrape date."""
    records = silver.fold_columns(
        _read_distinct_records(spark, data_dir, "data_publicacao", "scraped_at")
    )
    publication_date = dates.normalize_date(
        "data_publicacao", dates.utc_day("scraped_at")
    )
    return records.select(*RECORD_KEY, publication_date.alias("data_publicacao"))


_DATE_SQL = sql.normalized_date("data_publicacao", sql.utc_day("scraped_at"))
PUBLICATION_DATES_SQL = (
    f"SELECT run_id, id, {_DATE_SQL} AS data_publicacao FROM {sql.FOLDED}"
)


def normalize_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw contract value with its normalised type and record count."""
    bronze = inputs.bronze(spark, data_dir)
    return quality.normalization_report(
        bronze, "modelo_contrato", fields.normalize_contract
    )


CONTRACT_WORDINGS_SQL = f"""
    SELECT raw_value, {sql.normalized_contract(sql.fold("raw_value"))} AS modelo_contrato, records
    FROM (SELECT modelo_contrato AS raw_value, count(*) AS records FROM {sql.RECORDS} GROUP BY 1)"""


def normalize_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw location value with its normalised city and record count."""
    bronze = inputs.bronze(spark, data_dir)
    return quality.normalization_report(
        bronze, "localizacao", fields.normalize_location
    )


LOCATION_WORDINGS_SQL = f"""
    SELECT raw_value, {sql.normalized_location(sql.fold("raw_value"))} AS localizacao, records
    FROM (SELECT localizacao AS raw_value, count(*) AS records FROM {sql.RECORDS} GROUP BY 1)"""


def fill_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's seniority, filling nulls with the mid-level default."""
    return silver.fill_nulls(
        _read_distinct_records(spark, data_dir, "nivel_experiencia")
    )


FILLED_SENIORITY_SQL = f"""
    SELECT run_id, id, coalesce(nivel_experiencia, 'Pleno') AS nivel_experiencia
    FROM {sql.RECORDS}"""


def fill_benefits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's benefits, with "Não informado" in place of null."""
    return silver.fill_nulls(_read_distinct_records(spark, data_dir, "beneficios"))


FILLED_BENEFITS_SQL = f"""
    SELECT run_id, id, coalesce(beneficios, 'Não informado') AS beneficios FROM {sql.RECORDS}"""


def seniority_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's seniority, falling back to the title and then the default."""
    records = _read_distinct_records(spark, data_dir, "nivel_experiencia", "nome_vaga")
    return silver.fold_columns(silver.infer_seniority(records).drop("nome_vaga"))


INFERRED_SENIORITY_SQL = f"""
    WITH titled AS (
        SELECT *, regexp_extract_all(lower(nome_vaga), '[a-z]+') AS words,
            CASE WHEN NOT {sql.is_blank("nivel_experiencia")} THEN nivel_experiencia END AS stated,
            CASE WHEN list_has_any(words, ['estagio', 'estagiario']) THEN 'Estagio'
                 WHEN list_has_any(words, ['junior', 'jr', 'trainee']) THEN 'Junior/Trainee'
                 WHEN list_has_any(words, ['pleno', 'pl']) THEN 'Pleno'
                 WHEN list_has_any(words, ['senior', 'sr']) THEN 'Senior' END AS in_title
        FROM (SELECT * REPLACE ({sql.fold("nome_vaga")} AS nome_vaga) FROM {sql.RECORDS}))
    SELECT run_id, id, coalesce({sql.fold("stated")}, in_title, 'Pleno') AS nivel_experiencia,
        CASE WHEN stated IS NOT NULL THEN 'stated' WHEN in_title IS NOT NULL THEN 'title'
             ELSE 'default' END AS origin
    FROM titled"""


def parse_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's salary text into a lower bound, upper bound and monthly amount."""
    records = _read_distinct_records(spark, data_dir, "faixa_salario")
    return records.select(*RECORD_KEY, inline(array(salary_range())))


SALARY_RANGES_SQL = (
    f"SELECT run_id, id, salary_min, salary_max, salario FROM {sql.SALARIES}"
)


def validate_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid records, quarantine the rest and return their validation errors."""
    root = new_shared_path(spark, "validation")
    bronze = inputs.read_with_stored_schema(spark, data_dir, "bronze_postings")
    quarantined = quality.validate(bronze, f"{root}/passed", f"{root}/quarantine")
    return quarantined.select(*RECORD_KEY, "url", "problems")


RECORD_PROBLEMS_SQL = f"""
    SELECT run_id, id, url, list_filter([
        CASE WHEN {sql.is_blank("nome_vaga")} THEN 'no_title' END,
        CASE WHEN {sql.is_blank("empresa")} THEN 'no_company' END,
        CASE WHEN {sql.is_blank("raw.data_publicacao")} THEN 'no_date' END,
        CASE WHEN {sql.is_blank("localizacao")} THEN 'no_location' END,
        CASE WHEN NOT {sql.is_blank("raw.data_publicacao")}
              AND {sql.publication_day("cleaned.data_publicacao")} IS NULL THEN 'bad_date' END
        ], lambda problem: problem IS NOT NULL) AS problems
    FROM {sql.RECORDS} AS raw JOIN ({PUBLICATION_DATES_SQL}) AS cleaned USING (run_id, id)
    WHERE len(problems) > 0"""


def bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw text columns per board: null, blank and distinct counts, max length and mode."""
    return quality.profile(inputs.bronze(spark, data_dir))


COLUMN_PROFILE_SQL = f"""
    WITH cells AS (
        SELECT site, column_name, value,
            count(value) OVER (PARTITION BY site, column_name, value) AS n
        FROM {sql.RECORDS} UNPIVOT INCLUDE NULLS (value FOR column_name IN ({sql.TEXT_COLUMN_LIST})))
    SELECT site, column_name, count(*) AS records, count(*) - count(value) AS null_values,
        count(*) FILTER (trim(value, ' ') = '') AS blank_values,
        count(DISTINCT value) AS distinct_values, CAST(max(length(value)) AS INTEGER) AS max_length,
        first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_count
    FROM cells GROUP BY ALL"""

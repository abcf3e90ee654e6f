"""Jobs that read and write the landing, bronze, silver and gold layers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from garimpo.plans import ingestion
from garimpo.plans.daily import DailyRefresh
from garimpo.plans.drift import schema_drift
from garimpo.plans.gold import GoldOptions, write_gold
from garimpo.plans.incremental import CurrentPostings, RunningDemand
from garimpo.plans.refresh import Refresh
from garimpo.plans.silver import write_silver
from garimpo.plans.star import StarSchema
from garimpo.queries import inputs, sql
from garimpo.queries.extraction import load_crawl
from garimpo.schema import POSTING_COLUMNS
from garimpo.sources.csv_files import MALFORMED, read_csv, parse_uploads, write_csv
from garimpo.sources.replay import split_by_arrival_time
from garimpo.sources.tables import (
    ensure_min_partitions,
    repartition_documents,
    write_parquet,
)
from garimpo.sources.workspace import new_shared_path

# Default reference date for resolving relative dates during a refresh.
SNAPSHOT_DAY = date(2024, 11, 13)


def upload_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid records with typed ids from all CSV uploads, including superseded uploads."""
    uploads = repartition_documents(
        inputs.uploads(spark, data_dir).select("drop_id", "csv_text")
    )
    return ingestion.filter_valid_records(parse_uploads(uploads)).drop(MALFORMED)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive to CSV, including salaries, and read it back."""
    path = new_shared_path(spark, "archive-export")
    archive = inputs.archive(spark, data_dir)
    write_csv(archive, path)
    return read_csv(spark, path, archive.schema)


EXPORTED_ARCHIVE_SQL = f"SELECT id, {sql.EMPTY_AS_NULL}, salario FROM silver_archive"


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw postings to CSV and read them back without splitting or altering records."""
    path = new_shared_path(spark, "export")
    write_csv(
        ensure_min_partitions(inputs.bronze(spark, data_dir).select(*POSTING_COLUMNS)),
        path,
    )
    return read_csv(spark, path)


EXPORTED_POSTINGS_SQL = f"SELECT id, {sql.EMPTY_AS_NULL} FROM bronze_postings"


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver archive with its declared schema."""
    return inputs.archive(spark, data_dir)


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive to Parquet and read it back."""
    return write_parquet(
        inputs.archive(spark, data_dir), new_shared_path(spark, "archive")
    )


ARCHIVE_SQL = "SELECT * FROM silver_archive"


def _build_landing(spark: SparkSession, data_dir: str) -> str:
    root = new_shared_path(spark, "lake")
    records = ingestion.get_latest_upload_records(inputs.uploads(spark, data_dir))
    ingestion.write_landing(records, f"{root}/landing", f"{root}/quarantine/landing")
    return root


def land_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the latest upload of each file into the landing layer, leaving values unchanged."""
    return ingestion.read_landed(spark, f"{_build_landing(spark, data_dir)}/landing")


def promote_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the landing layer to bronze and read it back with the declared posting schema."""
    root = _build_landing(spark, data_dir)
    ingestion.promote_to_bronze(
        spark, f"{root}/landing", f"{root}/bronze", f"{root}/quarantine/bronze"
    )
    return ingestion.read_bronze(spark, f"{root}/bronze")


def drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each upload is current, duplicate or truncated, and its valid record count."""
    return ingestion.audit_uploads(inputs.uploads(spark, data_dir))


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for each file's latest upload and flag drift from the posting schema."""
    return schema_drift(
        ingestion.get_latest_upload_records(inputs.uploads(spark, data_dir))
    )


def silver_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all bronze records and write the silver table."""
    bronze = ensure_min_partitions(
        inputs.read_with_stored_schema(spark, data_dir, "bronze_postings")
    )
    return write_silver(bronze, new_shared_path(spark, "silver"))


SILVER_SQL = f"""
    SELECT run_id, id, nome_vaga, {sql.upper("empresa")} AS empresa,
        coalesce(nivel_experiencia, 'Pleno') AS nivel_experiencia,
        {sql.normalized_date("data_publicacao", sql.utc_day("scraped_at"))} AS data_publicacao,
        faixa_salario, {sql.normalized_location("localizacao")} AS localizacao,
        {sql.normalized_contract("modelo_contrato")} AS modelo_contrato,
        coalesce(beneficios, 'Não informado') AS beneficios, descricao_vaga
    FROM {sql.DATA_JOBS}"""


def gold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the silver archive and write the gold table."""
    silver = ensure_min_partitions(
        inputs.read_with_stored_schema(spark, data_dir, "silver_archive")
    )
    return write_gold(silver, new_shared_path(spark, "gold"))


def _gold_sql(skills: str, hybrid_pattern: str, predicate: str) -> str:
    def count_over(column: str) -> str:
        return f"CASE WHEN {column} IS NOT NULL THEN count(*) OVER (PARTITION BY {column}) END"

    return f"""
        SELECT * EXCLUDE (mode), avg(salario) OVER (PARTITION BY nome_vaga) AS media_salarial,
            {count_over("localizacao")} AS quantidade_vagas_por_localizacao,
            {count_over("modelo_contrato")} AS quantidade_por_contrato,
            {count_over("nivel_experiencia")} AS quantidade_por_nivel_experiencia,
            mode AS modalidade_trabalho, {count_over("mode")} / count(*) OVER () AS percentual_vagas,
            {count_over("nome_vaga")} AS quantidade_vagas_por_cargo
        FROM (SELECT *, {skills} AS principais_habilidades,
                  {sql.work_mode("localizacao", hybrid_pattern)} AS mode FROM silver_archive)
        WHERE {predicate}"""


GOLD_SQL = _gold_sql(sql.skill_tokens(), "híbrido", "true")


def gold_with_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gold, matching skills in any case and unaccented hybrid; drop rows without skills."""
    options = GoldOptions(
        skills_anywhere=True, drop_without_skills=True, unaccented_hybrid=True
    )
    silver = ensure_min_partitions(
        inputs.read_with_stored_schema(spark, data_dir, "silver_archive")
    )
    return write_gold(silver, new_shared_path(spark, "gold"), options)


REPAIRED_GOLD_SQL = _gold_sql(
    sql.SKILL_MENTIONS, "h[íi]brido", "len(principais_habilidades) > 0"
)


def gold_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive as fact, dimension and skill bridge tables, then join them back."""
    star_schema = StarSchema(spark, new_shared_path(spark, "star"))
    star_schema.publish(inputs.archive(spark, data_dir))
    return star_schema.read()


def full_refresh(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Rebuild the landing, bronze, silver and gold layers from the CSV uploads."""
    refresh = Refresh(spark, new_shared_path(spark, "lake"), today)
    return refresh.from_uploads(inputs.uploads(spark, data_dir))


def pages_to_gold(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Extract postings from the stored pages and rebuild landing, bronze, silver and gold."""
    refresh = Refresh(spark, new_shared_path(spark, "lake"), today)
    return refresh.from_pages(load_crawl(spark, data_dir))


def daily_refresh_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the daily refresh after seven days of silver, resume it and reconcile the layers."""
    root = new_shared_path(spark, "daily")
    bronze = ensure_min_partitions(inputs.bronze(spark, data_dir))
    DailyRefresh(spark, root).build_silver(bronze, max_days=7)
    resumed_refresh = DailyRefresh(spark, root)
    resumed_refresh.run(bronze)
    return resumed_refresh.reconciliation()


DAILY_RECONCILIATION_SQL = f"""
    WITH raw AS (
        SELECT {sql.utc_day("scraped_at")} AS day, run_id, id, count(*) AS copies
        FROM bronze_postings GROUP BY ALL)
    SELECT day, CAST(sum(copies) AS BIGINT) AS bronze_rows, bronze_rows - count(*) AS repeated_rows,
        count(*) - count(nome_vaga) AS off_role_rows,
        count(nome_vaga) AS silver_rows, silver_rows AS gold_rows,
        nullif(count(*) FILTER (localizacao ILIKE '%home office%'), 0) / silver_rows
            AS home_office_share
    FROM raw LEFT JOIN ({SILVER_SQL}) USING (run_id, id) GROUP BY day"""


def postings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bronze batches into the current postings table in load order."""
    current_postings = CurrentPostings(spark, new_shared_path(spark, "postings"))
    batches = split_by_arrival_time(
        inputs.bronze(spark, data_dir), "loaded_at", inputs.BATCHES
    )
    for batch_id, batch_df in enumerate(batches):
        current_postings.apply(batch_df, batch_id)
    return current_postings.read()


CURRENT_POSTINGS_SQL = f"""
    SELECT url, site, run_id, id, {sql.TEXT_COLUMN_LIST},
        {sql.utc_timestamp("min(scraped_at) OVER posting")} AS first_seen,
        {sql.utc_timestamp("scraped_at")} AS last_seen, count(*) OVER posting AS sightings
    FROM {sql.RECORDS} WINDOW posting AS (PARTITION BY url)
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY {sql.LATEST_FIRST}) = 1"""


def demand_counts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed demand counts from the archive, then apply each bronze batch in load order."""
    running_demand = RunningDemand(spark, new_shared_path(spark, "demand"))
    running_demand.start_from(inputs.archive(spark, data_dir))
    batches = split_by_arrival_time(
        inputs.bronze(spark, data_dir), "loaded_at", inputs.BATCHES
    )
    for batch_id, batch_df in enumerate(batches, start=1):
        running_demand.apply(batch_df, batch_id)
    return running_demand.read()


RUNNING_DEMAND_SQL = f"""
    SELECT dimension, value, count(*) AS postings, count(run_id) AS added
    FROM (SELECT * FROM silver_archive UNION ALL BY NAME {SILVER_SQL}) {sql.BY_DIMENSION}
    GROUP BY ALL"""

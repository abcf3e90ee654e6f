"""Queries for data job demand and employer hiring activity."""

from pyspark.sql import DataFrame, SparkSession

from garimpo.analytics import demand, employers, occupations, search
from garimpo.functions import fields
from garimpo.operators.lookup import join_lookup
from garimpo.operators.totals import count_by
from garimpo.plans.gold import WORK_MODE_COLUMN
from garimpo.queries import inputs, sql
from garimpo.sources.tables import read_table, ensure_min_partitions


def work_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each posting's work mode from its location, using the gold layer's rule."""
    mode_col = fields.classify_work_mode("localizacao").alias(WORK_MODE_COLUMN)
    return inputs.archive(spark, data_dir).select("id", "localizacao", mode_col)


WORK_MODES_SQL = f"""
    SELECT id, localizacao, {sql.work_mode("localizacao")} AS modalidade_trabalho
    FROM silver_archive"""


def work_mode_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the remote, hybrid and on-site shares of the data job records in bronze."""
    return demand.work_mode_share(ensure_min_partitions(inputs.bronze(spark, data_dir)))


WORK_MODE_SHARE_SQL = f"""
    SELECT {sql.RAW_WORK_MODE} AS modalidade_trabalho, count(*) AS postings,
        count(*) / sum(count(*)) OVER () AS percentual_vagas
    FROM {sql.DATA_JOBS} GROUP BY 1"""


def count_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per location."""
    archive = inputs.archive(spark, data_dir)
    return count_by(archive, "localizacao", name="quantidade_vagas_por_localizacao")


LOCATION_COUNTS_SQL = """
    SELECT localizacao, count(*) AS quantidade_vagas_por_localizacao
    FROM silver_archive GROUP BY 1"""


def count_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per contract type."""
    archive = inputs.archive(spark, data_dir)
    return count_by(archive, "modelo_contrato", name="quantidade_por_contrato")


CONTRACT_COUNTS_SQL = """
    SELECT modelo_contrato, count(*) AS quantidade_por_contrato FROM silver_archive GROUP BY 1"""


def count_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per seniority level."""
    archive = inputs.archive(spark, data_dir)
    return count_by(
        archive, "nivel_experiencia", name="quantidade_por_nivel_experiencia"
    )


SENIORITY_COUNTS_SQL = """
    SELECT nivel_experiencia, count(*) AS quantidade_por_nivel_experiencia
    FROM silver_archive GROUP BY 1"""


def count_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per exact job title."""
    archive = inputs.archive(spark, data_dir)
    return count_by(archive, "nome_vaga", name="quantidade_vagas_por_cargo")


TITLE_COUNTS_SQL = """
    SELECT nome_vaga, count(*) AS quantidade_vagas_por_cargo FROM silver_archive GROUP BY 1"""


def attach_group_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each posting to its location's posting count, which is null for a null location."""
    postings = inputs.archive(spark, data_dir).select("localizacao", "id")
    return join_lookup(postings, count_by_location(spark, data_dir), ["localizacao"])


POSTINGS_WITH_LOCATION_COUNT_SQL = f"""
    SELECT localizacao, id, quantidade_vagas_por_localizacao
    FROM silver_archive LEFT JOIN ({LOCATION_COUNTS_SQL}) USING (localizacao)"""


def demand_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per location, contract type, seniority and title in one long-format table."""
    return demand.demand_counts(inputs.archive(spark, data_dir))


DEMAND_COUNTS_SQL = f"""
    SELECT dimension, value, count(*) AS postings
    FROM silver_archive {sql.BY_DIMENSION} GROUP BY ALL"""


def market_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of postings, employers and mean salary by location, contract and seniority."""
    return demand.market_cube(inputs.archive(spark, data_dir))


MARKET_CUBE_SQL = """
    SELECT CAST(grouping(localizacao, modelo_contrato, nivel_experiencia) AS INTEGER) AS rolled_up,
        localizacao, modelo_contrato, nivel_experiencia, count(*) AS postings,
        count(DISTINCT empresa) AS employers, avg(salario) AS media_salarial
    FROM silver_archive GROUP BY CUBE (localizacao, modelo_contrato, nivel_experiencia)
    HAVING count(*) > 0"""


def rolling_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new postings per title and day, with trailing 7-day and 28-day totals."""
    return demand.rolling_demand(inputs.archive(spark, data_dir))


ROLLING_DEMAND_SQL = f"""
    SELECT days.nome_vaga, days.day, count(*) FILTER (other.day = days.day) AS postings,
        count(*) FILTER (other.day > days.day - 7) AS last_7_days, count(*) AS last_28_days
    FROM (SELECT DISTINCT nome_vaga, day FROM {sql.DATED}) AS days JOIN {sql.DATED} AS other
        ON other.nome_vaga = days.nome_vaga AND other.day BETWEEN days.day - 27 AND days.day
    GROUP BY ALL"""


def benefit_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each benefit per contract type."""
    return demand.benefit_frequency(inputs.archive(spark, data_dir))


BENEFIT_FREQUENCY_SQL = """
    WITH items AS (
        SELECT DISTINCT id, modelo_contrato, lower(trim(item, ' ')) AS benefit
        FROM (SELECT *, unnest(string_split(beneficios, ',')) AS item FROM silver_archive)
        WHERE beneficios <> 'Não informado' AND benefit <> '')
    SELECT modelo_contrato, benefit, count(*) AS postings, count(*) / any_value(total) AS share
    FROM (SELECT *, count(DISTINCT id) OVER (PARTITION BY modelo_contrato) AS total FROM items)
    GROUP BY ALL"""


def competing_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean salary of competing postings for each posting.

    A competing posting has the same title and location, comes from another employer and was
    published within 14 days.
    """
    return demand.competing_postings(inputs.archive(spark, data_dir))


RIVAL_OFFERS_SQL = f"""
    WITH used AS (SELECT * FROM {sql.DATED} WHERE empresa <> '' AND localizacao <> '')
    SELECT used.id, count(rival.id) AS rivals, avg(rival.salario) AS rival_salary
    FROM used LEFT JOIN used AS rival
        ON rival.nome_vaga = used.nome_vaga AND rival.localizacao = used.localizacao
        AND rival.empresa <> used.empresa AND abs(rival.day - used.day) <= 14
    GROUP BY ALL"""


def top_employers_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten employers by posting count in each location."""
    return employers.top_employers_by_location(inputs.archive(spark, data_dir))


TOP_EMPLOYERS_SQL = """
    SELECT localizacao,
        CAST(row_number() OVER (PARTITION BY localizacao ORDER BY count(*) DESC, empresa)
             AS INTEGER) AS rank,
        empresa, count(*) AS postings, count(DISTINCT nome_vaga) AS titles,
        count(*) / sum(count(*)) OVER (PARTITION BY localizacao) AS share
    FROM silver_archive WHERE localizacao <> '' AND empresa <> ''
    GROUP BY localizacao, empresa QUALIFY rank <= 10"""


def employer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute employer concentration (Herfindahl-Hirschman index) per title and location."""
    return employers.employer_concentration(inputs.archive(spark, data_dir))


EMPLOYER_CONCENTRATION_SQL = """
    WITH shares AS (
        SELECT nome_vaga, localizacao, count(*) AS n,
            count(*) / sum(count(*)) OVER (PARTITION BY nome_vaga, localizacao) AS share
        FROM silver_archive WHERE localizacao <> '' AND empresa <> ''
        GROUP BY nome_vaga, localizacao, empresa)
    SELECT nome_vaga, localizacao, CAST(sum(n) AS BIGINT) AS postings, count(*) AS employers,
        sum(share * share) AS hhi, max(share) AS top_share
    FROM shares GROUP BY ALL"""


def employer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly employer retention, with cohorts defined by the month of first posting."""
    return employers.employer_cohorts(inputs.archive(spark, data_dir))


EMPLOYER_COHORTS_SQL = f"""
    WITH joined AS (
        SELECT *, CAST(date_trunc('month', min(day) OVER (PARTITION BY empresa)) AS DATE) AS cohort
        FROM {sql.DATED} WHERE empresa <> '')
    SELECT cohort, CAST(date_diff('month', cohort, day) AS INTEGER) AS months_since,
        count(DISTINCT empresa) AS employers, count(*) AS postings,
        count(DISTINCT empresa) / any_value(size) AS retention
    FROM (SELECT *, count(DISTINCT empresa) OVER (PARTITION BY cohort) AS size FROM joined)
    GROUP BY ALL"""


def search_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings shared by each pair of role searches; this overlap inflates gold counts."""
    return search.search_overlap(inputs.bronze(spark, data_dir))


SEARCH_OVERLAP_SQL = """
    WITH found AS (SELECT site, busca, list(DISTINCT url) AS urls FROM bronze_postings GROUP BY ALL)
    SELECT a.site, a.busca AS busca_a, b.busca AS busca_b,
        len(a.urls) AS postings_a, len(b.urls) AS postings_b,
        len(list_intersect(a.urls, b.urls)) AS shared,
        shared / (postings_a + postings_b - shared) AS jaccard
    FROM found AS a JOIN found AS b ON a.site = b.site AND a.busca < b.busca"""


def search_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 archived postings by BM25 score for each configured role search."""
    searches = read_table(spark, data_dir, "searches")
    return search.search_ranking(
        searches, ensure_min_partitions(inputs.archive(spark, data_dir))
    )


SEARCH_RANKING_SQL = f"""
    WITH texts AS (
        SELECT id, regexp_extract_all(
            lower({sql.fold("concat_ws(' ', nome_vaga, descricao_vaga)")}), '[a-z0-9]+') AS words
        FROM silver_archive),
    sized AS (
        SELECT *, len(words) / avg(len(words)) OVER () AS length, count(*) OVER () AS total
        FROM texts),
    hits AS (
        SELECT id, length, total, word, count(*) AS f, count(*) OVER (PARTITION BY word) AS n
        FROM (SELECT id, length, total, unnest(words) AS word FROM sized)
        GROUP BY id, length, total, word),
    terms AS (
        SELECT DISTINCT nome,
            unnest(regexp_extract_all(lower({sql.fold("nome")}), '[a-z0-9]+')) AS word
        FROM searches),
    scores AS (
        SELECT nome, id, sum(
            ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length))
        ) AS score
        FROM terms JOIN hits USING (word) GROUP BY ALL)
    SELECT nome,
        CAST(row_number() OVER (PARTITION BY nome ORDER BY round(score, 6) DESC, id)
             AS INTEGER) AS rank,
        id, score
    FROM scores QUALIFY rank <= 20"""


def title_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map titles to occupations so that demand and salary metrics are not split by wording."""
    reviews = read_table(spark, data_dir, "title_reviews")
    return occupations.title_taxonomy(inputs.bronze(spark, data_dir), reviews)


def demand_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per state and work mode, imputing missing states from the city."""
    return demand.demand_by_state(inputs.bronze(spark, data_dir))


STATE_DEMAND_SQL = rf"""
    WITH places AS (
        SELECT {sql.normalized_location("localizacao")} AS town,
            {sql.RAW_WORK_MODE} AS modalidade_trabalho,
            nullif(regexp_extract(regexp_replace(rtrim(localizacao, ' '), ', (BR|Brasil)$', ''),
                                  '(?:^|[^\pL\pN_])([A-Z][A-Z])$', 1), '') AS stated
        FROM {sql.ADVERTS}),
    usual AS (
        SELECT town, stated AS code FROM places WHERE town <> '' AND stated IS NOT NULL
        GROUP BY town, stated
        QUALIFY row_number() OVER (PARTITION BY town ORDER BY count(*) DESC, stated) = 1)
    SELECT coalesce(stated, code) AS state, modalidade_trabalho, count(*) AS postings,
        count(code) FILTER (stated IS NULL) AS inferred, count(*) / sum(count(*)) OVER () AS share
    FROM places LEFT JOIN usual USING (town) GROUP BY 1, 2"""

"""Queries for posting history, cross-site and repost matching, and employer entity resolution."""

from pyspark.sql import DataFrame, SparkSession

from garimpo.analytics import demand, history, matching, sketches
from garimpo.queries import inputs, sql
from garimpo.sources.tables import ensure_min_partitions, write_parquet
from garimpo.sources.workspace import new_shared_path

_DAY = sql.utc_day("scraped_at")
_SPANS = f"""(
    SELECT site, url, min({_DAY}) AS first_day, max({_DAY}) AS last_day
    FROM bronze_postings GROUP BY ALL)"""


def posting_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 posting history: one row per version with its validity interval."""
    versions = history.posting_versions(
        ensure_min_partitions(inputs.bronze(spark, data_dir))
    )
    return write_parquet(versions, new_shared_path(spark, "versions"))


_VERSIONED = ", ".join(history.VERSIONED_COLUMNS)
POSTING_VERSIONS_SQL = f"""
    WITH compared AS (
        SELECT *, [{_VERSIONED}] IS DISTINCT FROM lag([{_VERSIONED}])
            OVER (PARTITION BY url ORDER BY scraped_at, run_id, id) AS edited
        FROM {sql.RECORDS}),
    versions AS (
        SELECT url, version, {_VERSIONED},
            {sql.utc_timestamp("min(scraped_at)")} AS valid_from, count(*) AS sightings
        FROM (SELECT *, CAST(count(*) FILTER (edited)
                  OVER (PARTITION BY url ORDER BY scraped_at, run_id, id) AS INTEGER) AS version
              FROM compared)
        GROUP BY ALL)
    SELECT * EXCLUDE (sightings),
        lead(valid_from) OVER (PARTITION BY url ORDER BY version) AS valid_to, sightings
    FROM versions"""


def daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings added, removed or edited between consecutive snapshots of each site."""
    return history.daily_changes(ensure_min_partitions(inputs.bronze(spark, data_dir)))


_DIFFERING = ", ".join(
    f"CASE WHEN now.{name} IS DISTINCT FROM was.{name} THEN '{name}' END"
    for name in history.COMPARED_COLUMNS
)
DAILY_CHANGES_SQL = f"""
    WITH snapshots AS (
        SELECT *, {_DAY} AS day, dense_rank() OVER (PARTITION BY site ORDER BY {_DAY}) AS number
        FROM bronze_postings
        QUALIFY row_number() OVER (PARTITION BY site, url, {_DAY} ORDER BY {sql.LATEST_FIRST}) = 1),
    compared AS (
        SELECT site, number, url,
            CASE WHEN was.id IS NULL THEN 'new' WHEN now.id IS NULL THEN 'gone'
                 ELSE 'edited' END AS change,
            list_filter([{_DIFFERING}], lambda name: name IS NOT NULL) AS differing
        FROM snapshots AS now
        FULL JOIN (SELECT * REPLACE (number + 1 AS number) FROM snapshots) AS was
            USING (site, number, url))
    SELECT site, day, url, change, CASE WHEN change = 'edited' THEN differing ELSE [] END AS fields
    FROM compared JOIN (SELECT DISTINCT site, number, day FROM snapshots) USING (site, number)
    WHERE change <> 'edited' OR len(differing) > 0"""


def open_postings_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open, newly opened and closing postings per site and day."""
    return history.open_postings_daily(inputs.bronze(spark, data_dir))


OPEN_POSTINGS_SQL = f"""
    WITH calendar AS (
        SELECT site, CAST(
            unnest(generate_series(min(first_day), max(last_day), INTERVAL 1 DAY)) AS DATE) AS day
        FROM {_SPANS} GROUP BY site)
    SELECT site, day, count(*) FILTER (day BETWEEN first_day AND last_day) AS open_postings,
        count(*) FILTER (day = first_day) AS opened, count(*) FILTER (day = last_day) AS closing
    FROM calendar JOIN {_SPANS} USING (site) GROUP BY site, day"""


def posting_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a Kaplan-Meier survival curve per site, treating open postings as censored."""
    return history.posting_survival(inputs.bronze(spark, data_dir))


POSTING_SURVIVAL_SQL = f"""
    WITH postings AS (
        SELECT site, CAST(last_day - first_day + 1 AS INTEGER) AS days,
            last_day + 3 <= max(last_day) OVER (PARTITION BY site) AS has_ended
        FROM {_SPANS}),
    durations AS (
        SELECT site, days,
            CAST(sum(count(*)) OVER (PARTITION BY site ORDER BY days DESC) AS BIGINT) AS at_risk,
            count(*) FILTER (has_ended) AS ended, count(*) FILTER (NOT has_ended) AS censored
        FROM postings GROUP BY site, days)
    SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY site ORDER BY days) AS survival
    FROM durations"""


def approx_posting_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per site and day, then use them to estimate distinct postings per period."""
    daily_sketches = sketches.daily_summaries(inputs.bronze(spark, data_dir))
    return sketches.posting_reach(
        write_parquet(daily_sketches, new_shared_path(spark, "reach"))
    )


def cross_site_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each posting on the beta site to the same vacancy on alfa, with the lag in days."""
    return matching.cross_site_matches(inputs.bronze(spark, data_dir))


def _match_key_sql(column: str) -> str:
    return (
        f"nullif(regexp_replace(lower({sql.fold(column)}), '[^a-z0-9]', '', 'g'), '')"
    )


CROSS_SITE_MATCHES_SQL = f"""
    WITH firsts AS (
        SELECT site, url, {_DAY} AS day,
            {_match_key_sql("empresa")} AS employer, {_match_key_sql("nome_vaga")} AS title
        FROM bronze_postings
        QUALIFY row_number() OVER (PARTITION BY site, url ORDER BY scraped_at, run_id, id) = 1)
    SELECT beta.url, alfa.url AS match_url, CAST(beta.day - alfa.day AS INTEGER) AS lag_days
    FROM firsts AS beta LEFT JOIN firsts AS alfa ON alfa.site = 'alfa.example'
        AND alfa.employer = beta.employer AND alfa.title = beta.title
        AND abs(beta.day - alfa.day) <= 14
    WHERE beta.site = 'beta.example'
    QUALIFY row_number() OVER (PARTITION BY beta.url ORDER BY abs(lag_days), alfa.url) = 1"""


def employer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve spelling variants and typos of each employer name to a single group."""
    return matching.employer_groups(inputs.bronze(spark, data_dir))


EMPLOYER_GROUPS_SQL = f"""
    WITH RECURSIVE spelled AS (
        SELECT DISTINCT empresa, regexp_extract_all(
            regexp_replace({sql.upper(sql.fold("empresa"))}, '[^A-Z0-9 ]', '', 'g'),
            '[^ ]+') AS words
        FROM bronze_postings),
    names AS (
        SELECT empresa, array_to_string(
            CASE WHEN words[-1] IN ('LTDA', 'SA', 'ME') THEN words[:-2] ELSE words END, '') AS node
        FROM spelled WHERE node <> ''),
    long_keys AS (SELECT DISTINCT node FROM names WHERE length(node) >= 8),
    links AS (
        SELECT a.node AS a, b.node AS b FROM long_keys AS a JOIN long_keys AS b
            ON abs(length(a.node) - length(b.node)) <= 1 AND levenshtein(a.node, b.node) = 1),
    {sql.transitive_closure_cte("names", "links")}
    SELECT empresa, node AS name_key, group_key, count(*) OVER (PARTITION BY group_key) AS spellings
    FROM names JOIN (SELECT node, min(other) AS group_key FROM reach GROUP BY node) USING (node)"""


def repost_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group reposts into chains so that each vacancy can be counted once."""
    return matching.repost_chains(ensure_min_partitions(inputs.bronze(spark, data_dir)))


REPOST_CHAINS_SQL = f"""
    WITH RECURSIVE adverts AS (
        SELECT DISTINCT url, advert
        FROM (SELECT url,
                  unnest([[empresa, descricao_vaga], [empresa, nome_vaga, localizacao]]) AS advert
              FROM bronze_postings)
        WHERE NOT list_bool_or([{sql.is_blank("part")} FOR part IN advert])),
    links AS (
        SELECT DISTINCT a.url AS a, b.url AS b FROM adverts AS a JOIN adverts AS b USING (advert)),
    urls AS (SELECT url AS node, min(scraped_at) AS seen FROM bronze_postings GROUP BY 1),
    {sql.transitive_closure_cte("urls", "links")}
    SELECT node AS url, chain_url, count(*) OVER chain AS chain_size,
        {sql.utc_timestamp("min(seen) OVER chain")} AS first_seen
    FROM urls JOIN (SELECT node, min(other) AS chain_url FROM reach GROUP BY node) USING (node)
    WINDOW chain AS (PARTITION BY chain_url)"""


def vacancy_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare deduplicated vacancy counts with posting counts, which are inflated by reposts."""
    return demand.vacancy_demand(ensure_min_partitions(inputs.bronze(spark, data_dir)))


VACANCY_DEMAND_SQL = f"""
    WITH cleaned AS (
        SELECT nome_vaga, coalesce(nivel_experiencia, 'Pleno') AS nivel_experiencia,
            {sql.normalized_location("localizacao")} AS localizacao,
            {sql.normalized_contract("modelo_contrato")} AS modelo_contrato,
            row_number() OVER (PARTITION BY chain_url ORDER BY {sql.LATEST_FIRST}) = 1 AS is_last
        FROM {sql.ADVERTS} JOIN ({REPOST_CHAINS_SQL}) USING (url))
    SELECT dimension, value, count(*) AS adverts, count(*) FILTER (is_last) AS vacancies,
        adverts / nullif(vacancies, 0) AS inflation
    FROM cleaned {sql.BY_DIMENSION} GROUP BY dimension, value"""

"""Queries that extract and analyze the skills required by postings."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode

from garimpo.analytics import learning_path, similarity, sketches, skills
from garimpo.functions import skills as find
from garimpo.queries import inputs, sql
from garimpo.sources.tables import ensure_min_partitions
from garimpo.vocabulary import SKILLS


def _postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(inputs.archive(spark, data_dir))


def explode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize descriptions on whitespace and count the occurrences of each token."""
    tokens = _postings(spark, data_dir).select(explode(find.tokens()).alias("token"))
    return tokens.groupBy("token").agg(count("*").alias("occurrences"))


TOKEN_COUNTS_SQL = r"""
    SELECT token, count(*) AS occurrences
    FROM (SELECT unnest(string_split_regex(descricao_vaga, '[\s\v]+')) AS token FROM silver_archive)
    GROUP BY ALL"""


def skill_token_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per description token that exactly matches a skill."""
    return _postings(spark, data_dir).select(
        "id", explode(find.skill_tokens()).alias("skill")
    )


SKILL_OCCURRENCES_SQL = (
    f"SELECT id, unnest({sql.skill_tokens()}) AS skill FROM silver_archive"
)


def skill_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact-token matches per posting and skill."""
    return skills.skill_tokens(_postings(spark, data_dir))


SKILL_TOKENS_SQL = f"""
    SELECT id, skill, count(*) AS mentions FROM ({SKILL_OCCURRENCES_SQL}) GROUP BY ALL"""


def skills_by_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect all skill tokens for each distinct description."""
    return skills.skills_by_description(inputs.archive(spark, data_dir))


SKILLS_BY_DESCRIPTION_SQL = f"""
    SELECT descricao_vaga, list(skill ORDER BY skill) AS principais_habilidades
    FROM ({SKILL_OCCURRENCES_SQL}) JOIN silver_archive USING (id) GROUP BY ALL"""


def skill_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract skills from each description by case-insensitive substring matching."""
    return _postings(spark, data_dir).select(
        "id", find.skill_mentions().alias("skills")
    )


SKILL_MENTIONS_SQL = f"SELECT id, {sql.SKILL_MENTIONS} AS skills FROM silver_archive"


def skill_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match skills across case and separator variants, flagging whether each is an exact token."""
    return skills.skill_phrases(_postings(spark, data_dir))


_PHRASES = ", ".join(str((s, re.sub("(?=[A-Z])", "[ -]?", s).lower())) for s in SKILLS)
SKILL_PHRASES_SQL = f"""
    SELECT id, skill, list_contains(tokens, skill) AS exact_token
    FROM (SELECT id, lower(descricao_vaga) AS text, {sql.skill_tokens()} AS tokens
          FROM silver_archive)
    JOIN (VALUES {_PHRASES}) AS phrases(skill, phrase)
        ON regexp_matches(text, '(^|[^a-z0-9])' || phrase || '($|[^a-z0-9])')"""


def top_skills_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five skills by posting count for each title."""
    return skills.top_skills_by_title(_postings(spark, data_dir))


TOP_SKILLS_SQL = f"""
    SELECT nome_vaga,
        CAST(row_number() OVER (PARTITION BY nome_vaga ORDER BY count(*) DESC, skill)
             AS INTEGER) AS rank,
        skill, count(*) AS postings, count(*) / total AS share
    FROM {sql.POSTING_SKILLS}
    JOIN (SELECT nome_vaga, count(*) AS total FROM silver_archive GROUP BY 1) USING (nome_vaga)
    GROUP BY nome_vaga, skill, total QUALIFY rank <= 5"""


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence count, lift and Jaccard similarity of each skill pair."""
    return skills.skill_pairs(_postings(spark, data_dir))


SKILL_PAIRS_SQL = f"""
    WITH asked AS (
        SELECT id, skill, count(*) OVER (PARTITION BY skill) AS n,
            count(DISTINCT id) OVER () AS total
        FROM {sql.POSTING_SKILLS})
    SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS postings,
        count(*) * a.total / (a.n * b.n) AS lift, count(*) / (a.n + b.n - count(*)) AS jaccard
    FROM asked AS a JOIN asked AS b ON a.id = b.id AND a.skill < b.skill
    GROUP BY a.skill, b.skill, a.n, b.n, a.total"""


def skill_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's monthly share of postings, along with the previous month's share."""
    return skills.skill_trends(_postings(spark, data_dir))


SKILL_TRENDS_SQL = f"""
    WITH shares AS (
        SELECT month, skill, count(*) FILTER (list_contains(tokens, skill)) AS postings,
            postings / count(*) AS share
        FROM (SELECT CAST(date_trunc('month', day) AS DATE) AS month,
                  {sql.skill_tokens()} AS tokens, unnest({sql.SKILL_LIST}) AS skill
              FROM {sql.DATED})
        GROUP BY month, skill)
    SELECT shares.*, earlier.share AS previous_share
    FROM shares LEFT JOIN shares AS earlier
        ON earlier.skill = shares.skill AND earlier.month + INTERVAL 1 MONTH = shares.month"""


def skill_specialisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's location quotient: its local share divided by its overall share."""
    return skills.skill_specialisation(_postings(spark, data_dir))


SKILL_SPECIALISATION_SQL = f"""
    WITH places AS (
        SELECT localizacao, count(*) AS location_postings, sum(count(*)) OVER () AS total
        FROM silver_archive WHERE localizacao <> '' GROUP BY 1)
    SELECT localizacao, skill, count(*) AS postings, location_postings,
        (count(*) / location_postings) / (sum(count(*)) OVER (PARTITION BY skill) / total)
            AS quotient
    FROM {sql.POSTING_SKILLS} JOIN places USING (localizacao)
    GROUP BY localizacao, skill, location_postings, total"""


def skill_salary_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the median salary of postings with and without each skill, per seniority level."""
    return skills.skill_salary_premium(_postings(spark, data_dir))


SKILL_PREMIUM_SQL = f"""
    SELECT nivel_experiencia, skill, count(*) FILTER (list_contains(tokens, skill)) AS postings,
        median(salario) FILTER (list_contains(tokens, skill)) AS median_with,
        median(salario) FILTER (NOT list_contains(tokens, skill)) AS median_without,
        median_with / median_without AS premium
    FROM (SELECT nivel_experiencia, salario, {sql.skill_tokens()} AS tokens,
              unnest({sql.SKILL_LIST}) AS skill
          FROM silver_archive WHERE salario > 0)
    GROUP BY nivel_experiencia, skill HAVING postings > 0"""


def skill_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent skill itemsets with at least 1% support among postings that list skills."""
    return skills.skill_bundles(_postings(spark, data_dir))


SKILL_BUNDLES_SQL = f"""
    WITH RECURSIVE asked AS (SELECT id, skill FROM {sql.POSTING_SKILLS}),
    subsets(id, bundle, size, last) AS (
        SELECT id, skill, 1, skill FROM asked
        UNION ALL SELECT id, bundle || '+' || skill, size + 1, skill
        FROM subsets JOIN asked USING (id) WHERE skill > last)
    SELECT bundle, size, count(*) AS postings,
        count(*) / (SELECT count(DISTINCT id) FROM asked) AS support
    FROM subsets WHERE size > 1 GROUP BY bundle, size
    HAVING count(*) >= 2 AND 100 * count(*) >= (SELECT count(DISTINCT id) FROM asked)"""


def frequent_unlisted_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return terms outside the skill vocabulary that appear in at least 1% of descriptions."""
    return skills.frequent_unlisted_terms(_postings(spark, data_dir))


UNLISTED_TERMS_SQL = f"""
    SELECT word, count(DISTINCT id) AS postings
    FROM (SELECT id, unnest(regexp_extract_all(lower(descricao_vaga), '[a-z0-9]+')) AS word
          FROM silver_archive)
    WHERE length(word) >= 3 AND regexp_matches(word, '[a-z]')
        AND NOT list_contains({sql.SKILL_LIST.lower()}, word)
    GROUP BY word HAVING 100 * postings >= (SELECT count(*) FROM silver_archive)"""


def approx_employers_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct employers per skill and location."""
    return sketches.employers_by_skill(_postings(spark, data_dir))


def similar_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five similar postings from other employers for each posting, by title and skills."""
    return similarity.similar_postings(_postings(spark, data_dir))


def skill_learning_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order skills greedily by the additional postings each one covers, per seniority level."""
    return learning_path.skill_learning_path(_postings(spark, data_dir))

"""Entity resolution for employers and vacancies across different names and URLs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    length,
    lit,
    lower,
    md5,
    overlay,
    regexp_replace,
    sequence,
    size,
    struct,
    transform,
    unhex,
    unix_date,
    upper,
    when,
)

from garimpo.analytics.selection import filter_non_empty
from garimpo.functions.dates import utc_day
from garimpo.functions.text import fingerprint, fold_accents, is_blank
from garimpo.operators.components import build_star_edges, with_component
from garimpo.operators.lookup import join_lookup
from garimpo.operators.ranking import earliest
from garimpo.schema import SCRAPE_ORDER
from garimpo.sources.layouts import ALFA, BETA
from garimpo.sources.workspace import checkpoint
from garimpo.vocabulary import LEGAL_FORMS

# Two adverts belong to the same vacancy if they match on all columns of any one rule.
REPOST_RULES = (("empresa", "descricao_vaga"), ("empresa", "nome_vaga", "localizacao"))


def employer_key(name: Column | str = "empresa") -> Column:
    """Uppercase an employer name and strip accents, punctuation, spaces and any legal suffix."""
    normalized = regexp_replace(upper(fold_accents(name)), "[^A-Z0-9 ]", "")
    return regexp_replace(normalized, f"(?<![^ ])(?:{'|'.join(LEGAL_FORMS)}) *$| ", "")


def employer_groups(postings: DataFrame, min_fuzzy_length: int = 8) -> DataFrame:
    """Resolve every spelling of an employer's name to a `group_key`.

    Keys of at least `min_fuzzy_length` characters are linked transitively at edit distance 1.
    To avoid pairwise comparison, each key is expanded into patterns with a wildcard substituted
    or inserted at each position; two keys share a pattern if and only if they are one edit apart.
    Keys and patterns are hashed so that shuffle size is not quadratic in name length.
    """
    spellings = (
        postings.select("empresa").distinct().withColumn("name_key", employer_key())
    )
    names = checkpoint(
        filter_non_empty(spellings, "name_key").withColumn("node", md5("name_key"))
    )
    pattern = overlay("name_key", lit("*"), "position", "covered")
    patterns = (
        names.filter(length("name_key") >= min_fuzzy_length)
        .select("name_key", "node")
        .distinct()
        .withColumn("position", explode(sequence(lit(1), length("name_key") + 1)))
        .withColumn("covered", explode(lit([0, 1])))
        .select("node", unhex(md5(pattern)).alias("pattern"))
    )
    members = with_component(
        names, "node", build_star_edges(patterns, "node", "pattern")
    )
    groups = members.groupBy("component").agg(
        F.min("name_key").alias("group_key"), count("*").alias("spellings")
    )
    return join_lookup(members, groups, ["component"]).drop("component", "node")


def repost_chains(bronze: DataFrame) -> DataFrame:
    """Group the URLs that advertise the same vacancy, on any site, into a repost chain."""
    match_keys = [
        when(~greatest(*map(is_blank, rule)), fingerprint(*rule))
        for rule in REPOST_RULES
    ]
    adverts = bronze.select(
        "url", explode(array_compact(array(*match_keys))).alias("advert")
    )
    postings = bronze.groupBy("url").agg(F.min("scraped_at").alias("seen"))
    edges = build_star_edges(adverts, "url", "advert")
    members = checkpoint(with_component(postings, "url", edges))
    chains = members.groupBy("component").agg(
        F.min("url").alias("chain_url"),
        count("*").alias("chain_size"),
        F.min("seen").alias("first_seen"),
    )
    return join_lookup(members, chains, ["component"]).drop("component", "seen")


def cross_site_matches(
    bronze: DataFrame,
    site: str = BETA.site,
    other_site: str = ALFA.site,
    days: int = 14,
) -> DataFrame:
    """Match each posting on `site` to the one on `other_site` that appeared nearest in time.

    Both must have the same employer and title, ignoring case, accents and punctuation.
    `lag_days` is positive if the other site listed the vacancy first. Matching runs over one
    row per vacancy and day, which avoids a pairwise join of an agency's many identical adverts.
    """
    vacancy_keys = ["empresa", "nome_vaga"]
    scrapes = bronze.filter(col("site").isin(site, other_site))
    scrapes = scrapes.select("site", "url", *SCRAPE_ORDER, *vacancy_keys)
    first_scrapes = checkpoint(
        earliest(scrapes, ["site", "url"], SCRAPE_ORDER).select(
            "site",
            "url",
            unix_date(utc_day("scraped_at")).alias("day"),
            *(_normalize_match_key(name).alias(name) for name in vacancy_keys),
        )
    )
    vacancy_days = filter_non_empty(first_scrapes, *vacancy_keys).groupBy(
        *vacancy_keys, "day"
    )
    vacancy_days = vacancy_days.agg(
        F.min(when(col("site") == other_site, col("url"))).alias("url")
    )

    def build_candidate(other: Column) -> Column:
        lag = col("day") - other["day"]
        return struct(
            F.abs(lag), other["url"].alias("match_url"), lag.alias("lag_days")
        )

    window = Window.partitionBy(vacancy_keys).orderBy("day").rangeBetween(-days, days)
    candidates = collect_list(when(isnotnull("url"), struct("day", "url"))).over(window)
    matches = (
        vacancy_days.withColumn("nearby", candidates)
        .filter(size("nearby") > 0)
        .select(
            *vacancy_keys,
            "day",
            array_min(transform("nearby", build_candidate)).alias("best"),
        )
    )
    matched = join_lookup(
        first_scrapes.filter(col("site") == site), matches, [*vacancy_keys, "day"]
    )
    return matched.select("url", "best.match_url", "best.lag_days")


def _normalize_match_key(column: str) -> Column:
    return regexp_replace(lower(fold_accents(column)), "[^a-z0-9]", "")

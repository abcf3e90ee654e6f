"""Normalize the long tail of free-text job titles and group them into occupations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_remove,
    coalesce,
    col,
    count,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    nullif,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    try_divide,
    when,
)

from garimpo.functions.pay import monthly_salary
from garimpo.functions.text import fold_accents
from garimpo.operators.lookup import Lookup, join_lookup
from garimpo.operators.ranking import latest
from garimpo.operators.totals import add_up
from garimpo.schema import SCRAPE_ORDER, TABLES
from garimpo.sources.tables import create_empty_df
from garimpo.sources.workspace import checkpoint
from garimpo.vocabulary import TITLE_STOPWORDS, TITLE_LEVELS, TITLE_SYNONYMS

UNKNOWN_OCCUPATION = "nao informado"

# Qualifiers (area, tool, shift, code) follow the job name after a dash, slash, comma or bracket.
_QUALIFIER_START = r"\s[-–—/|]\s|[(\[,:]"
_GENDER_ENDING = r"\((?:a|o|as|os)\)|/a\b"


def core_title(title: Column | str = "nome_vaga") -> Column:
    """Extract a title's job name, lowercased and without accents or seniority; "" if there is none.

    "Engenheira de Dados Sr. - Cód. 12" gives "engenheira de dados".
    """
    stopwords = "|".join(TITLE_STOPWORDS)

    def clean_part(part: Column) -> Column:
        without_level = regexp_replace(
            part, rf"(?:\b(?:{'|'.join(TITLE_LEVELS)})\b|[^a-z])++", " "
        )
        return trim(
            regexp_replace(
                without_level, rf"^(?: ?(?:{stopwords})\b)++| (?:{stopwords}) ?$", ""
            )
        )

    normalized = regexp_replace(lower(fold_accents(title)), _GENDER_ENDING, "")
    parts = array_remove(transform(split(normalized, _QUALIFIER_START), clean_part), "")
    return coalesce(get(parts, 0), lit(""))


def title_concepts(title: Column | str) -> Column:
    """Tokenize a core title, normalizing language and gender and sorting to ignore word order."""
    for concept, synonyms in TITLE_SYNONYMS.items():
        title = regexp_replace(title, rf"\b(?:{'|'.join(synonyms)})\b", concept)
    return sort_array(array_except(split(title, " "), lit(["", *TITLE_STOPWORDS])))


def title_taxonomy(
    bronze: DataFrame, reviews: DataFrame | None = None, merge_threshold: float = 0.25
) -> DataFrame:
    """Map each title to an `occupation`, with posting counts and mean salary for both.

    Titles with the same concept set form one occupation, named by majority vote of its titles'
    latest `reviews`, falling back to its most frequent core title. An unreviewed concept set is
    merged into its most frequent subset with one word fewer, if the ratio of their posting counts
    is below `merge_threshold`. Each posting is counted once, using its latest scrape.
    """
    scrapes = bronze.select("url", *SCRAPE_ORDER, "nome_vaga", "faixa_salario")
    titles = checkpoint(
        latest(scrapes.filter(isnotnull("nome_vaga")), ["url"], SCRAPE_ORDER)
        .withColumn("salario", monthly_salary())
        .groupBy("nome_vaga")
        .agg(
            count("*").alias("postings"),
            count("salario").alias("salaries"),
            F.sum("salario").alias("pay"),
        )
        .withColumn("core", core_title())
        .withColumn("concepts", title_concepts("core"))
    )
    reviewed_names = _reviewed_names(
        reviews or create_empty_df(bronze.sparkSession, TABLES["title_reviews"])
    )
    merges = join_lookup(
        _broader_concepts(titles, merge_threshold),
        reviewed_names,
        ["concepts"],
        "left_anti",
    )
    merged = join_lookup(titles, merges, ["concepts"])
    merged = merged.withColumn("concepts", coalesce("broader", "concepts"))
    group_key = struct("name", when(isnull("name"), col("concepts")).alias("concepts"))
    keyed_titles = checkpoint(
        join_lookup(merged, reviewed_names, ["concepts"]).withColumn("group", group_key)
    )
    core_totals = add_up(
        keyed_titles, ["group", "core"], ["postings", "salaries", "pay"]
    )
    top_title = nullif(F.min(struct(-col("postings"), "core"))["core"], lit(""))
    occupations = core_totals.groupBy("group").agg(
        coalesce("group.name", top_title, lit(UNKNOWN_OCCUPATION)).alias("occupation"),
        F.sum("postings").alias("occupation_postings"),
        try_divide(F.sum("pay"), F.sum("salaries")).alias("occupation_salary"),
    )
    return join_lookup(keyed_titles, occupations, ["group"]).select(
        "nome_vaga",
        "occupation",
        "postings",
        try_divide("pay", "salaries").alias("media_salarial"),
        "occupation_postings",
        "occupation_salary",
    )


def _reviewed_names(reviews: DataFrame) -> Lookup:
    labelled = reviews.filter(isnotnull("occupation"))
    latest_reviews = latest(labelled, ["nome_vaga"], ["reviewed_at", "review_id"])
    latest_reviews = latest_reviews.withColumn("core", core_title())
    label_counts = latest_reviews.groupBy(
        title_concepts("core").alias("concepts"), "occupation"
    ).count()
    top_label = F.min(struct(-col("count"), "occupation"))["occupation"]
    return Lookup.of(label_counts.groupBy("concepts").agg(top_label.alias("name")))


def _broader_concepts(titles: DataFrame, merge_threshold: float) -> DataFrame:
    concept_counts = add_up(titles, ["concepts"], ["postings"])
    subsets = (
        concept_counts.filter(size("concepts") > 1)
        .withColumn("word", explode("concepts"))
        .withColumn("broader", array_remove("concepts", col("word")))
    )
    candidates = join_lookup(
        subsets, concept_counts.toDF("broader", "size"), ["broader"], "inner"
    )
    candidates = candidates.filter(col("postings") < merge_threshold * col("size"))
    return latest(candidates, ["concepts"], ["size", "broader"]).select(
        "concepts", "broader"
    )

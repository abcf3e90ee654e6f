"""Skill demand analytics: location, trends, co-occurrence and salary.

A posting's skills are the tokens that exactly match the vocabulary. Row fan-out and window
partition sizes are therefore bounded by the vocabulary size, not the data volume.
"""

import math
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    array_repeat,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    isnotnull,
    lag,
    length,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
    trunc,
    try_element_at,
    when,
)

from garimpo.analytics.selection import (
    filter_valid_date,
    filter_positive_salary,
    filter_non_empty,
)
from garimpo.functions import skills as find
from garimpo.functions.expressions import pushdown_barrier
from garimpo.functions.text import words
from garimpo.operators.percentiles import exact_percentiles
from garimpo.operators.ranking import top_per_group
from garimpo.operators.totals import count_by
from garimpo.sources.workspace import checkpoint
from garimpo.vocabulary import SKILLS

# Sentinel appended to every posting's skills so the same aggregation also counts all postings.
_ANY_SKILL = ""


def skill_tokens(postings: DataFrame, skills: Sequence[str] = SKILLS) -> DataFrame:
    """Return one row per posting and skill with its `mentions` count, without a shuffle."""
    tokens = col("found")
    mentions = size(tokens) - size(array_remove(tokens, col("skill")))
    return (
        postings.withColumn("found", pushdown_barrier(find.skill_tokens(skills=skills)))
        .select("id", "found", explode(array_distinct(tokens)).alias("skill"))
        .select("id", "skill", mentions.cast("long").alias("mentions"))
    )


def skills_by_description(
    postings: DataFrame, skills: Sequence[str] = SKILLS
) -> DataFrame:
    """Group postings by description and return their sorted skill tokens, including duplicates.

    Duplicate descriptions are counted rather than collected, and each is tokenized once. The
    output array still grows with the duplicates; `skill_tokens` returns the same information in
    bounded-size rows.
    """
    description_counts = postings.groupBy("descricao_vaga").count()
    repeated_tokens = transform(
        "found", lambda skill: array_repeat(skill, col("count").cast("int"))
    )
    return (
        description_counts.withColumn(
            "found", pushdown_barrier(find.skill_tokens(skills=skills))
        )
        .filter(size("found") > 0)
        .select(
            "descricao_vaga", flatten(repeated_tokens).alias("principais_habilidades")
        )
    )


def skill_phrases(postings: DataFrame, skills: Sequence[str] = SKILLS) -> DataFrame:
    """Extract skills by phrase matching and flag those that are also exact token matches."""
    return (
        postings.withColumn("exact", find.skill_tokens(skills=skills))
        .select(
            "id", "exact", explode(find.skill_phrases(skills=skills)).alias("skill")
        )
        .select(
            "id", "skill", array_contains("exact", col("skill")).alias("exact_token")
        )
    )


def with_skills(postings: DataFrame, skills: Sequence[str] = SKILLS) -> DataFrame:
    """Add a sorted array of distinct `skills` and drop postings that have none."""
    enriched = postings.withColumn(
        "skills", pushdown_barrier(find.skill_set(skills=skills))
    )
    return enriched.filter(size("skills") > 0)


def top_skills_by_title(
    postings: DataFrame, count: int = 5, skills: Sequence[str] = SKILLS
) -> DataFrame:
    """Return the most requested skills per job title, with their share of its postings."""
    counts = _skill_counts(postings, "nome_vaga", skills).filter(
        col("skill") != _ANY_SKILL
    )
    top_skills = top_per_group(
        counts, ["nome_vaga"], [desc("postings"), "skill"], count
    )
    return top_skills.select(
        "nome_vaga", "rank", "skill", "postings", _posting_share().alias("share")
    )


def skill_pairs(postings: DataFrame, skills: Sequence[str] = SKILLS) -> DataFrame:
    """Compute the co-occurrence count, lift and Jaccard index for each skill pair."""
    skill_sets = checkpoint(with_skills(postings, skills).groupBy("skills").count())
    pair_counts = (
        skill_sets.withColumn("skill_a", explode("skills"))
        .withColumn("skill_b", explode("skills"))
        .groupBy("skill_a", "skill_b")
        .agg(F.sum("count").alias("postings"))
    )
    # A skill's most frequent pair is its self-pair, so the max gives that skill's posting count.
    count_a, count_b = (
        F.max("postings").over(Window.partitionBy(f"skill_{s}")) for s in "ab"
    )
    count_both = col("postings")
    total = skill_sets.agg(F.sum("count")).scalar()
    metrics = {
        "lift": (count_both / count_a) * (total / count_b),
        "jaccard": count_both / (count_a + count_b - count_both),
    }
    return pair_counts.withColumns(metrics).filter(col("skill_a") < col("skill_b"))


def skill_trends(postings: DataFrame, skills: Sequence[str] = SKILLS) -> DataFrame:
    """Compute each skill's monthly share of postings, along with the previous month's share."""
    monthly = filter_valid_date(postings).withColumn("month", trunc("day", "month"))
    counts = map_from_entries(collect_list(struct("skill", "postings")))
    window = Window.partitionBy("skill").orderBy("month")
    is_consecutive = lag("month").over(window) == add_months("month", -1)
    return (
        _skill_counts(monthly, "month", skills)
        .groupBy("month", "total")
        .agg(counts.alias("counts"))
        .withColumn("skill", explode(lit(list(skills))))
        .withColumn("postings", coalesce(try_element_at("counts", "skill"), lit(0)))
        .select("month", "skill", "postings", _posting_share().alias("share"))
        .withColumn("previous_share", when(is_consecutive, lag("share").over(window)))
    )


def skill_specialisation(
    postings: DataFrame, skills: Sequence[str] = SKILLS
) -> DataFrame:
    """Compute location quotients: a skill's local share of postings over its overall share."""
    counts = checkpoint(
        _skill_counts(filter_non_empty(postings, "localizacao"), "localizacao", skills)
    )
    total_postings = (
        counts.filter(col("skill") == _ANY_SKILL).agg(F.sum("postings")).scalar()
    )
    location_counts = counts.filter(col("skill") != _ANY_SKILL)
    skill_totals = location_counts.groupBy("skill").agg(
        F.sum("postings").alias("everywhere")
    )
    return location_counts.join(broadcast(skill_totals), "skill").select(
        "localizacao",
        "skill",
        "postings",
        col("total").alias("location_postings"),
        (_posting_share() / (col("everywhere") / total_postings)).alias("quotient"),
    )


def skill_salary_premium(
    postings: DataFrame, skills: Sequence[str] = SKILLS
) -> DataFrame:
    """Compute the exact median salary with and without each skill, per seniority level.

    Counts of postings without a skill are derived by subtraction on a salary histogram, which
    avoids exploding each posting over the skills it lacks.
    """
    seniority_col = "nivel_experiencia"
    counts_by_salary = (
        _explode_skills(filter_positive_salary(postings), skills)
        .groupBy(seniority_col, "salario", "skill")
        .count()
        .groupBy(seniority_col, "salario")
        .agg(map_from_entries(collect_list(struct("skill", "count"))).alias("counts"))
    )
    skill_count = coalesce(try_element_at("counts", "skill"), lit(0))
    histogram = (
        counts_by_salary.withColumn("skill", explode(lit(list(skills))))
        .withColumns(
            {"with": skill_count, "without": col("counts")[_ANY_SKILL] - skill_count}
        )
        .unpivot(
            [seniority_col, "skill", "salario"], ["with", "without"], "side", "count"
        )
        .filter(col("count") > 0)
    )
    medians = exact_percentiles(
        histogram, [seniority_col, "skill", "side"], "salario", {"median": 0.5}
    )

    def pivot_value(side: str, col_name: str) -> Column:
        return F.max(when(col("side") == side, col(col_name)))

    return (
        medians.groupBy(seniority_col, "skill")
        .agg(
            pivot_value("with", "count").alias("postings"),
            pivot_value("with", "median").alias("median_with"),
            pivot_value("without", "median").alias("median_without"),
        )
        .filter(isnotnull("postings"))
        .withColumn("premium", col("median_with") / col("median_without"))
    )


def skill_bundles(
    postings: DataFrame,
    min_percent: float = 1,
    min_postings: int = 2,
    skills: Sequence[str] = SKILLS,
) -> DataFrame:
    """Mine frequent itemsets of two or more skills, measuring support over postings with skills."""
    baskets = checkpoint(with_skills(postings, skills).select("skills"))
    total = max(baskets.count(), 1)
    min_count = max(min_postings, math.ceil(total * min_percent / 100))
    # Subtract 0.5 so floating-point error cannot shift the count threshold.
    fp_growth = FPGrowth(
        itemsCol="skills", minSupport=min((min_count - 0.5) / total, 1.0)
    )
    itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.filter((size("items") > 1) & (col("freq") >= min_count)).select(
        array_join(sort_array("items"), "+").alias("bundle"),
        size("items").alias("size"),
        col("freq").alias("postings"),
        (col("freq") / total).alias("support"),
    )


def frequent_unlisted_terms(
    postings: DataFrame, min_percent: float = 1, skills: Sequence[str] = SKILLS
) -> DataFrame:
    """Find frequent out-of-vocabulary words in descriptions, as candidates for new skills.

    Words under three characters and numbers are ignored. The counts are exact.
    """
    word = col("word")
    in_vocabulary = word.isin([skill.lower() for skill in skills])
    threshold = postings.agg(F.count("*")).scalar() * min_percent
    return (
        postings.select(explode(array_distinct(words("descricao_vaga"))).alias("word"))
        .filter(
            (length(word) >= 3)
            & ~in_vocabulary
            & (btrim(word, lit("0123456789")) != "")
        )
        .groupBy("word")
        .agg(F.count("*").alias("postings"))
        .filter(col("postings") * 100 >= threshold)
    )


def _explode_skills(postings: DataFrame, skills: Sequence[str]) -> DataFrame:
    skills_with_sentinel = array_append(find.skill_set(skills=skills), _ANY_SKILL)
    return postings.withColumn("skill", explode(skills_with_sentinel))


def _skill_counts(postings: DataFrame, key: str, skills: Sequence[str]) -> DataFrame:
    """Count `postings` per key and skill, along with the `total` postings for each key."""
    counts = count_by(_explode_skills(postings, skills), key, "skill")
    return counts.withColumn("total", F.max("postings").over(Window.partitionBy(key)))


def _posting_share() -> Column:
    return col("postings") / col("total")

"""Greedy skill ordering: each step picks the skill that covers the most additional postings."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    col,
    element_at,
    explode,
    expr,
    min_by,
    size,
    struct,
    when,
)

from garimpo.analytics.skills import with_skills
from garimpo.operators.lookup import Lookup, join_lookup
from garimpo.sources.workspace import checkpoint
from garimpo.vocabulary import SKILLS

_SENIORITY_COLUMN = "nivel_experiencia"
_EMPTY_STEPS_SQL = "CAST(array() AS array<struct<skill: string, gained: bigint>>)"


def skill_learning_path(
    postings: DataFrame, skills: Sequence[str] = SKILLS
) -> DataFrame:
    """Order each seniority level's skills greedily by marginal gain in postings covered.

    A posting is covered once all its skills are learned. Ties are broken by the number of postings
    mentioning the skill, then by skill name. Each iteration is one aggregation over the distinct
    skill sets of all seniority levels, and the vocabulary size bounds the number of iterations.
    """
    skill_sets = checkpoint(
        with_skills(postings, skills).groupBy(_SENIORITY_COLUMN, "skills").count()
    )
    paths = Lookup.of(
        skill_sets.select(
            _SENIORITY_COLUMN, expr(_EMPTY_STEPS_SQL).alias("path")
        ).distinct()
    )
    missing_skills = array_except("skills", "path.skill")
    marginal_gain = F.sum(when(size("lacking") == 1, col("count")).otherwise(0)).alias(
        "gained"
    )
    sort_key = struct(-col("gained"), -col("named"), "skill")
    best_step = min_by(struct("skill", "gained"), sort_key)
    step_dfs = []
    while paths.size or not step_dfs:
        candidates = join_lookup(
            skill_sets, paths, [_SENIORITY_COLUMN], "inner"
        ).withColumn("lacking", missing_skills)
        candidates = candidates.withColumn("skill", explode("lacking")).groupBy(
            _SENIORITY_COLUMN, "path", "skill"
        )
        scored = candidates.agg(marginal_gain, F.sum("count").alias("named")).groupBy(
            _SENIORITY_COLUMN, "path"
        )
        extended_paths = scored.agg(array_append("path", best_step).alias("longer"))
        paths = Lookup.of(
            extended_paths.select(_SENIORITY_COLUMN, col("longer").alias("path"))
        )
        step_dfs.append(paths.table)

    last_step = element_at("path", -1)
    steps = reduce(DataFrame.union, step_dfs).select(
        _SENIORITY_COLUMN,
        size("path").alias("step"),
        last_step.skill.alias("skill"),
        last_step.gained.alias("gained"),
    )
    seniority_window = Window.partitionBy(_SENIORITY_COLUMN)
    cumulative_gain = F.sum("gained").over(seniority_window.orderBy("step"))
    share = cumulative_gain / F.sum("gained").over(seniority_window)
    return steps.withColumns({"reachable": cumulative_gain, "share": share})

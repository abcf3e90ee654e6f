"""The enrichment job, from the silver table to the gold table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, size

from garimpo.functions.expressions import pushdown_barrier
from garimpo.functions.fields import classify_work_mode
from garimpo.functions.skills import skill_mentions, skill_tokens
from garimpo.operators.lookup import Lookup, join_lookup
from garimpo.schema import GOLD_MEASURES, POSTING, require_columns
from garimpo.sources.tables import write_parquet
from garimpo.vocabulary import SKILLS

SKILLS_COLUMN = "principais_habilidades"
WORK_MODE_COLUMN = "modalidade_trabalho"

# Maps each grouping column to its aggregates and their output column names.
_MEASURES = {
    "localizacao": {"postings": "quantidade_vagas_por_localizacao"},
    "modelo_contrato": {"postings": "quantidade_por_contrato"},
    "nivel_experiencia": {"postings": "quantidade_por_nivel_experiencia"},
    WORK_MODE_COLUMN: {"share": "percentual_vagas"},
    "nome_vaga": {
        "postings": "quantidade_vagas_por_cargo",
        "mean_salary": "media_salarial",
    },
}


@dataclass(frozen=True)
class GoldOptions:
    """Optional fixes to the enrichment rules. All are off by default.

    Attributes:
        skills: the skill vocabulary.
        skills_anywhere: match skills as case-insensitive substrings, not only as exact tokens.
        drop_without_skills: drop postings without skills before computing the market measures.
        unaccented_hybrid: recognise "hibrido", which is how silver spells hybrid work.
    """

    skills: Sequence[str] = SKILLS
    skills_anywhere: bool = False
    drop_without_skills: bool = False
    unaccented_hybrid: bool = False


def add_market_measures(postings: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add aggregates by location, contract, seniority, work mode and title to each posting.

    One pass over a narrow projection aggregates all five groupings. Each is then joined back,
    which shuffles the wide rows only if that grouping is too large to broadcast. A null grouping
    value gets null aggregates. The mean salary is added only if there is a `salario` column.
    """
    salary_cols = [name for name in postings.columns if name == "salario"]
    totals = Lookup.of(
        postings.unpivot([*within, *salary_cols], list(_MEASURES), "grouping", "value")
        .groupBy(*within, "grouping", "value")
        .agg(
            count("*").alias("postings"),
            *(avg(c).alias("mean_salary") for c in salary_cols)
        )
    )
    for grouping, measures in _MEASURES.items():
        groups = totals.table.filter(col("grouping") == grouping)
        if "share" in measures:
            # There are only three work modes, so this window is tiny.
            total_postings = F.sum("postings").over(
                Window.partitionBy(*within, "grouping")
            )
            groups = groups.withColumn("share", col("postings") / total_postings)
        renames = {"value": grouping} | {
            k: v for k, v in measures.items() if k in groups.columns
        }
        lookup = totals.part(
            groups.select(*within, *renames).withColumnsRenamed(renames)
        )
        postings = join_lookup(postings, lookup, [*within, grouping])
    return postings


def enrich(
    silver: DataFrame, options: GoldOptions = GoldOptions(), within: Sequence[str] = ()
) -> DataFrame:
    """Add skills, work mode and market measures to every silver posting.

    `within` lists extra grouping columns, such as a day; measures are computed per group.
    """
    require_columns(silver, POSTING)
    skills = (skill_mentions if options.skills_anywhere else skill_tokens)(
        skills=options.skills
    )
    postings = silver.withColumn(
        WORK_MODE_COLUMN, classify_work_mode("localizacao", options.unaccented_hybrid)
    )
    if options.drop_without_skills:
        postings = postings.withColumn(SKILLS_COLUMN, pushdown_barrier(skills)).filter(
            size(SKILLS_COLUMN) > 0
        )
    else:
        postings = postings.withColumn(SKILLS_COLUMN, skills)
    gold = add_market_measures(postings, within)
    measure_cols = [name for name in GOLD_MEASURES.names if name in gold.columns]
    return gold.select(*silver.columns, *measure_cols)


def write_gold(
    silver: DataFrame, path: str, options: GoldOptions = GoldOptions()
) -> DataFrame:
    """Overwrite the gold table and return it as stored."""
    return write_parquet(enrich(silver, options), path)

"""Discovery of terms related to known skills, by distributional similarity in descriptions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    col,
    concat,
    create_map,
    desc,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    log,
    lower,
    posexplode_outer,
    regexp_extract_all,
    replace,
    split,
    sqrt,
    when,
    zeroifnull,
)

from garimpo.functions.skills import skill_words
from garimpo.functions.text import fold_accents
from garimpo.models.learning import stop_words
from garimpo.operators.lookup import join_lookup
from garimpo.operators.ranking import top_per_group
from garimpo.sources.workspace import checkpoint
from garimpo.vocabulary import SKILLS

# Also matches tokens such as "c++", "c#" and "s3".
_WORD = "[a-z][a-z0-9+#]*"
# Context window offsets, mapped to a prefix that marks left or right context.
_CONTEXT_OFFSETS = {-2: "<", -1: "<", 1: ">", 2: ">"}
# Shrinkage for rare terms: a term with this many occurrences has its fit score halved.
_PRIOR_OCCURRENCES = 10
# Minimum combined left and right context agreement for a candidate, where 1 is a perfect match.
_SIMILARITY_THRESHOLD = 0.4


def related_skill_terms(
    postings: DataFrame, top_n: int = 10, skills: Sequence[str] = SKILLS
) -> DataFrame:
    """Return each skill's aliases and its `top_n` most closely related out-of-vocabulary terms.

    Each term is represented by the positive pointwise mutual information (PPMI) of its context
    words, and `similarity` is the cosine similarity of these vectors (Levy and Goldberg, 2014).
    Terms are only compared with skills, never with each other. `kind` is `alias` for a known skill
    written with spaces, such as "power bi", and `candidate` for an out-of-vocabulary term.

    Each kind is ranked by `specificity`: the term's fit score for this skill minus its mean across
    all skills. The score requires both left and right contexts to match, which excludes words that
    only introduce a list, and it penalises rare terms.
    """
    known_skills = {skill.lower(): skill for skill in skills}
    canonical_names = create_map(
        *(lit(text) for pair in known_skills.items() for text in pair)
    )
    vectors = checkpoint(_build_context_vectors(_count_cooccurrences(postings, skills)))

    term = col("term")
    skill_vectors = vectors.filter(term.isin(*known_skills)).select(
        canonical_names[term].alias("skill"),
        "context",
        col("weight").alias("skill_weight"),
    )
    left_dot, right_dot = (
        F.sum(
            when(col("context").startswith(side), col("weight") * col("skill_weight"))
        )
        for side in "<>"
    )
    similarity = F.round(zeroifnull(left_dot) + zeroifnull(right_dot), 6)
    agreement = 2 * sqrt(zeroifnull(left_dot * right_dot))
    fit_score = agreement * col("uses") / (col("uses") + _PRIOR_OCCURRENCES)
    candidate_vectors = vectors.filter(~term.isin(*known_skills, *stop_words()))
    pairs = (
        join_lookup(candidate_vectors, skill_vectors, ["context"], "inner")
        .withColumn("alias_of", canonical_names[replace(term, lit(" "))])
        .filter(isnull("alias_of") | (col("alias_of") == col("skill")))
        .groupBy("skill", "term", "alias_of", "uses")
        .agg(
            similarity.alias("similarity"),
            agreement.alias("agreement"),
            fit_score.alias("fit"),
        )
    )
    # Each window partition has at most one row per skill.
    mean_fit = F.sum("fit").over(Window.partitionBy("term")) / len(known_skills)
    kind = when(isnull("alias_of"), "candidate").otherwise("alias")
    scored = pairs.withColumns(
        {"kind": kind, "specificity": F.round(col("fit") - mean_fit, 6)}
    )
    is_similar = (col("specificity") > 0) & (col("agreement") >= _SIMILARITY_THRESHOLD)
    matches = scored.filter((col("kind") == "alias") | is_similar)
    top_terms = top_per_group(
        matches, ["skill", "kind"], [desc("specificity"), "term"], top_n
    )
    return top_terms.select(
        "skill", "kind", "rank", "term", "similarity", "specificity", "uses"
    )


def _count_cooccurrences(postings: DataFrame, skills: Sequence[str]) -> DataFrame:
    """Count (`term`, `context`) co-occurrences. Rows with a null context hold the term frequency.

    Descriptions are deduplicated first, so a posting that is scraped daily does not dominate.
    """
    phrases = "|".join(
        f"{' '.join(skill_words(s))}\\b" for s in skills if len(skill_words(s)) > 1
    )
    terms = regexp_extract_all(
        "sentence", lit(f"{phrases}|{_WORD}" if phrases else _WORD), 0
    )
    context_columns = (
        concat(lit(side), get("terms", col("position") + offset))
        for offset, side in _CONTEXT_OFFSETS.items()
    )
    contexts = array_compact(array(*context_columns))
    text = replace(lower(fold_accents("descricao_vaga")), lit("-"), lit(" "))
    return checkpoint(
        postings.select("descricao_vaga")
        .distinct()
        .select(explode(split(text, r"[.!?](?:\s|$)")).alias("sentence"))
        .groupBy("sentence")
        .count()
        .select("count", terms.alias("terms"))
        .select("count", "terms", posexplode_outer("terms").alias("position", "term"))
        .filter(isnotnull("term"))
        .select(
            "count", "term", explode(array_append(contexts, lit(None))).alias("context")
        )
        .groupBy("term", "context")
        .agg(F.sum("count").alias("count"))
    )


def _build_context_vectors(counts: DataFrame) -> DataFrame:
    """Return each term's frequency (`uses`) and its L2-normalized PPMI `weight` per context."""
    count = col("count")
    is_pair = isnotnull("context")
    pairs = counts.filter(is_pair)
    terms = counts.groupBy("term").agg(
        F.sum(when(~is_pair, count)).alias("uses"),
        F.sum(when(is_pair, count)).alias("of_term"),
    )
    contexts = pairs.groupBy("context").agg(F.sum(count).alias("of_context"))
    total_count = pairs.agg(F.sum(count)).scalar()
    pmi = log((count / col("of_term")) * (total_count / col("of_context")))
    weights = checkpoint(
        join_lookup(
            join_lookup(pairs, terms, ["term"], "inner"), contexts, ["context"], "inner"
        )
        .select("term", "uses", "context", pmi.alias("weight"))
        .filter(col("weight") > 0)
    )
    norms = weights.groupBy("term").agg(sqrt(F.sum(F.pow("weight", 2))).alias("length"))
    normalized_weight = col("weight") / col("length")
    return join_lookup(weights, norms, ["term"]).withColumn("weight", normalized_weight)

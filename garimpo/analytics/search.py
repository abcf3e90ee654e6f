"""Result overlap and relevance ranking of archived postings for the configured role searches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    isnotnull,
    lit,
    log,
    posexplode_outer,
    size,
    sort_array,
)

from garimpo.functions.text import fold_accents, words
from garimpo.operators.lookup import Lookup, join_lookup
from garimpo.operators.ranking import top_per_group
from garimpo.sources.workspace import checkpoint


def search_overlap(bronze: DataFrame) -> DataFrame:
    """Compute shared postings and Jaccard similarity for each pair of role searches on a site.

    Postings are pre-aggregated to counts per combination of searches. Only search names are
    self-joined, and the resulting pairs are the output rows.
    """
    combinations = checkpoint(
        bronze.groupBy("site", "url")
        .agg(sort_array(collect_set("busca")).alias("searches"))
        .groupBy("site", "searches")
        .count()
        .withColumn("busca_a", explode("searches"))
    )
    pair_keys = ["site", "busca_a", "busca_b"]
    is_ordered = col("busca_a") < col("busca_b")
    search_counts = combinations.groupBy("site", "busca_a").agg(
        F.sum("count").alias("postings_a")
    )
    overlaps = combinations.withColumn("busca_b", explode("searches")).filter(
        is_ordered
    )
    union_size = col("postings_a") + col("postings_b") - col("shared")
    return (
        search_counts.join(search_counts.toDF("site", "busca_b", "postings_b"), "site")
        .filter(is_ordered)
        .join(
            overlaps.groupBy(pair_keys).agg(F.sum("count").alias("shared")),
            pair_keys,
            "left",
        )
        .fillna({"shared": 0})
        .withColumn("jaccard", col("shared") / union_size)
    )


def search_ranking(
    searches: DataFrame,
    postings: DataFrame,
    top_n: int = 20,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Return the most relevant postings for each search, by BM25 over title and description.

    Postings with the same length and query term frequencies get the same score in every search.
    Only the `top_n` lowest ids in each such group can be returned, so the rest are not scored.
    """
    terms = searches.select("nome").distinct()
    terms = Lookup.of(terms.withColumn("word", explode(array_distinct(_words("nome")))))
    index = checkpoint(_build_term_index(postings, terms))
    doc_count, mean_length = index.agg(count("*"), avg("length")).first()

    hits = index.withColumn("word", explode(array_distinct("hits")))
    idf = log(1 + (doc_count - count("*") + 0.5) / (count("*") + 0.5))
    weights = terms.table.join(hits.groupBy("word").agg(idf.alias("rarity")), "word")

    candidates = top_per_group(index, ["length", "hits"], ["id"], top_n)
    candidates = candidates.withColumn("word", explode(array_distinct("hits")))
    tf = size("hits") - size(array_remove("hits", col("word")))
    length_norm = k1 * (1 - b + b * col("length") / (mean_length or 1))
    scores = (
        join_lookup(candidates, weights, ["word"], "inner")
        .groupBy("nome", "id")
        .agg(F.sum(col("rarity") * (k1 + 1) * tf / (tf + length_norm)).alias("score"))
    )
    ranked = top_per_group(scores, ["nome"], [F.round("score", 6).desc(), "id"], top_n)
    return ranked.select("nome", "rank", "id", "score")


def _build_term_index(postings: DataFrame, terms: Lookup) -> DataFrame:
    """Return each posting's token count (`length`) and sorted query term occurrences (`hits`)."""
    term_lookup = terms.part(
        terms.table.select("word", col("word").alias("hit")).distinct()
    )
    tokens = _words(concat_ws(" ", "nome_vaga", "descricao_vaga"))
    occurrences = (
        postings.select("id", tokens.alias("words"))
        .withColumn("length", size("words"))
        .select("id", "length", posexplode_outer("words").alias("position", "word"))
    )
    # Always keep the first token so that postings with no hits still produce a row.
    return (
        join_lookup(occurrences, term_lookup, ["word"])
        .filter(isnotnull("hit") | (coalesce("position", lit(0)) == 0))
        .groupBy("id", "length")
        .agg(sort_array(collect_list("hit")).alias("hits"))
    )


def _words(text: Column | str) -> Column:
    return words(fold_accents(text))

"""Topic modelling of posting descriptions, independent of the fixed skill vocabulary."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_position,
    broadcast,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    length,
    lit,
    log,
    pmod,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

from garimpo.analytics.occupations import core_title
from garimpo.models.lda import fit_topics, infer_topic_distributions
from garimpo.models.learning import stop_words, tokenize
from garimpo.operators.lookup import Lookup, join_lookup
from garimpo.operators.totals import add_up
from garimpo.sources.tables import create_empty_df, ensure_min_partitions
from garimpo.sources.workspace import checkpoint

# Words that appear in more than this fraction of descriptions are treated as boilerplate.
_MAX_DOC_FREQUENCY = 0.25
_NUM_FEATURES = 1 << 15
# Weight of every word before adding its association with job titles.
_BASE_WEIGHT = 0.01
_TERMS_PER_TOPIC = 8


@dataclass(frozen=True)
class Topics:
    """The result of `description_topics`.

    Attributes:
        topics: One row per `topic`, with its top `terms`.
        postings: One row per posting, with its topic distribution (`mix`), its main `topic`, and
            that topic's `weight` and `terms`. All four are null if the description contains only
            stop words, words shorter than three letters and boilerplate.
    """

    topics: DataFrame
    postings: DataFrame


def description_topics(
    postings: DataFrame, topics: int = 8, steps: int = 12, seed: int = 1
) -> Topics:
    """Fit latent Dirichlet allocation using variational Bayes, and infer each posting's topics.

    Each step scans every description. Feature hashing keeps the model size fixed without dropping
    rare words. Boilerplate appears across all jobs and would form its own topics, so each word is
    weighted by how informative it is about the job title.
    """
    words = array_except(tokenize("descricao_vaga"), lit(stop_words()))
    docs = checkpoint(
        postings.select("id", core_title(), words).toDF("id", "job", "words")
    )
    tokens = docs.select("id", "job", explode("words").alias("word")).filter(
        length("word") > 2
    )
    vocab = _build_weighted_vocabulary(tokens, docs.count())
    if not vocab.size:
        return _empty_topics(docs)

    corpus = checkpoint(
        ensure_min_partitions(
            checkpoint(
                _build_bags_of_words(join_lookup(tokens, vocab, ["word"], "inner"))
            )
        )
    )
    counts = fit_topics(corpus, _NUM_FEATURES, topics, steps, seed)
    distributions = infer_topic_distributions(corpus, counts)
    return _with_main_topic(
        _get_top_terms(counts, vocab.table),
        checkpoint(docs.select("id").join(distributions, "id", "left")),
    )


def _build_weighted_vocabulary(tokens: DataFrame, num_docs: int) -> Lookup:
    """Build a lookup of each `word`'s document frequency (`uses`), hash `slot` and `weight`.

    The weight increases with the probability that two postings containing the word share a job
    title, relative to any two postings. Counting pairs of postings keeps that estimate unbiased
    for rare words. Weights are normalized to a mean of 1 across all occurrences.
    """
    counts = checkpoint(tokens.groupBy("word", "job").count())
    count = col("count").cast("double")
    same_job_prob = try_divide(
        F.sum(count * (count - 1)), F.sum(count) * (F.sum(count) - 1)
    )
    baseline_prob = (
        add_up(counts, ["job"], ["count"]).agg(same_job_prob).first()[0] or 1
    )
    weight = _BASE_WEIGHT + log(greatest(same_job_prob / baseline_prob, lit(1)))
    vocab = counts.groupBy("word").agg(
        F.sum("count").alias("uses"), weight.alias("weight")
    )
    vocab = checkpoint(
        vocab.filter(col("uses") <= max(2, num_docs * _MAX_DOC_FREQUENCY))
    )
    mean = vocab.agg(F.sum(col("weight") * col("uses")) / F.sum("uses")).first()[0] or 1
    feature_id = pmod(F.hash(F.hash("word")), lit(_NUM_FEATURES))
    return Lookup.of(
        vocab.withColumns({"slot": feature_id, "weight": col("weight") / mean})
    )


def _build_bags_of_words(tokens: DataFrame) -> DataFrame:
    """Collect feature indices (`slots`) and `weights` per `id`. Hash collisions repeat an index.

    Each batch is pre-aggregated so that Spark sorts and shuffles documents rather than tokens.
    """

    def preaggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by("id", use_threads=False)
            yield from grouped.aggregate(
                [("slot", "list"), ("weight", "list")]
            ).to_batches()

    schema = StructType([tokens.schema["id"]]).add(
        "slot_list", ArrayType(IntegerType())
    )
    schema = schema.add("weight_list", ArrayType(DoubleType()))
    partial = tokens.select("id", "slot", "weight").mapInArrow(preaggregate, schema)
    docs = partial.groupBy("id").agg(
        collect_list(struct(*partial.columns[1:])).alias("parts")
    )
    feature_ids = flatten("parts.slot_list")
    weights = flatten("parts.weight_list")
    return docs.select("id", feature_ids.alias("slots"), weights.alias("weights"))


def _get_top_terms(counts: np.ndarray, vocab: DataFrame) -> DataFrame:
    """Return each `topic`'s top `terms`, using the word with the highest total weight per slot."""
    top_ids = np.argsort(-counts.T, kind="stable")[:, :_TERMS_PER_TOPIC].tolist()
    topics = vocab.sparkSession.createDataFrame(
        [*enumerate(top_ids)], "topic int, slots array<int>"
    )
    top_features = topics.select("topic", posexplode("slots").alias("place", "slot"))
    top_word = F.max(struct(col("uses") * col("weight"), "word"))["word"].alias("word")
    terms = vocab.join(broadcast(top_features), "slot")
    terms = terms.groupBy("topic", "place").agg(top_word)
    sorted_terms = sort_array(collect_list(struct("place", "word")))["word"]
    return checkpoint(terms.groupBy("topic").agg(sorted_terms.alias("terms")))


def _with_main_topic(topics: DataFrame, distributions: DataFrame) -> Topics:
    """Add each posting's main topic. `topics` has one row per topic, so it can be broadcast."""
    weight = array_max("mix")
    postings = (
        distributions.withColumn("mix", when(weight > 0, col("mix")))
        .withColumns(
            {"topic": (array_position("mix", weight) - 1).cast("int"), "weight": weight}
        )
        .join(broadcast(topics), "topic", "left")
    )
    return Topics(topics, postings.select("id", "topic", "weight", "terms", "mix"))


def _empty_topics(docs: DataFrame) -> Topics:
    topics = create_empty_df(
        docs.sparkSession, StructType.fromDDL("topic int, terms array<string>")
    )
    return _with_main_topic(
        topics, docs.withColumn("mix", lit(None).cast("array<double>"))
    )

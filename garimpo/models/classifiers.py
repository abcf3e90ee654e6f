"""Text classifiers based on a posting's title and description."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    explode,
    isnotnull,
    lit,
    log,
    log1p,
    struct,
    when,
)

from garimpo.functions.text import is_blank
from garimpo.models.learning import (
    Predictions,
    held_out,
    posting_terms,
    report_metrics,
    training_rows,
)
from garimpo.operators.lookup import Lookup, join_lookup
from garimpo.operators.ranking import latest
from garimpo.schema import SCRAPE_ORDER
from garimpo.sources.workspace import checkpoint
from garimpo.vocabulary import DEFAULT_SENIORITY

_NUM_FEATURES = 1 << 14
# Smoothing pseudo-count per term, split across labels in proportion to the class priors.
_PRIOR_POSTINGS = 10
# Sentinel term added to every posting, so its counts give the class priors.
_ANY = ""


def classify_seniority(bronze: DataFrame) -> Predictions:
    """Train on the postings that state a seniority, and predict it for every posting.

    The model is a table of counts, so it supports any number of classes. Reports held-out accuracy
    alongside a baseline that always predicts the default seniority.
    """
    label = when(~is_blank("nivel_experiencia"), col("nivel_experiencia"))
    examples = _prepare_examples(
        _get_latest_postings(bronze.withColumn("label", label), "label")
    )
    results = checkpoint(
        examples.drop("terms").join(_predict_naive_bayes(examples), "url", "left")
    )
    metrics = results.filter("held_out").agg(
        F.count("*").alias("held_out"),
        avg((col("label") == col("predicted")).cast("int")).alias("accuracy"),
        avg((col("label") == DEFAULT_SENIORITY).cast("int")).alias("default_accuracy"),
    )
    return report_metrics("seniority classifier", results, metrics.first().asDict())


def classify_data_jobs(bronze: DataFrame, reviews: DataFrame) -> Predictions:
    """Train on each posting's latest manual label, and give every posting a `score` from 0 to 1.

    Reports held-out accuracy and area under the ROC curve.
    """
    labelled = reviews.filter(isnotnull("is_data_job")).withColumnRenamed(
        "is_data_job", "label"
    )
    labels = latest(labelled, ["url"], ["reviewed_at", "review_id"]).select(
        "url", "label"
    )
    scored = _with_logistic_score(
        _prepare_examples(_get_latest_postings(bronze).join(labels, "url", "left"))
    )
    results = checkpoint(scored.select("url", "label", "held_out", "score"))

    test_df = results.filter("held_out").withColumn(
        "label", col("label").cast("double")
    )
    is_correct = (F.round("score") == col("label")).cast("int")
    count, accuracy, pos_rate = test_df.agg(
        F.count("*"), avg(is_correct), avg("label")
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    auc = evaluator.evaluate(test_df) if count and 0 < pos_rate < 1 else None
    metrics = {"held_out": count, "accuracy": accuracy, "auc": auc}
    return report_metrics("data-job classifier", results, metrics)


def _get_latest_postings(bronze: DataFrame, *columns: str) -> DataFrame:
    scraped_postings = bronze.select(
        "url", *SCRAPE_ORDER, "nome_vaga", "descricao_vaga", *columns
    )
    return latest(scraped_postings, ["url"], SCRAPE_ORDER)


def _prepare_examples(postings: DataFrame) -> DataFrame:
    is_held_out = held_out("url").alias("held_out")
    terms = posting_terms().alias("terms")
    return checkpoint(postings.select("url", "label", is_held_out, terms))


def _predict_naive_bayes(examples: DataFrame) -> DataFrame:
    """Return the `predicted` label for each `url` using weighted naive Bayes.

    Each term is weighted by the KL divergence of its label distribution from the class priors.
    Without weights, the many uninformative terms would outweigh the few informative ones.
    """
    occurrences = examples.withColumn("term", explode(array_append("terms", _ANY)))
    counts = checkpoint(training_rows(occurrences).groupBy("term", "label").count())
    class_counts = counts.filter(col("term") == _ANY)
    num_postings = class_counts.agg(F.sum("count")).first()[0] or 1
    priors = class_counts.select("label", (col("count") / num_postings).alias("share"))
    term_counts = counts.groupBy("term").agg(F.sum("count").alias("uses"))
    stats = join_lookup(join_lookup(counts, priors, ["label"]), term_counts, ["term"])

    count, prior = col("count"), col("share")
    # Unseen (term, label) pairs score zero, so the table stays sparse.
    term_score = log1p(count / (_PRIOR_POSTINGS * prior))
    smoothed_total = col("uses") + _PRIOR_POSTINGS
    expected_score = F.sum(
        (count + _PRIOR_POSTINGS * prior) / smoothed_total * term_score
    )
    divergence = expected_score + log(_PRIOR_POSTINGS / F.max(smoothed_total))
    weighted = join_lookup(
        stats, stats.groupBy("term").agg(divergence.alias("weight")), ["term"]
    )
    evidence = when(col("term") == _ANY, prior).otherwise(col("weight") * term_score)
    model = Lookup.of(weighted.select("term", "label", evidence.alias("evidence")))

    matched = join_lookup(occurrences.select("url", "term"), model, ["term"], "inner")
    scores = matched.groupBy("url", "label").agg(
        F.round(F.sum("evidence"), 9).alias("total")
    )
    return scores.groupBy("url").agg(
        F.max(struct("total", "label"))["label"].alias("predicted")
    )


def _with_logistic_score(examples: DataFrame) -> DataFrame:
    """Fit a binary logistic regression on hashed terms and add its probability as `score`."""
    target = col("label").cast("double")
    pos_rate = training_rows(examples).agg(avg(target)).first()[0]
    if pos_rate in (None, 0, 1):
        return examples.withColumn("score", lit(0.5 if pos_rate is None else pos_rate))
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    examples = hashing_tf.transform(examples).withColumn("target", target)
    estimator = LogisticRegression(
        labelCol="target", regParam=0.002, standardization=False, maxIter=25, tol=1e-3
    )
    scored = estimator.fit(training_rows(examples)).transform(examples.drop("target"))
    return scored.withColumn("score", vector_to_array("probability")[1])

"""Toxicity scoring with a string-kernel SVM trained on labelled sentences.

A sentence's toxicity is the maximum over its words, so the model is a multiple-instance SVM
(Andrews et al., 2003). Every word of a clean sentence is a negative example. A toxic sentence
is represented by its witness, the highest-scoring word. In each iteration Spark scores all words,
selects the witnesses and mines hard negatives; a small convex fit then updates the model.

A text's score is the maximum over fixed-size sliding windows of words, so surrounding clean text
cannot dilute a toxic passage.

Words obfuscated with punctuation or spaced-out letters are also scored with the separators
removed, and the kernel tolerates inserted letters.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    broadcast,
    col,
    concat,
    count_if,
    desc,
    exp,
    explode,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from garimpo.functions.expressions import let
from garimpo.llm.arrays import (
    as_strings,
    lengths_to_offsets,
    list_offsets,
    concat_ranges,
    iter_array_slices,
)
from garimpo.llm.corpus import repartition_if_small, sanitize_text
from garimpo.llm.string_kernel import BOUNDARY_CHAR, WordMachine
from garimpo.llm.words import WordCache
from garimpo.operators.lookup import join_lookup
from garimpo.sources.workspace import materialize

DEFAULT_THRESHOLD = 0.3

_LETTER = r"[\p{L}\p{M}\p{N}]"
_PUNCTUATED = rf"{_LETTER}++(?:[^\s\p{{L}}\p{{M}}\p{{N}}]++{_LETTER}++)++"
_SPELLED_OUT = rf"{_LETTER}(?: {_LETTER}(?!{_LETTER})){{2,}}+"
_OBFUSCATED_WORD = rf"(?<!{_LETTER})(?:{_PUNCTUATED}|{_SPELLED_OUT})"
_SENTENCE_END = r"[.!?]\s|\n"

_FRAGMENT_LENGTH = 5
# Smoothing term in the lift denominator, so rare n-grams do not get inflated cue scores.
_CUE_PRIOR = 2
_STRONG_CUE_THRESHOLD = 3
# Four-block windows slide by one block, so a passage split by one window is intact in another.
_BLOCK_WORDS, _WINDOW_BLOCKS = 32, 4
_TOP_K_WORDS = 3
_CLEAN_MARGIN = -1.0
_WORDS_PER_SLICE = 1 << 19


@dataclass(frozen=True)
class TrainingOptions:
    """Training limits and hyperparameters.

    Up to `max_documents` documents per class are sampled by id hash. Each of the `steps` iterations
    uses the `max_words` most frequent witnesses and adds up to as many negatives, skipping words
    longer than `max_word_length`. `landmarks` is the rank of the Nyström map, and `cost` is the
    misclassification penalty. These limits do not apply to scoring.
    """

    max_documents: int = 4000
    max_words: int = 3000
    max_word_length: int = 64
    landmarks: int = 512
    steps: int = 3
    cost: float = 4.0


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM and the logistic calibration from `_raw_toxicity_score` to a probability."""

    machine: WordMachine
    intercept: float
    slope: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of toxic content. Null text is treated as empty, hence clean."""
        log_odds = self.intercept + self.slope * _raw_toxicity_score(self.machine, text)
        return 1 / (1 + exp(-log_odds))


def train(
    documents: DataFrame,
    labels: DataFrame,
    options: TrainingOptions = TrainingOptions(),
) -> ToxicityModel:
    """Train a model on documents joined by `doc_id` to `labels`, where `toxic` is 1 or 0.

    Text is the only feature. Null labels and ids are ignored, conflicting labels resolve to toxic,
    and identical texts are deduplicated. If no toxic text contains a word, every score is 0.
    """
    examples = repartition_if_small(
        materialize(
            _sample_per_class(documents, labels, options.max_documents), "labelled"
        )
    )
    svm = fit_sentences(label_sentences(examples, options), options)
    if svm is None:
        empty_svm = WordMachine(np.empty(0, np.uint64), np.empty(0), _CLEAN_MARGIN)
        return ToxicityModel(empty_svm, -math.inf, 0.0)
    scored = sorted(
        map(tuple, examples.select(_raw_toxicity_score(svm, "text"), "toxic").collect())
    )
    return ToxicityModel(svm, *_calibrate(*map(np.array, zip(*scored))))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep rows that score below the threshold, preserving all columns and duplicate rows."""
    return documents.filter(model.score() < threshold)


def label_sentences(
    examples: DataFrame, options: TrainingOptions = TrainingOptions()
) -> DataFrame:
    """Split documents with `text` and a boolean `toxic` into sentences with the same columns.

    All sentences of a clean document are labelled clean. Toxic documents are mostly clean too, so
    a sentence is labelled toxic only if its cue score is the document's maximum, or reaches both
    half that maximum and `_STRONG_CUE_THRESHOLD`. Their other sentences are dropped.
    """
    sentence = explode(split(sanitize_text(), _SENTENCE_END)).alias("text")
    exploded = _with_text_hash(examples, "document").select(
        "document", "toxic", sentence
    )
    sentences = _with_text_hash(exploded, "sentence")
    words = sentences.filter("toxic").select(
        "document", "sentence", _explode_distinct_words()
    )
    word_cues = join_lookup(
        words, _initial_cue_scores(_word_counts(examples, options)), ["word"], "inner"
    )
    sentence_cues = word_cues.groupBy("document", "sentence").agg(
        F.max("cue").alias("cue")
    )
    max_cue = F.max("cue").over(Window.partitionBy("document"))
    threshold = least(max_cue, greatest(max_cue / 2, lit(_STRONG_CUE_THRESHOLD)))
    selected = sentence_cues.withColumn("needed", threshold).filter(
        col("cue") >= col("needed")
    )
    toxic = join_lookup(
        sentences.filter("toxic"), selected, ["document", "sentence"], "left_semi"
    )
    return toxic.unionByName(sentences.filter("NOT toxic")).select("text", "toxic")


def fit_sentences(
    sentences: DataFrame, options: TrainingOptions = TrainingOptions()
) -> WordMachine | None:
    """Train on sentence `text` and boolean `toxic`. Return None if no toxic sentence has a word."""
    sentences = materialize(sentences.select("text", "toxic").dropna(), "sentences")
    counts = _word_counts(sentences, options)
    clean_words = counts.filter("in_clean > 0").select(
        "word", col("in_clean").alias("n")
    )
    candidates = _with_text_hash(sentences.filter("toxic"), "sentence").select(
        "sentence", _explode_distinct_words()
    )

    def collect_top(words: DataFrame, sort_key: Column) -> dict[str, int]:
        ranked = words.select("word", "n", sort_key.alias("by")).orderBy(
            desc("by"), "word"
        )
        return {row.word: row.n for row in ranked.limit(options.max_words).collect()}

    svm, negatives = None, {}
    word_scores = _initial_cue_scores(counts)
    score_col = col("n")
    for _ in range(options.steps):
        by_sentence = join_lookup(candidates, word_scores, ["word"], "inner").groupBy(
            "sentence"
        )
        top_words = by_sentence.agg(F.max(struct("cue", "word")).word.alias("word"))
        witnesses = collect_top(
            top_words.groupBy("word").agg(F.count("*").alias("n")), col("n")
        )
        if not witnesses:
            return None
        negatives = collect_top(clean_words, score_col) | negatives
        svm = _fit_word_classifier(witnesses, negatives, options)
        score_col = _margin(svm, "word")
        word_scores = counts.filter("in_toxic > 0").select(
            "word", score_col.alias("cue")
        )
    return svm


def _sample_per_class(
    documents: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    doc_labels = doc_labels.join(documents.select("doc_id").distinct(), "doc_id")
    toxic, clean = (
        doc_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (True, False)
    )
    texts = documents.select("doc_id", sanitize_text().alias("text"))
    sampled = texts.join(broadcast(toxic.union(clean)), "doc_id")
    return sampled.groupBy("text").agg(F.max("toxic").alias("toxic"))


def _words(text: Column | str) -> Column:
    """Extract lowercase alphanumeric words, following obfuscated ones with a deobfuscated copy."""

    def deobfuscate(segment: Column, index: Column) -> Column:
        stripped = regexp_replace(segment, f"[^{_LETTER[1:]}", "")
        return when(index % 2 == 1, stripped).otherwise(segment)

    def tokenize(lowercased: Column) -> Column:
        # The text is lowercased, so "X" is a safe delimiter for the copies of obfuscated words.
        segments = split(regexp_replace(lowercased, _OBFUSCATED_WORD, "$0X$0X"), "X")
        joined = array_join(transform(segments, deobfuscate), " ")
        return regexp_extract_all(joined, lit(f"{_LETTER}++"), 0)

    return let(lower(sanitize_text(text)), tokenize)


def _with_text_hash(examples: DataFrame, output_col: str) -> DataFrame:
    return examples.withColumn(output_col, xxhash64("text"))


def _explode_distinct_words() -> Column:
    return explode(array_distinct(_words("text"))).alias("word")


def _word_counts(examples: DataFrame, options: TrainingOptions) -> DataFrame:
    """Count the toxic and clean examples that contain each `word`."""
    words = examples.select("toxic", _explode_distinct_words()).filter(
        length("word") <= options.max_word_length
    )
    counts = count_if("toxic").alias("in_toxic"), count_if(~col("toxic")).alias(
        "in_clean"
    )
    return materialize(words.groupBy("word").agg(*counts), "word-counts")


def _initial_cue_scores(counts: DataFrame) -> DataFrame:
    """Compute an initial toxicity score, `cue`, for each word in the toxic examples.

    The score is the maximum toxic-to-clean frequency ratio (lift) over the word's character
    n-grams. Using n-grams pools counts across the many rare forms of a stem.
    """
    totals = counts.agg(F.sum("in_toxic"), F.sum("in_clean")).first()
    toxic_total, clean_total = (total or 1 for total in totals)
    padded = concat(lit(BOUNDARY_CHAR), "word", lit(BOUNDARY_CHAR))
    pattern = rf"(?=(.{{{_FRAGMENT_LENGTH}}}|^.*+))"
    ngram = explode(array_distinct(regexp_extract_all(padded, lit(pattern), 1)))
    ngrams = counts.withColumn("fragment", ngram)
    lift = F.sum("in_toxic") / (
        F.sum("in_clean") * (toxic_total / clean_total) + _CUE_PRIOR
    )
    lifts = ngrams.groupBy("fragment").agg(lift.alias("cue")).filter("cue > 0")
    scored_ngrams = join_lookup(
        ngrams.filter("in_toxic > 0"), lifts, ["fragment"], "inner"
    )
    return scored_ngrams.groupBy("word").agg(F.max("cue").alias("cue"))


def _fit_word_classifier(
    witnesses: dict[str, int], negatives: dict[str, int], options: TrainingOptions
) -> WordMachine:
    """Fit one SVM, augmenting landmark witnesses with a noise character at each inner position."""
    top_witnesses = list(witnesses)[: options.landmarks // 2]
    landmarks = list(dict.fromkeys([*top_witnesses, *negatives]))[: options.landmarks]
    examples = [
        *witnesses.items(),
        *((word, -count) for word, count in negatives.items()),
    ]
    examples += [
        (f"{word[:i]}*{word[i:]}", witnesses[word] / len(word))
        for word in top_witnesses
        for i in range(1, len(word))
    ]
    # The empty word has no features, so using it as a negative biases unseen words towards clean.
    words, counts = zip(*examples, ("", -sum(witnesses.values())))
    return WordMachine.fit(words, options.cost * np.array(counts, float), landmarks)


def _margin(svm: WordMachine, word_col: str) -> Column:
    @arrow_udf("double")
    def score_words(words: pa.Array) -> pa.Array:
        return pa.array(svm.margins(as_strings(words)))

    return score_words(word_col)


def _raw_toxicity_score(svm: WordMachine, text: Column | str) -> Column:
    """Return the uncalibrated score of a text's highest-scoring window."""

    @arrow_udf("double")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_score = WordCache(lambda words: pa.array(svm.margins(as_strings(words))))
        for texts in batches:
            for chunk in iter_array_slices(texts, _WORDS_PER_SLICE):
                margins = cached_score(texts[chunk].flatten()).to_numpy()
                yield pa.array(
                    _max_window_scores(margins, np.diff(list_offsets(texts[chunk])))
                )

    return score_texts(_words(text))


def _max_window_scores(margins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each text's maximum window score, the mean of a window's top-k word margins.

    `lengths` gives the word count per text. Windows past a text's end are padded with clean margins.
    """

    def top_k(rows: np.ndarray) -> np.ndarray:
        return np.sort(rows.reshape(len(rows), -1))[:, -_TOP_K_WORDS:]

    block_counts = lengths // _BLOCK_WORDS + 1
    block_offsets = lengths_to_offsets(block_counts + _WINDOW_BLOCKS - 1)
    padded = np.full(block_offsets[-1] * _BLOCK_WORDS, _CLEAN_MARGIN)
    padded[concat_ranges(block_offsets[:-1] * _BLOCK_WORDS, lengths)] = margins
    windows = sliding_window_view(
        top_k(padded.reshape(-1, _BLOCK_WORDS)), _WINDOW_BLOCKS, axis=0
    )
    scores = top_k(windows[concat_ranges(block_offsets[:-1], block_counts)]).mean(
        axis=1
    )
    return np.maximum.reduceat(scores, lengths_to_offsets(block_counts)[:-1])


def _calibrate(scores: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling: logistic regression on smoothed labels with a small L2 slope penalty."""
    features = np.column_stack([np.ones(len(scores)), scores])
    n_toxic = is_toxic.sum()
    n_clean = (~is_toxic).sum()
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    weights = np.zeros(2)
    l2_penalty = np.diag([1e-6, 0.1])
    for _ in range(50):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (features.T * probs * (1 - probs)) @ features + l2_penalty
        gradient = features.T @ (targets - probs) - l2_penalty @ weights
        weights += np.linalg.solve(hessian, gradient)
    return tuple(weights.tolist())

"""Test the string kernel against a reference implementation and the classifier on unseen text.

The toxic sentences and their obfuscated variants are synthetic test data.
"""

import math
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from garimpo.llm import queries, string_kernel
from garimpo.llm.corpus import SCHEMAS
from garimpo.llm.string_kernel import WordMachine, kernel
from garimpo.llm.toxicity import drop_toxic, fit_sentences, label_sentences, train
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal, collect_dicts, create_df, read_table_rows

INSULTS = ["nitwit", "blockhead", "dimwitted", "numbskull"]


def subsequences(word):
    padded, weights = f" {word} ", Counter()
    for length in string_kernel.SUBSEQUENCE_LENGTHS:
        for indices in combinations(range(len(padded)), length):
            skipped = indices[-1] - indices[0] + 1 - length
            if skipped <= string_kernel.MAX_SKIPPED:
                weights["".join(padded[i] for i in indices)] += (
                    string_kernel.DECAY**skipped
                )
    return weights


def test_kernel_matches_reference_implementation():
    def norm(word):
        return math.hypot(*subsequences("abcdefghijklmnop"[: len(word)]).values()) or 1

    def reference_kernel(a, b):
        dot_product = sum(
            weight * subsequences(b)[subseq]
            for subseq, weight in subsequences(a).items()
        )
        return dot_product / (norm(a) * norm(b))

    words = ["", "a", "cat", "cart", "nitwit", "nitxwit", "aaaaaa", "ação🚀"]
    expected = np.array([[reference_kernel(a, b) for b in words[1:]] for a in words])
    assert kernel(words, words[1:]) == pytest.approx(expected)


def test_svm_is_exact_when_every_word_is_a_landmark():
    words = [*INSULTS, *sorted(set(generate_text(1).lower().split()))]
    labels = np.array([1.0 if word in INSULTS else -1.0 for word in words])
    svm = WordMachine.fit(words, 5 * labels, words)
    margins = svm.margins(words)
    dual_coefs = 5 * labels * np.maximum(0, 1 - labels * margins)
    assert margins == pytest.approx((kernel(words, words) + 1) @ dual_coefs, abs=1e-3)


def generate_toxic_text(seed, insult):
    return f"{generate_text(seed, 30)} Ba ce {insult} di. {generate_text(-seed, 30)}"


def create_labels_df(spark, rows):
    return create_df(
        spark, [(doc_id, None, toxic) for doc_id, toxic in rows], SCHEMAS["labels"]
    )


@pytest.fixture(scope="module")
def model(spark):
    toxic = [(n, generate_toxic_text(n, INSULTS[n % 4])) for n in range(100, 160)]
    clean = [(n, generate_text(n)) for n in range(200, 400)]
    labels = [(n, 1) for n, _ in toxic] + [(n, 0) for n, _ in clean + EDGE_CASE_ROWS]
    labels += [(100, 0), (200, None), (999, 1)]
    return train(
        create_edge_case_documents(spark, toxic + clean + EDGE_CASE_ROWS),
        create_labels_df(spark, labels),
    )


def test_drops_obfuscated_insults_and_keeps_edge_case_rows(spark, model):
    obfuscated = ["NITWIT", "n.i.t.w.i.t", "b l o c k h e a d", "numb*skull"]
    obfuscated += ["nitxwit", "dimmwitteed"]
    toxic = [
        (n, generate_toxic_text(n, insult)) for n, insult in enumerate(obfuscated, 500)
    ]
    toxic.append((600, generate_text(600, 3000) + " nitwit" * 30))
    clean = EDGE_CASE_ROWS + [(n, generate_text(n)) for n in range(700, 760)]
    filtered_df = drop_toxic(create_edge_case_documents(spark, toxic + clean), model)
    assert_rows_equal(
        filtered_df, collect_dicts(create_edge_case_documents(spark, clean))
    )


@pytest.mark.parametrize(
    "sentence",
    ["Ba nitwit ce blockhead numbskull.", "Ba n.i.t.w.i.t ce b l o c k h e a d."],
)
def test_detects_toxic_sentence_at_any_position_in_long_document(
    spark, model, sentence
):
    words = generate_text(600, 20_000).split(" ")
    positions = 0, 127, 10_000, len(words)
    toxic = [
        (pos, " ".join([*words[:pos], sentence, *words[pos:]])) for pos in positions
    ]
    docs_df = documents(spark, [(-1, " ".join(words)), (-2, sentence), *toxic])
    scores = dict(docs_df.select("doc_id", model.score()).collect())
    assert min(scores[pos] for pos in positions) >= scores[-2] - 1e-9
    assert_rows_equal(drop_toxic(docs_df, model).select("doc_id"), [(-1,)])


def test_labels_only_insulting_sentences_as_toxic(spark):
    rows = [(generate_toxic_text(n, "nitwit"), True) for n in range(1, 20)] + [
        ("Ba ce. Di fo", False)
    ]
    rows += [(generate_text(n), False) for n in range(100, 200)]
    sentences_df = label_sentences(create_df(spark, rows, "text string, toxic boolean"))
    assert_rows_equal(
        sentences_df.filter("toxic").distinct(), [("Ba ce nitwit di", True)]
    )
    assert sentences_df.filter("text IN ('Ba ce', 'Di fo') AND NOT toxic").count() == 2


def test_svm_trains_directly_on_labelled_sentences(spark):
    rows = [(f"{generate_text(n, 8)} {INSULTS[n % 4]}", True) for n in range(40)]
    rows += [(generate_text(n, 8), False) for n in range(100, 300)] + [
        (None, True),
        ("nitwit", None),
    ]
    svm = fit_sentences(create_df(spark, rows, "text string, toxic boolean"))
    assert (
        svm.margins(INSULTS).min() > 0 > svm.margins(generate_text(999).split()).max()
    )


@pytest.mark.parametrize("verdicts", [[], [(5, 0)], [(1, 1), (2, 1)]])
def test_scores_are_zero_without_toxic_training_words(spark, verdicts):
    docs_df = documents(spark, EDGE_CASE_ROWS[:6])
    assert_rows_equal(
        docs_df.select(train(docs_df, create_labels_df(spark, verdicts)).score()),
        [(0.0,)] * 6,
    )


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert_rows_equal(
        drop_toxic(empty_df, train(empty_df, create_labels_df(spark, [(1, 1)]))), []
    )


def test_precision_and_recall_on_held_out_documents(spark, large_data):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(large_data, "labels")
    }
    rows = queries.toxicity_scores(spark, large_data).collect()
    assert len(rows) == len(read_table_rows(large_data, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] > 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )

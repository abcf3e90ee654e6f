"""Test decontamination with exact, edited and partial benchmark copies in synthetic data."""

import random
import re

import numpy as np
import pytest

from garimpo.llm import queries
from garimpo.llm.corpus import SCHEMAS
from garimpo.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    drop_contaminated,
    contamination_report,
    smith_waterman,
)
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    create_edge_case_documents,
    generate_text,
    read_sample_texts,
)
from tests.support import assert_rows_equal, collect_dicts, create_df, read_table_rows

BENCHMARK_TEXT = generate_text(900, 40).replace("\n", " ").rstrip(".")
BENCHMARK_WORDS = BENCHMARK_TEXT.split()


def items(spark, rows):
    return create_df(spark, rows, SCHEMAS["benchmark"])


def test_smith_waterman_matches_reference():
    rng = random.Random(6)
    for _ in range(300):
        item, passage = (
            rng.choices(range(4), k=rng.randint(0, max_length))
            for max_length in (12, 30)
        )
        score, start, end = smith_waterman(np.array(item), np.array(passage))
        assert score == plain.smith_waterman_score(item, passage, MATCH, MISMATCH, GAP)
        assert score == plain.smith_waterman_score(
            item, passage[start:end], MATCH, MISMATCH, GAP
        )


def test_detects_and_scores_copies_without_false_positives(spark, as_if_large):
    injected_copies = {
        1: (BENCHMARK_TEXT, 1.0),
        2: ("“ — ”".join(BENCHMARK_WORDS).upper(), 1.0),
        3: (
            " ".join(
                "outra" if i % 5 == 2 else word
                for i, word in enumerate(BENCHMARK_WORDS)
            ),
            0.7,
        ),
        4: (
            " ".join(word for i, word in enumerate(BENCHMARK_WORDS) if i % 10 != 5),
            0.85,
        ),
        5: (
            " ".join(
                f"{word} e" if i % 4 == 1 else word
                for i, word in enumerate(BENCHMARK_WORDS)
            ),
            0.875,
        ),
        6: (" ".join(BENCHMARK_WORDS[:13]), 0.325),
    }
    clean_texts = [
        " ".join(BENCHMARK_WORDS[:12]),
        " ".join(sorted(BENCHMARK_WORDS)),
        replace_random_words(BENCHMARK_TEXT, 1, 30),
    ]
    prefix = "🚀 " + generate_text(1, 5000) + " "
    rows = [
        (doc_id, f"{prefix}{copy} {generate_text(doc_id)}")
        for doc_id, (copy, _) in injected_copies.items()
    ]
    rows += list(enumerate(clean_texts, 10))
    expected = [
        (doc_id, True, 1, 7, similarity, len(prefix), len(prefix) + len(copy))
        for doc_id, (copy, similarity) in injected_copies.items()
    ]
    expected += [(doc_id, False, 0, None, 0.0, None, None) for doc_id in (10, 11, 12)]
    benchmark_df = items(spark, [(7, BENCHMARK_TEXT), (8, generate_text(901))])
    assert_rows_equal(
        contamination_report(documents(spark, rows), benchmark_df), expected
    )


def test_detects_edited_copy_repeated_in_a_third_of_corpus(spark):
    rows = [
        (
            n,
            (
                replace_random_words(BENCHMARK_TEXT, 2, 8)
                if n < 100
                else generate_text(n, 500)
            ),
        )
        for n in range(300)
    ]
    clean_df = drop_contaminated(
        documents(spark, rows), items(spark, [(1, BENCHMARK_TEXT)])
    )
    assert_rows_equal(clean_df.select("doc_id"), [(n,) for n in range(100, 300)])


def test_ignores_prompt_shared_by_all_items(spark):
    prompt = generate_text(800, 15)
    benchmark_df = items(
        spark, [(n, f"{prompt} {generate_text(900 + n, 30)}") for n in range(20)]
    )
    docs_df = documents(
        spark,
        [
            (1, f"{prompt} {generate_text(1)}"),
            (2, f"{prompt} {generate_text(907, 30)}"),
        ],
    )
    report_df = contamination_report(docs_df, benchmark_df).select(
        "doc_id", "n_items", "item_id"
    )
    assert_rows_equal(report_df, [(1, 0, None), (2, 1, 7)])


@pytest.mark.parametrize("holders", [10, 11])
def test_detects_shared_passage_regardless_of_item_count(spark, holders):
    passage = generate_text(800, 60).rstrip(".")
    prefix = generate_text(1, 2000) + " "
    benchmark_df = items(
        spark, [(n, f"{passage} {generate_text(900 + n, 90)}") for n in range(holders)]
    )
    reworded = " ".join(
        "outra" if i % 5 == 2 else word for i, word in enumerate(passage.split())
    )
    docs_df = documents(
        spark,
        [(1, f"{prefix}{passage} {generate_text(2)}"), (2, reworded), (3, prefix)],
    )
    expected = [
        (1, True, holders, 0, 120 / 300, len(prefix), len(prefix) + len(passage)),
        (2, True, holders, 0, 84 / 300, 0, len(reworded)),
        (3, False, 0, None, 0.0, None, None),
    ]
    assert_rows_equal(contamination_report(docs_df, benchmark_df), expected)


def test_match_length_distinguishes_shared_passage_from_prompt(spark, as_if_large):
    prompt = generate_text(800, 15)
    passages = [generate_text(801, 60), generate_text(802, 60)]
    benchmark_rows = [
        (n, f"{prompt} {passages[n % 2]} {generate_text(900 + n, 90)}")
        for n in range(30)
    ]
    excerpts = (" ".join(passages[0].split()[:length]) for length in (20, 21))
    docs_df = documents(
        spark, list(enumerate([f"{prompt} {generate_text(1)}", passages[1], *excerpts]))
    )
    report_df = contamination_report(docs_df, items(spark, benchmark_rows)).select(
        "doc_id", "n_items", "item_id"
    )
    assert_rows_equal(report_df, [(0, 0, None), (1, 15, 1), (2, 0, None), (3, 15, 0)])


@pytest.fixture
def odd_items(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "Um"),
        (5, generate_text(5)),
        (5, generate_text(5)),
        (4, generate_text(5)),
    ]
    return items(
        spark,
        [
            *rows,
            (None, generate_text(70)),
            (6, generate_text(8)),
            (7, generate_text(10, 2000)),
        ],
    )


def test_report_handles_edge_case_rows(spark, odd_items):
    report_df = contamination_report(create_edge_case_documents(spark), odd_items)
    assert report_df.count() == len(EDGE_CASE_ROWS)
    assert_rows_equal(
        report_df.filter("contaminated").select("doc_id", "n_items", "item_id"),
        [(5, 2, 4), (5, 2, 4), (6, 2, 4), (7, 1, None), (None, 1, 6), (10, 1, 7)],
    )


def test_drop_contaminated_preserves_clean_rows_and_columns(spark, odd_items):
    contaminated_texts = (
        generate_text(5),
        generate_text(70),
        generate_text(8),
        generate_text(10, 30_000),
    )
    clean_df = create_edge_case_documents(
        spark, [row for row in EDGE_CASE_ROWS if row[1] not in contaminated_texts]
    )
    assert_rows_equal(
        drop_contaminated(create_edge_case_documents(spark), odd_items),
        collect_dicts(clean_df),
    )


def test_empty_tables(spark):
    assert_rows_equal(
        contamination_report(documents(spark, []), items(spark, [(1, BENCHMARK_TEXT)])),
        [],
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, BENCHMARK_TEXT)]), items(spark, [])
        ).count()
        == 1
    )


def test_sample_contamination(spark, medium_data):
    def normalise(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    benchmark_texts = [
        normalise(row["text"]) for row in read_table_rows(medium_data, "benchmark")
    ]
    texts = {
        doc_id: normalise(text)
        for doc_id, text in read_sample_texts(medium_data).items()
    }
    expected = [
        (doc_id, any(item in text for item in benchmark_texts))
        for doc_id, text in texts.items()
    ]
    report_df = queries.benchmark_contamination(spark, medium_data)
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows_equal(report_df.select("doc_id", "contaminated"), expected)

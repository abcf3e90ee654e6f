"""Test rule- and context-based PII detection. All addresses, numbers and codes are synthetic."""

import random

from pyspark.sql.functions import array_except, size

from garimpo.llm import queries
from garimpo.llm.personal_data import BootstrapOptions, find_spans, redact
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    read_sample_texts,
)
from tests.support import assert_rows_equal, collect_dicts, create_df, get_physical_plan

FRAGMENTS = [
    *"@.-+_( )\né🚀٣",
    *[
        "ana",
        "x.example",
        "@x.example",
        "0",
        "1.",
        "255.",
        "256.",
        "0000007.",
        "10.0.0.1",
        "25",
    ],
    *[
        "4111111111111111",
        "4111 1111 1111 1111",
        "000000000000",
        "+55 (11) 5550-0100",
        "+1234",
    ],
]


def test_rule_based_spans_match_reference(spark, as_if_large):
    rng = random.Random(9)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(3000)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "4111111111111111@x.example",
    ]
    rows = EDGE_CASE_ROWS[:12] + list(enumerate(texts, 100)) + [(100, texts[0])] * 2
    spans_df = find_spans(create_edge_case_documents(spark, rows))
    expected = [
        (
            doc_id,
            [
                dict(start=start, end=end, kind=kind)
                for kind, start, end in plain.personal_spans(text)
            ],
        )
        for doc_id, text in rows
    ]
    assert_rows_equal(spans_df.select("doc_id", "base_spans"), expected)
    assert spans_df.filter(size(array_except("base_spans", "spans")) > 0).isEmpty()


def test_redacts_long_and_match_dense_texts_in_linear_time(spark):
    repetitive_texts = [
        "a" * 300_000 + "@",
        "7" * 300_000,
        "1 " * 150_000,
        "a." * 150_000 + "1",
    ]
    rows = [*enumerate(repetitive_texts), (9, "é 10.0.0.1, " * 20_000)]
    expected = [*enumerate(repetitive_texts), (9, "é [IP], " * 20_000)]
    assert_rows_equal(redact(documents(spark, rows)).select("doc_id", "text"), expected)


def test_bootstrapping_iteratively_detects_unseen_formats_from_context(spark):
    texts = [f"Please call me on +55 11 5550 {n:04} today" for n in range(400)]
    texts += [f"Or call me on 555-{n:04}. Our fax line: 555-{n:04}" for n in range(30)]
    texts += [f"Order number {n:08} has shipped" for n in range(30)]
    texts += [
        "The fax line 12/34/56 is new",
        "Order number +55 11 5550 9999 has shipped",
    ]
    docs_df = documents(spark, enumerate(texts))
    redacted_texts = {row.text for row in redact(docs_df).collect()}
    assert redacted_texts == {
        "Please call me on [PHONE] today",
        "Or call me on [PHONE]. Our fax line: [PHONE]",
        "The fax line [PHONE] is new",
        "Order number [PHONE] has shipped",
        *texts[430:460],
    }
    single_step_df = redact(docs_df, search=BootstrapOptions(max_steps=1))
    assert single_step_df.filter("text = 'The fax line 12/34/56 is new'").count() == 1


def test_detects_adjacent_numbers_missed_by_rules(spark):
    numbers = (str(4000_0000_0000_0000 + n) for n in range(300))
    *known_cards, unseen_card = [
        number for number in numbers if plain.personal_spans(number)
    ]
    texts = [
        f"ring +1 (555) 555-{n:04}, then {card} pays"
        for n, card in enumerate(known_cards)
    ]
    adjacent_numbers_text = f"ring +1 (555) 555-9999 {unseen_card} pays"
    assert not plain.personal_spans(adjacent_numbers_text)
    redacted_df = redact(
        documents(spark, enumerate([adjacent_numbers_text, *texts]))
    ).filter("doc_id = 0")
    assert redacted_df.first().text == "ring [PHONE] [CARD] pays"


def test_custom_seeds_add_pii_kind_and_duplicates_add_no_evidence(spark):
    texts = (
        [f"Crachá AB{n:05}" for n in range(12)]
        + ["Host 10.0.0.1"] * 50
        + ["Host 99.9.9.999"]
    )
    seeds_df = create_df(
        spark, [(f"ab{n:05}", "badge") for n in range(11)], "value string, kind string"
    )
    redacted_texts = {
        row.text
        for row in redact(documents(spark, enumerate(texts)), seeds_df).collect()
    }
    assert redacted_texts == {"Crachá [BADGE]", "Host [IP]", "Host 99.9.9.999"}


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    pii_rows = [
        (30, "🚀 a@x.example,b@x.example\n+4111111111111111@x.example fim"),
        (31, "10.0.0.1"),
    ]
    redacted_rows = [(30, "🚀 [EMAIL],[EMAIL]\n[EMAIL] fim"), (31, "[IP]")]
    redacted_df = redact(
        create_edge_case_documents(spark, EDGE_CASE_ROWS + pii_rows * 2)
    )
    assert_rows_equal(
        redacted_df,
        collect_dicts(
            create_edge_case_documents(spark, EDGE_CASE_ROWS + redacted_rows * 2)
        ),
    )
    assert "Python" not in get_physical_plan(redacted_df)


def test_empty_input(spark):
    assert_rows_equal(find_spans(documents(spark, [])), [])


def test_sample_spans(spark, medium_data):
    expected = []
    for doc_id, text in read_sample_texts(medium_data).items():
        spans = plain.personal_spans(text)
        counts = [sum(span[0] == kind for span in spans) for kind in plain.PII_PATTERNS]
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append((doc_id, *counts, plain.sha256(serialised_spans.encode())))
    assert_rows_equal(
        queries.personal_data_spans(spark, medium_data).drop("spans"), expected
    )

"""Test token counts against the tokenizers library's unigram model."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from garimpo.llm import queries
from garimpo.llm.corpus import tokenizer_file
from garimpo.llm.token_counts import (
    PieceCounter,
    UnigramVocabulary,
    count_tokens,
    token_totals,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    read_sample_texts,
)
from tests.support import assert_rows_equal, get_physical_plan


def build_reference_model(vocabulary):
    min_score = min(vocabulary.scores.values())
    special_pieces = [
        (piece, min_score)
        for piece in ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    ]
    return Unigram(
        [*special_pieces, *vocabulary.scores.items()], 0, vocabulary.byte_fallback
    )


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.from_sentencepiece(
        tokenizer_file(queries.PIECE_VOCABULARY)
    )


@pytest.fixture(scope="module")
def library_count(vocabulary):
    model = build_reference_model(vocabulary)
    normaliser = SentencePieceProcessor(model_proto=vocabulary.normaliser)
    return lambda text: len(model.tokenize(normaliser.normalize(text or "")))


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_tie_breaking_and_unknown_character_handling_match_library(byte_fallback):
    rng = random.Random(7)
    for _ in range(200):
        # Use synthetic vocabularies with few distinct scores so that many segmentations tie.
        pieces = ["".join(rng.choices("abcé", k=rng.randint(1, 4))) for _ in range(25)]
        scores = {piece: -float(len(piece) + rng.choice([0, 0, 1])) for piece in pieces}
        vocabulary = UnigramVocabulary(scores, byte_fallback)
        counter = PieceCounter(vocabulary)
        model = build_reference_model(vocabulary)
        for length in range(30):
            text = "".join(rng.choices("abcé🚀", [5, 5, 5, 5, 1], k=length))
            assert counter.count(text) == len(model.tokenize(text))


def test_tie_breaking_prefers_longer_last_piece_over_fewer_pieces():
    scores = {"a": -1.0, "b": -1.0, "cd": -2.0, "abc": -3.0, "d": -1.0}
    assert PieceCounter(UnigramVocabulary(scores)).count("abcd") == 3


def test_counts_tokens_in_edge_case_rows_without_shuffle(
    spark, vocabulary, library_count
):
    counts_df = count_tokens(create_edge_case_documents(spark), vocabulary)
    expected = [
        (doc_id, "extra", library_count(text)) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(counts_df.select("doc_id", "words", "n_tokens"), expected)
    assert "Exchange" not in get_physical_plan(counts_df)


def test_pieces_can_span_word_boundaries(spark):
    vocabulary = UnigramVocabulary({"▁a": -1.0, "▁b": -1.0, "▁a▁b": -1.5})
    counts_df = count_tokens(
        documents(spark, [(1, "a b a", "pt"), (2, "b", "pt")]), vocabulary
    )
    assert_rows_equal(token_totals(counts_df, "lang"), [("pt", 2, 3, 2.0)])


def test_unknown_characters_merge_across_word_boundaries(spark):
    counts_df = count_tokens(
        documents(spark, [(1, "x y a")]), UnigramVocabulary({"a": -1.0})
    )
    assert counts_df.first().n_tokens == 2


def test_empty_input(spark, vocabulary):
    assert_rows_equal(count_tokens(documents(spark, []), vocabulary), [])


def test_sample_counts(spark, medium_data, library_count):
    expected = [
        (doc_id, library_count(text))
        for doc_id, text in read_sample_texts(medium_data).items()
    ]
    counts_df = queries.unigram_token_counts(spark, medium_data)
    assert_rows_equal(counts_df.select("doc_id", "n_tokens"), expected)

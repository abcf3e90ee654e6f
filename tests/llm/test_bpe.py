"""Test BPE encoding and decoding against the tokenizers library applied to whole texts."""

import random
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from garimpo.llm import bpe, queries
from garimpo.llm.byte_level import (
    encode_texts,
    encode_words,
    load_tokenizer,
    piece_lengths,
)
from garimpo.llm.corpus import tokenizer_file
from garimpo.llm.words import WordCache
from garimpo.operators.lookup import BROADCAST_SETTING
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    read_sample_texts,
)
from tests.support import assert_rows_equal, create_df

# Synthetic fragments covering every kind of word boundary; U+1E4D0 is a recently added letter.
FRAGMENTS = [
    *"aZé1٣.,!?'-_|<🚀漢́\U0001e4d0﻿᠎​",
    *" \t\n\r\v\x1c\x85\xa0 　",
    *["  ", " ", "'s", "'ll", "the", "<|endoftext|>"],
]


def generate_fuzz_texts(count):
    rng = random.Random(1)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(count)]


@pytest.mark.parametrize("limit", [0, 20_000, 1 << 26])
def test_edge_case_rows_round_trip(spark, as_if_large, tokenizer_path, ids_of, limit):
    spark.conf.set(BROADCAST_SETTING, limit)
    rows = EDGE_CASE_ROWS + list(enumerate(generate_fuzz_texts(3000), 100))
    decoded_df = bpe.decode(
        bpe.encode(create_edge_case_documents(spark, rows), tokenizer_path),
        tokenizer_path,
    )
    expected = [
        (doc_id, ids_of(text), plain.pack_token_ids(ids_of(text)), text or "")
        for doc_id, text in rows
    ]
    assert_rows_equal(decoded_df, expected)


def test_word_ids_returns_one_row_per_distinct_word(spark, tokenizer_path, ids_of):
    word_ids_df = bpe.word_ids(
        documents(spark, [(1, "to be, to be."), (2, "to be")]), tokenizer_path
    )
    counts = {"to": 2, " be": 3, ",": 1, " to": 1, ".": 1, "": 2}
    assert_rows_equal(
        word_ids_df,
        [(word, n, plain.pack_token_ids(ids_of(word))) for word, n in counts.items()],
    )


@pytest.mark.parametrize("limit", [0, 1 << 26])
def test_decoding_arbitrary_ids_matches_library(
    spark, as_if_large, tokenizer, tokenizer_path, limit
):
    spark.conf.set(BROADCAST_SETTING, limit)
    rng = random.Random(2)
    id_lists = [
        rng.choices([*range(256), 9000, 50256, 60000], k=n % 7) for n in range(2000)
    ]
    rows = [(ids, "kept") for ids in [*id_lists, None, [None, -1, 64]]]
    decoded_df = bpe.decode(
        create_df(spark, rows, "ids array<int>, digest string"), tokenizer_path
    )
    texts = [tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists] + [
        "",
        "a",
    ]
    assert_rows_equal(decoded_df, [(*row, text) for row, text in zip(rows, texts)])


def test_shuffle_free_encoding_matches_library(tokenizer, ids_of):
    texts = generate_fuzz_texts(20_000)
    cache = WordCache(partial(encode_words, tokenizer, piece_lengths(tokenizer)))
    ids, offsets = encode_texts(pa.array(texts), cache)
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_empty_input(spark, tokenizer_path):
    assert_rows_equal(
        bpe.decode(bpe.encode(documents(spark, []), tokenizer_path), tokenizer_path), []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(tokenizer_file("word_bpe_49k.json"))


def test_sample_digests(spark, medium_data, ids_of):
    expected = [
        (
            doc_id,
            len(ids_of(text)),
            *map(plain.sha256, [plain.pack_token_ids(ids_of(text)), text.encode()]),
        )
        for doc_id, text in read_sample_texts(medium_data).items()
    ]
    assert_rows_equal(queries.bpe_round_trip(spark, medium_data), expected)

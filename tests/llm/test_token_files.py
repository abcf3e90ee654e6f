"""Test the wavelet matrix against a NumPy array, and check that token files round-trip exactly."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from garimpo.llm import queries
from garimpo.llm.token_files import TokenFiles, write_tokens
from garimpo.llm.wavelet import WaveletMatrix
from garimpo.sources.folders import IncompleteLayerError
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
    read_sample_texts,
)
from tests.support import assert_rows_equal

EOS_TOKEN_ID = 50256


@pytest.mark.parametrize("length", [0, 1, 63, 512, 513, 5000])
@pytest.mark.parametrize("levels", [1, 3, 16, 17])
def test_access_rank_and_select(length, levels):
    rng = np.random.default_rng(length)
    alphabet = [0, 2**levels - 1, *rng.integers(2**levels, size=5).tolist()]
    values = rng.choice(alphabet, length)
    original = WaveletMatrix.of(values, levels)
    matrix = WaveletMatrix.from_bytes(
        length, original.planes.tobytes(), original.ones.tobytes()
    )
    assert (
        matrix.values().tolist()
        == matrix.access(np.arange(length)).tolist()
        == values.tolist()
    )
    for value in [*alphabet, 2**levels, -1]:
        positions = np.flatnonzero(values == value)
        expected_ranks = [0, *np.cumsum(values == value)]
        assert matrix.rank(value, np.arange(length + 1)).tolist() == expected_ranks
        assert (
            matrix.select(value, np.arange(len(positions))).tolist()
            == positions.tolist()
        )


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, as_if_large, tmp_path, tokenizer_path, ids_of
):
    files = write_tokens(
        create_edge_case_documents(spark),
        tokenizer_path,
        f"file://{tmp_path}/t",
        EOS_TOKEN_ID,
        500,
    )
    rows = sorted(files.documents().collect(), key=lambda row: row.start)
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id),
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    expected = [
        (doc_id, plain.pack_token_ids([*ids_of(text), EOS_TOKEN_ID]))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(files.documents().select("doc_id", "packed_ids"), expected)


def test_token_queries_span_multiple_shards(spark, tmp_path, tokenizer_path, ids_of):
    texts = {n: generate_text(n) for n in range(40)}
    docs_df = documents(spark, reversed(texts.items()))
    files = write_tokens(
        docs_df, tokenizer_path, str(tmp_path), EOS_TOKEN_ID, shard_tokens=1500
    )
    token_rows = [
        (doc_id, *token)
        for doc_id in texts
        for token in enumerate([*ids_of(texts[doc_id]), EOS_TOKEN_ID])
    ]
    ids, [period_id] = [token for *_, token in token_rows], ids_of(".")
    assert len(list(tmp_path.glob("shards/*.parquet"))) > 3
    assert_rows_equal(files.tokens(1000, 6000), list(enumerate(ids))[1000:6000])
    assert_rows_equal(files.tokens(len(ids), len(ids) + 9), [])
    assert_rows_equal(
        files.counts([EOS_TOKEN_ID, period_id, 7, 7]),
        [(EOS_TOKEN_ID, 40), (period_id, ids.count(period_id)), (7, 0)],
    )
    expected = [
        (pos, doc_id, offset)
        for pos, (doc_id, offset, token) in enumerate(token_rows)
        if token == period_id
    ]
    assert_rows_equal(files.occurrences(period_id), expected)


def test_empty_input_and_invalid_paths(spark, tmp_path, tokenizer_path):
    with pytest.raises(IncompleteLayerError):
        TokenFiles(spark, str(tmp_path)).documents()
    empty_df = documents(spark, [])
    assert_rows_equal(
        write_tokens(empty_df, tokenizer_path, str(tmp_path), EOS_TOKEN_ID).documents(),
        [],
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(empty_df, tokenizer_path, str(tmp_path), EOS_TOKEN_ID)


def test_sample_files(spark, medium_data, ids_of):
    expected, start = [], 0
    for doc_id, text in sorted(read_sample_texts(medium_data).items()):
        ids = [*ids_of(text), 0]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(plain.pack_token_ids(ids)))
        )
        start += len(ids)
    assert_rows_equal(queries.token_file_contents(spark, medium_data), expected)

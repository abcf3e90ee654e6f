"""Test the invariants of shard assignment with rendezvous hashing."""

import zlib
from collections import defaultdict

import pytest

from garimpo.llm import queries
from garimpo.llm.sharding import (
    assign_shards,
    find_moved_records,
    shard_for_key,
    write_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    read_sample_texts,
)
from tests.support import assert_rows_equal, collect_dicts

NUM_RECORDS = 30_000


@pytest.fixture(scope="module")
def records(spark):
    return spark.range(NUM_RECORDS).toDF("doc_id")


def test_shard_sizes_are_proportional_to_weights(records):
    sizes = (
        records.groupBy(shard_for_key("doc_id", {3: 1, 8: 2.5, 9: 0, 20: 6.5}))
        .count()
        .collect()
    )
    assert dict(sizes) == pytest.approx({3: 3000, 8: 7500, 20: 19_500}, rel=0.05)


def test_adding_shard_moves_proportional_share_only_to_new_shard(records):
    moved_counts = (
        find_moved_records(records, 9, 10).groupBy("to_shard").count().collect()
    )
    assert dict(moved_counts) == pytest.approx({9: NUM_RECORDS / 10}, rel=0.05)


def test_removing_or_downweighting_shard_moves_only_its_records(records):
    moved_counts = (
        find_moved_records(records, 4, {0: 1, 2: 1, 3: 1})
        .groupBy("from_shard")
        .count()
        .collect()
    )
    assert dict(moved_counts) == pytest.approx({1: NUM_RECORDS / 4}, rel=0.05)
    moved_counts = (
        find_moved_records(records, 2, {0: 1, 1: 0.25})
        .groupBy("from_shard")
        .count()
        .collect()
    )
    assert dict(moved_counts) == pytest.approx({1: NUM_RECORDS * 0.3}, rel=0.05)


def test_assignment_is_independent_of_key_type(records):
    int_key = records.doc_id.cast("int")
    assert records.filter(
        shard_for_key("doc_id", 7) != shard_for_key(int_key, 7)
    ).isEmpty()


@pytest.mark.parametrize("shards", [0, {}, {1: 0}, {1: -1}, {1: float("nan")}])
def test_rejects_invalid_weights(spark, shards):
    with pytest.raises(ValueError, match="weights"):
        shard_for_key("doc_id", shards)


def test_slots_are_contiguous_for_edge_case_rows_and_hot_key(spark, as_if_large):
    docs_df = create_edge_case_documents(
        spark, EDGE_CASE_ROWS + [(99, str(n % 50)) for n in range(200)]
    )
    assigned_df = assign_shards(docs_df, 3)
    assert_rows_equal(
        assigned_df.drop("shard", "slot"), collect_dicts(docs_df.drop("shard"))
    )
    assert_rows_equal(
        assign_shards(docs_df.repartition(5), 3), collect_dicts(assigned_df)
    )
    slots_by_shard = defaultdict(list)
    shards_by_doc_id = defaultdict(set)
    for row in assigned_df.collect():
        slots_by_shard[row.shard].append(row.slot)
        shards_by_doc_id[row.doc_id].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_doc_id.values())


def test_empty_input(spark):
    assert_rows_equal(assign_shards(documents(spark, []), 3), [])


def test_written_shards_match_assignment(spark, tmp_path):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    path = str(tmp_path / "shards")
    write_shards(docs_df, 3, path)
    assert_rows_equal(
        spark.read.parquet(path), collect_dicts(assign_shards(docs_df, 3).drop("slot"))
    )


def test_sample_assignment(spark, medium_data):
    assigned_df = queries.shard_assignment(spark, medium_data)
    encoded_texts = {
        doc_id: text.encode() for doc_id, text in read_sample_texts(medium_data).items()
    }
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data), "key")
        for doc_id, data in encoded_texts.items()
    ]
    assert_rows_equal(
        assigned_df.select("doc_id", "size", "text_crc32", "law"), expected
    )
    assert {row.shard for row in assigned_df.collect()} == set(range(24))
    assert {
        row.grown_shard for row in assigned_df.filter("grown_shard <> shard").collect()
    } == {24}
    assert assigned_df.dtypes[-3:] == [
        ("shard", "int"),
        ("slot", "bigint"),
        ("grown_shard", "int"),
    ]

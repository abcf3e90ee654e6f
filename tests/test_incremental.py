"""Tests for incremental batch updates to tables."""

from functools import partial

import pytest
from pyspark.sql.functions import raise_error
from pyspark.sql.types import StructType

from garimpo.operators.totals import add_up
from garimpo.plans.incremental import CurrentPostings, RunningDemand
from garimpo.queries import layers
from garimpo.sources.batch_table import BatchTable
from garimpo.sources.replay import split_by_arrival_time
from garimpo.sources.tables import read_table
from tests.awkward import generate_bronze_rows
from tests.support import assert_rows_equal, create_df, run_sql, make_sighting


@pytest.fixture
def counts(spark, tmp_path):
    merge = partial(add_up, keys=["key"], measures=["n"])
    return BatchTable(
        spark, str(tmp_path), StructType.fromDDL("key string, n long"), merge, 2
    )


def create_single_row_df(table, n):
    return create_df(table.spark, [("k", n)], table.schema)


def test_batch_writes_are_idempotent_and_earlier_versions_stay_readable(counts):
    assert counts.read().isEmpty()
    for batch_id, n in [(0, 1), (0, 50), (3, 10), (4, 100), (3, 50)]:
        counts.add(batch_id, create_single_row_df(counts, n))
    assert [counts.read(before_batch).first().n for before_batch in (1, 4, None)] == [
        1,
        11,
        111,
    ]
    with pytest.raises(ValueError, match="older"):
        counts.add(2, create_single_row_df(counts, 50))


def test_snapshot_supersedes_earlier_batches(counts):
    for batch_id in range(3):
        counts.add(batch_id, create_single_row_df(counts, 1))
    input_dirs = {
        "/".join(path.split("/")[-3:-1]) for path in counts.read().inputFiles()
    }
    assert input_dirs == {"snapshots/batch=1", "changes/batch=2"}
    assert counts.compact() == counts.compact()
    assert_rows_equal(counts.spark.read.parquet(counts.compact()), [("k", 3)])


def test_failed_or_uncommitted_batch_is_ignored_and_can_be_retried(counts):
    counts.add(0, create_single_row_df(counts, 1))
    with pytest.raises(Exception, match="stopped"):
        counts.add(
            1,
            create_single_row_df(counts, 10).withColumn(
                "n", raise_error("stopped").cast("long")
            ),
        )
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    create_single_row_df(counts, 10).write.save(
        f"{counts.path}/changes/batch=1", "parquet", "append", **no_success_marker
    )
    assert_rows_equal(counts.read(), [("k", 1)])
    counts.add(1, create_single_row_df(counts, 10))
    assert_rows_equal(counts.read(), [("k", 11)])


def test_split_by_arrival_time_covers_all_rows_in_order(spark, awkward_data):
    bronze_df = read_table(spark, awkward_data, "bronze_postings")
    batches = split_by_arrival_time(bronze_df, "loaded_at", 3)
    load_times = [
        sorted(row.loaded_at for row in batch_df.collect()) for batch_df in batches
    ]
    assert len(load_times) == 3 and all(load_times)
    assert sum(load_times, []) == sorted(row.loaded_at for row in bronze_df.collect())


@pytest.fixture
def overlapping_batches(spark):
    """Return overlapping batches of out-of-order rows, with one batch delivered twice."""
    rows = generate_bronze_rows()
    chunks = [
        (1, rows[:150]),
        (2, rows[100:300]),
        (2, rows[100:300]),
        (3, []),
        (4, rows[250:]),
    ]
    return [
        (batch_id, create_df(spark, chunk, "bronze_postings"))
        for batch_id, chunk in chunks
    ]


def test_upserts_are_independent_of_batching(
    spark, tmp_path, awkward_data, overlapping_batches
):
    for batch_id, batch_df in overlapping_batches:
        CurrentPostings(spark, str(tmp_path)).apply(batch_df, batch_id)
    expected = run_sql(awkward_data, layers.CURRENT_POSTINGS_SQL)
    assert_rows_equal(CurrentPostings(spark, str(tmp_path)).read(), expected)


def test_counts_are_independent_of_batching(
    spark, tmp_path, awkward_data, overlapping_batches
):
    demand = RunningDemand(spark, str(tmp_path), remember_records=True)
    demand.start_from(read_table(spark, awkward_data, "silver_archive"))
    for batch_id, batch_df in overlapping_batches:
        demand.apply(batch_df, batch_id)
    assert_rows_equal(demand.read(), run_sql(awkward_data, layers.RUNNING_DEMAND_SQL))


def test_running_demand_stores_only_counts_by_default(spark, tmp_path):
    demand = RunningDemand(spark, str(tmp_path))
    for batch_id in (1, 2, 2):
        demand.apply(
            create_df(spark, [make_sighting(batch_id, 1)] * 3, "bronze_postings"),
            batch_id,
        )
    assert_rows_equal(demand.read().select("postings", "added"), [(2, 2)] * 4)
    assert [path.name for path in tmp_path.iterdir()] == ["counts"]

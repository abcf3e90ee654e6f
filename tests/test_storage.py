"""Test storage locations and fault tolerance for outputs and intermediate tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext

from garimpo.plans.gold import write_gold
from garimpo.queries import inputs, layers, market, salaries
from garimpo.sources.tables import write_parquet
from garimpo.sources.workspace import (
    new_shared_path,
    get_shared_dir,
    materialize,
    stored_meanwhile,
)
from tests.support import assert_rows_equal, get_physical_plan, run_sql


def mock_cluster_session(conf):
    """Return a mock cluster session with only the attributes that `get_shared_dir` needs."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_uses_shared_dir_without_local_fallback():
    configured_session = mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert urlparse(new_shared_path(configured_session, "job")).scheme == "hdfs"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_cluster_session({}))


def test_write_parquet_overwrites_only_previous_output(spark, tmp_path):
    output_dir = tmp_path / "output"
    write_parquet(spark.range(2), str(output_dir))
    assert_rows_equal(write_parquet(spark.range(1), str(output_dir)), [(0,)])

    notes_path = output_dir / "notes.txt"
    notes_path.write_text("keep")
    for target in (notes_path, output_dir, tmp_path):
        with pytest.raises(FileExistsError):
            write_parquet(spark.range(3), str(target))
    assert notes_path.read_text() == "keep"


def test_failed_task_attempts_leave_no_partial_output(
    spark, as_if_large, awkward_data, tmp_path
):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of a task")

    archive_df = inputs.archive(spark, awkward_data)
    flaky_df = archive_df.repartition(2).mapInArrow(
        fail_first_attempt, archive_df.schema
    )
    assert_rows_equal(
        write_gold(flaky_df, str(tmp_path)), run_sql(awkward_data, layers.GOLD_SQL)
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_data):
    counts_plan = get_physical_plan(market.count_by_title(spark, small_data))
    assert "ReadSchema: struct<nome_vaga:string>" in counts_plan
    quantiles_plan = get_physical_plan(
        salaries.approx_salary_quantiles(spark, small_data)
    )
    assert "GreaterThan(salario,0)" in quantiles_plan


def test_temporary_table_cleanup_preserves_other_tables(spark):
    materialized_df = materialize(spark.range(3), "kept")
    with stored_meanwhile(materialized_df.groupBy().count(), "passing") as temp_df:
        [file_uri] = temp_df.inputFiles()
        assert temp_df.first()[0] == 3
    assert not Path(urlparse(file_uri).path).parent.exists()
    assert materialized_df.count() == 3

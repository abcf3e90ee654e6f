"""Test the output rows and shuffle count of posting deduplication."""

import pytest
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from garimpo.operators.groups import try_partition_by_key
from garimpo.queries import cleaning
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    run_sql,
    make_sighting,
    write_table,
)

# Synthetic records. Some deliberately violate table constraints (null keys, conflicting duplicates).
EDGE_CASE_RECORDS = [
    make_sighting(1, 3, empresa="Ação"),
    make_sighting(1, 3, empresa="Ação"),
    make_sighting(1, 3, empresa="Ação", url="other"),
    make_sighting(1, 3, empresa="Aca\N{COMBINING TILDE}o"),
    make_sighting(1, 2, empresa="\N{FULLWIDTH LATIN CAPITAL LETTER A}cao"),
    make_sighting(1, None, empresa="Acao"),
    make_sighting(1, 3, empresa="AÇÃO"),
    make_sighting(2, 1, empresa="Ação"),
    make_sighting(3, 1, empresa=None, descricao_vaga="ﬁm"),
    make_sighting(3, 2, empresa=None, descricao_vaga="fim"),
    make_sighting(3, 3, empresa=None, descricao_vaga=None),
    make_sighting(3, 4, empresa=None, descricao_vaga=""),
    make_sighting(3, 5, empresa="", descricao_vaga=None),
    make_sighting(None, None, empresa="Ação"),
    make_sighting(None, None, empresa="Ação"),
]
EDGE_CASE_POSTINGS = [
    (1, 2, "Acao", "python e sql", 4),
    (1, 3, "ACAO", "python e sql", 1),
    (2, 1, "Acao", "python e sql", 1),
    (3, 1, None, "fim", 2),
    (3, 3, None, None, 1),
    (3, 4, None, "", 1),
    (3, 5, "", None, 1),
    (None, None, "Acao", "python e sql", 1),
]
RESULT_COLUMNS = ("run_id", "id", "empresa", "descricao_vaga", "copies")
LARGE_ROW_COUNT = 12_000


def run_deduplication(spark, data_dir, records):
    write_table(data_dir, "bronze_postings", records)
    return cleaning.dedup_ignoring_id(spark, str(data_dir))


def test_deduplication_uses_one_shuffle(spark, as_if_large, awkward_data):
    assert (
        get_physical_plan(cleaning.dedup_ignoring_id(spark, awkward_data)).count(
            "Exchange"
        )
        == 1
    )


def test_handles_nulls_accents_and_duplicate_ids(spark, tmp_path):
    assert_rows_equal(
        run_deduplication(spark, tmp_path, EDGE_CASE_RECORDS).select(*RESULT_COLUMNS),
        EDGE_CASE_POSTINGS,
    )


def test_empty_input_returns_no_postings(spark, tmp_path):
    assert_rows_equal(run_deduplication(spark, tmp_path, []), [])


@pytest.mark.parametrize("heavy", ["run", "text"])
def test_skewed_run_or_text_uses_one_shuffle(spark, tmp_path, heavy):
    def make_record(id):
        run_id, branch = (1, id // 2) if heavy == "run" else (id // 2, 1)
        return make_sighting(run_id, id, empresa=f"{('Ação', 'Acao')[id % 2]} {branch}")

    postings_df = run_deduplication(
        spark, tmp_path, map(make_record, range(LARGE_ROW_COUNT))
    )
    assert get_physical_plan(postings_df).count("Exchange") == 1
    assert_rows_equal(postings_df, run_sql(tmp_path, cleaning.POSTINGS_PER_RUN_SQL))


def test_skewed_posting_is_partially_aggregated_before_shuffle(spark, tmp_path):
    skewed_records = [
        make_sighting(9, id, empresa="Ação") for id in range(LARGE_ROW_COUNT)
    ]
    postings_df = run_deduplication(
        spark, tmp_path, [*EDGE_CASE_RECORDS, *skewed_records, *skewed_records[:10]]
    )
    assert "partial_count" in get_physical_plan(postings_df)
    assert "Window" not in get_physical_plan(postings_df)
    assert_rows_equal(
        postings_df.select(*RESULT_COLUMNS),
        [*EDGE_CASE_POSTINGS, (9, 0, "Acao", "python e sql", LARGE_ROW_COUNT)],
    )
    assert (
        postings_df.schema
        == run_deduplication(spark, tmp_path / "light", EDGE_CASE_RECORDS).schema
    )


def test_partition_by_key_colocates_keys_and_bounds_partition_size(spark):
    df = spark.range(100_000).withColumn("key", col("id") % 500)
    partitioned_df = try_partition_by_key(df, "key").withColumn(
        "task", spark_partition_id()
    )
    max_partition_rows = 100_000 / int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert partitioned_df.select("key", "task").distinct().count() == 500
    assert (
        max(n for _, n in partitioned_df.groupBy("task").count().collect())
        <= max_partition_rows
    )
    assert (
        try_partition_by_key(df.withColumn("key", greatest("key", lit(150))), "key")
        is None
    )

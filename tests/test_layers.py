"""Tests for the cleaning and enrichment jobs and the pipelines that orchestrate the layers."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from garimpo.plans import quality
from garimpo.plans.daily import DailyRefresh
from garimpo.plans.gold import enrich
from garimpo.plans.refresh import LayerBuildError, Refresh
from garimpo.plans.silver import SilverOptions, clean_postings, write_silver
from garimpo.queries import cleaning, layers
from garimpo.queries.extraction import load_crawl
from garimpo.schema import POSTING, POSTING_COLUMNS, SchemaError
from garimpo.sources.batch_table import BatchTable
from garimpo.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    collect_dicts,
    create_df,
    get_physical_plan,
    posting,
    run_sql,
    make_sighting,
    read_table_rows,
    write_table,
)
from tests.uploads import to_csv_text, is_usable, get_latest_uploads, parse_csv_records

TODAY = date(2024, 11, 13)


def test_deduplicates_after_accent_folding_and_before_normalization(spark):
    rows = [
        posting(1, empresa="Ação"),
        posting(1, empresa="Aca\N{COMBINING TILDE}o"),
        posting(1, empresa="AÇÃO"),
        posting(2, empresa="Ação"),
    ]
    silver_df = clean_postings(create_df(spark, rows, POSTING), TODAY)
    assert_rows_equal(
        silver_df.select("id", "empresa"), [(1, "ACAO"), (1, "ACAO"), (2, "ACAO")]
    )


def test_cleaning_options(spark):
    job = dict(
        nome_vaga="ANALISTA DE DADOS JR",
        nivel_experiencia=" ",
        faixa_salario="R$ 3.000,60",
    )
    bronze_df = create_df(spark, [posting(4, **job), posting(3, **job)], POSTING)
    options = SilverOptions(
        roles_in_any_case=True, ignore_id=True, infer_seniority=True, parse_salary=True
    )
    assert clean_postings(bronze_df, TODAY).isEmpty()
    silver_df = clean_postings(bronze_df, TODAY, options)
    assert_rows_equal(
        silver_df.select("id", "nivel_experiencia", "salario"),
        [(3, "Junior/Trainee", 3001)],
    )


def test_jobs_reject_invalid_input_schema(spark, tmp_path):
    bronze_df = create_df(spark, [make_sighting(1, 1)], "bronze_postings")
    with pytest.raises(SchemaError, match="empresa is missing"):
        write_silver(bronze_df.drop("empresa"), str(tmp_path / "silver"))
    with pytest.raises(SchemaError, match="id is string, not bigint"):
        quality.validate(
            bronze_df.withColumn("id", lit("1")), f"{tmp_path}/a", f"{tmp_path}/b"
        )
    assert not list(tmp_path.iterdir())


def test_validation_preserves_valid_records_and_quarantines_invalid_ones(
    spark, tmp_path
):
    valid = make_sighting(1, 1)
    invalid = make_sighting(1, 2, empresa=" ", data_publicacao="Em breve")
    bronze_df = create_df(spark, [valid, valid, invalid, invalid], "bronze_postings")
    quarantine_df = quality.validate(
        bronze_df, str(tmp_path / "passed"), str(tmp_path / "quarantine")
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "passed")), [valid])
    assert_rows_equal(
        quarantine_df, [{**invalid, "problems": ["no_company", "bad_date"]}]
    )


def test_gold_broadcasts_small_aggregates_without_shuffling_postings(spark, small_data):
    plan = get_physical_plan(enrich(read_table(spark, small_data, "silver_archive")))
    postings_plan = plan[: plan.index("FileScan")]
    assert postings_plan.count("BroadcastHashJoin") == 5
    assert "Exchange" not in postings_plan
    assert "Python" not in plan


def compute_gold_with_sql(data_dir, postings):
    """Compute the expected gold rows for one snapshot using the reference silver and gold SQL."""
    write_table(
        data_dir, "bronze_postings", [make_sighting(1, **row) for row in postings]
    )
    folded_rows = run_sql(data_dir, cleaning.FOLDED_RECORDS_SQL)
    write_table(
        data_dir,
        "bronze_postings",
        [make_sighting(hours=12 * 24, **row) for row in folded_rows],
    )
    write_table(data_dir, "silver_archive", run_sql(data_dir, layers.SILVER_SQL))
    return run_sql(
        data_dir, f"SELECT * EXCLUDE (salario, media_salarial) FROM ({layers.GOLD_SQL})"
    )


def test_full_refresh_from_uploads(spark, medium_data, tmp_path):
    uploads = get_latest_uploads(read_table_rows(medium_data, "csv_drops"))
    records = [
        r
        for upload in uploads
        for r in parse_csv_records(upload["csv_text"])
        if is_usable(r)
    ]
    postings = [dict(zip(POSTING_COLUMNS, [int(id), *texts])) for id, *texts in records]
    assert_rows_equal(
        layers.full_refresh(spark, medium_data),
        compute_gold_with_sql(tmp_path, postings),
    )


def test_pages_to_gold_reads_empty_strings_as_null(spark, medium_data, tmp_path):
    extracted_rows = collect_dicts(load_crawl(spark, medium_data).extract())
    postings = [
        {name: value or None for name, value in row.items()} for row in extracted_rows
    ]
    assert_rows_equal(
        layers.pages_to_gold(spark, medium_data),
        compute_gold_with_sql(tmp_path, postings),
    )


def test_rerun_overwrites_layers_and_failure_preserves_downstream_layers(
    spark, tmp_path
):
    def create_uploads_df(*ids):
        csv_text = to_csv_text(posting(id).values() for id in ids)
        return create_df(
            spark, [(1, "vagas.csv", timestamp_at(), csv_text)], "csv_drops"
        )

    refresh = Refresh(spark, str(tmp_path), TODAY)
    refresh.from_uploads(create_uploads_df(1, 2))
    gold_df = refresh.from_uploads(create_uploads_df(3))
    assert_rows_equal(gold_df.select("id", "quantidade_vagas_por_cargo"), [(3, 1)])
    with pytest.raises(LayerBuildError, match="landing"):
        refresh.from_files(str(tmp_path / "absent"))
    assert_rows_equal(spark.read.parquet(refresh.path("gold")).select("id"), [(3,)])


@pytest.fixture
def three_days():
    return [
        make_sighting(1, 1, localizacao="40h semanais"),
        make_sighting(1, 1, localizacao="40h semanais"),
        make_sighting(1, 2, hours=23.99),
        make_sighting(2, 1, hours=24, nome_vaga=None),
        make_sighting(3, 1, hours=96),
    ]


def get_parquet_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def test_daily_refresh_resumes_after_a_crash_and_rebuilds_single_days(
    spark, tmp_path, three_days, monkeypatch
):
    day1, day2, day3 = (timestamp_at(hours).date() for hours in (0, 24, 96))
    bronze_df = create_df(spark, three_days, "bronze_postings")
    job = DailyRefresh(spark, str(tmp_path))
    assert job.build_silver(bronze_df, max_days=1) == [day1]
    mtimes_before = get_parquet_mtimes(tmp_path)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(BatchTable, "add", lambda *_: 1 / 0)
        job.run(bronze_df)
    assert len(get_parquet_mtimes(tmp_path)) > len(mtimes_before)
    assert job.silver.read().count() == 2
    assert job.build_gold() == [day1]

    resumed_job = DailyRefresh(spark, str(tmp_path))
    assert (
        resumed_job.build_silver(bronze_df) == resumed_job.build_gold() == [day2, day3]
    )
    assert resumed_job.build_silver(bronze_df) == resumed_job.build_gold() == []
    expected_report = [
        (day1, 3, 1, 0, 2, 2, 0.5),
        (day2, 1, 0, 1, 0, 0, None),
        (day3, 1, 0, 0, 1, 1, None),
    ]
    assert_rows_equal(resumed_job.reconciliation(), expected_report)
    assert mtimes_before.items() <= get_parquet_mtimes(tmp_path).items()

    mtimes_before = get_parquet_mtimes(tmp_path)
    late_row = make_sighting(4, 1, hours=25)
    corrected_row = make_sighting(3, 1, hours=96, nome_vaga="Motorista")
    reloaded_df = create_df(
        spark, [*three_days[:-1], late_row, corrected_row], "bronze_postings"
    )
    resumed_job.run(reloaded_df, rebuild=[day3])
    expected_report[1:] = [(day2, 2, 0, 1, 1, 1, None), (day3, 1, 0, 1, 0, 0, None)]
    assert_rows_equal(resumed_job.reconciliation(), expected_report)
    assert mtimes_before.items() <= get_parquet_mtimes(tmp_path).items()

"""Test the CLI in-process, using the shared test SparkSession."""

import pytest

from garimpo.cli import main
from garimpo.plans.incremental import CurrentPostings
from garimpo.streaming.layers import SilverStream
from tests.crawl import EXPECTED_ACCEPTED, write_crawl
from tests.support import assert_rows_equal, posting, make_sighting, write_table
from tests.uploads import to_csv_text


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that replaces "@" with the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: spark.read.parquet(f"{tmp_path}/{name}")


def test_per_layer_commands_match_end_to_end_pipelines(run, stored, tmp_path):
    write_crawl(tmp_path)
    crawl_args = "--searches @/searches.parquet --pages @/board_pages.parquet"
    cleaning_args = "--today 2024-11-13 --parse-salary"
    run(f"extract {crawl_args} --output @/extract --rejected @/rejected")
    run("land --files @/extract --output @/landing --quarantine @/widths")
    run("promote --input @/landing --output @/bronze --quarantine @/ids")
    run(f"silver --input @/bronze --output @/silver {cleaning_args}")
    run("gold --input @/silver --output @/gold")

    gold_df = stored("gold")
    summary_df = gold_df.select(
        "data_publicacao", "media_salarial", "quantidade_vagas_por_cargo"
    )
    assert_rows_equal(
        summary_df,
        [("10/11/2024", 5000.0, len(EXPECTED_ACCEPTED))] * len(EXPECTED_ACCEPTED),
    )
    run(f"pages-to-gold {crawl_args} --root @/whole {cleaning_args}")
    assert_rows_equal(stored("whole/gold"), gold_df.collect())
    run(f"refresh --files @/extract/*.csv --root @/again {cleaning_args}")
    assert_rows_equal(stored("again/gold"), gold_df.collect())


def test_commands_process_bronze_input(spark, run, stored, tmp_path, capsys):
    write_table(
        tmp_path / "data",
        "bronze_postings",
        [make_sighting(1, 1), make_sighting(2, 1, empresa="")],
    )
    run("validate --input @/data --output @/passed --quarantine @/refused")
    assert stored("passed").count() == stored("refused").count() == 1

    run("upsert --input @/data --root @/current --batch 7")
    assert CurrentPostings(spark, f"{tmp_path}/current").read().first().sightings == 2

    run("silver --input @/data --output @/silver")
    run("stream silver --input @/data --root @/live")
    assert_rows_equal(
        SilverStream(spark, f"{tmp_path}/live").read(), stored("silver").collect()
    )

    run("query work_mode_share --data @/data --output @/shares")
    assert_rows_equal(stored("shares"), [("Presencial", 2, 1.0)])

    run("catch-up --input @/data --root @/daily")
    assert "2024-11-01" in capsys.readouterr().out


def test_list_prints_queries_with_descriptions(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("gold_table ") for line in lines)
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize(
    "command",
    ["gold --input same --output same/", "stream high-pay-alerts --input a --root b"],
)
def test_rejects_unsafe_or_incomplete_commands(command):
    with pytest.raises(SystemExit, match="2"):
        main(command.split())


def test_refetch_drift_star_and_run_filtered_silver_commands(run, stored, tmp_path):
    write_crawl(tmp_path)
    run(
        "refetch --searches @/searches.parquet --pages @/board_pages.parquet --output @/queue"
    )
    assert stored("queue").count() == 3

    (tmp_path / "in.csv").write_text(to_csv_text([posting("x").values()]))
    run("drift --files file://@/in.csv --output file://@/drift")
    assert_rows_equal(stored("drift").filter("drifts").select("column_name"), [("id",)])

    write_table(tmp_path, "silver_archive", [posting()])
    run("star --input @/silver_archive.parquet --root @/star")
    assert_rows_equal(stored("star/skill_links"), [(1, "python"), (1, "sql")])

    write_table(tmp_path, "bronze_postings", [make_sighting(1, 1), make_sighting(2, 1)])
    run("silver --input @/bronze_postings.parquet --output @/silver --runs 2")
    assert_rows_equal(stored("silver").select("run_id"), [(2,)])

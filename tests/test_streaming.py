"""Test that streams match batch results despite out-of-order data, duplicates, restarts and crashes."""

import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from garimpo.queries import inputs, layers, streams
from garimpo.schema import TABLES
from garimpo.sources.batch_table import BatchTable
from garimpo.sources.replay import read_folder_stream, read_table_stream
from garimpo.sources.tables import read_table
from garimpo.streaming.crawl import CardFetchStream
from garimpo.streaming.demand import DailyDemandStream, SkillWindowStream
from garimpo.streaming.layers import BronzeStream, ExtractStream, SilverStream
from garimpo.streaming.postings import (
    HighPayAlertStream,
    SalaryChangeStream,
    SpellStream,
)
from tests.awkward import generate_bronze_rows
from tests.boards import ALFA, render_listing
from tests.crawl import EXPECTED_MISSING_FIELDS, PAGES, flat
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    create_df,
    get_physical_plan,
    run_sql,
    make_sighting,
    read_table_rows,
    write_table,
)
from tests.uploads import is_usable, get_latest_uploads, parse_csv_records


@pytest.fixture
def deliver(spark, tmp_path):
    """Write rows to the input directory, then resume the job from its checkpoint to process them."""
    input_dir = tmp_path / "inbox"

    def deliver(job, rows):
        write_table(
            input_dir, job.source, rows, f"part-{len(list(input_dir.glob('*')))}"
        )
        return job.catch_up(
            read_folder_stream(spark, str(input_dir), TABLES[job.source])
        )

    return deliver


@pytest.fixture
def deliver_with_a_crash(deliver, monkeypatch):
    """Deliver rows in three batches, injecting a failure after the second batch's first write."""
    original_add = BatchTable.add

    def add_then_fail(*args):
        original_add(*args)
        raise OSError("made-up crash")

    def deliver_with_a_crash(job, rows):
        batch_size = len(rows) // 3
        deliver(job, rows[:batch_size])
        with monkeypatch.context() as patch:
            patch.setattr(BatchTable, "add", add_then_fail)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                deliver(job, rows[batch_size : 2 * batch_size])
        return deliver(job, rows[2 * batch_size :])

    return deliver_with_a_crash


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


@pytest.mark.parametrize(
    ("kind", "definition"),
    [
        (SilverStream, layers.SILVER_SQL),
        (SkillWindowStream, streams.SKILL_WINDOWS_SQL),
        (SpellStream, streams.POSTING_SPELLS_SQL),
        (SalaryChangeStream, streams.SALARY_CHANGES_SQL),
    ],
    ids=["silver", "skill windows", "spells", "salary changes"],
)
def test_bronze_streams_match_sql_after_crash(
    spark, root, deliver_with_a_crash, awkward_data, kind, definition
):
    result_df = deliver_with_a_crash(kind(spark, root), generate_bronze_rows())
    assert_rows_equal(result_df, run_sql(awkward_data, definition))


def test_daily_demand_tracks_late_records(
    spark, root, deliver_with_a_crash, awkward_data
):
    job = DailyDemandStream(spark, root)
    expected = run_sql(awkward_data, streams.DAILY_DEMAND_SQL)
    assert_rows_equal(deliver_with_a_crash(job, generate_bronze_rows()), expected)
    assert job.late.read().count() == sum(row["late"] for row in expected) > 0


def test_high_pay_alerts(spark, root, deliver_with_a_crash, awkward_data):
    job = HighPayAlertStream(
        spark, root, read_table(spark, awkward_data, "silver_archive")
    )
    result_df = deliver_with_a_crash(job, generate_bronze_rows())
    assert_rows_equal(result_df, run_sql(awkward_data, streams.HIGH_PAY_ALERTS_SQL))


def test_late_record_merges_two_sessions(spark, root, deliver):
    job = SpellStream(spark, root)
    assert (
        deliver(
            job, [make_sighting(1, 1, hours=0), make_sighting(3, 1, hours=144)]
        ).count()
        == 2
    )
    assert_rows_equal(
        deliver(job, [make_sighting(2, 1, hours=72)]),
        [("u", timestamp_at(0), timestamp_at(144), 3)],
    )


def test_late_record_backdates_salary_change_event(spark, root, deliver):
    initial_record = make_sighting(1, 1, hours=1, faixa_salario="R$ 1.000")
    late_record, next_record = (
        make_sighting(n, 1, hours=n, faixa_salario="R$ 2.000") for n in (2, 3)
    )
    job = SalaryChangeStream(spark, root)
    assert_rows_equal(
        deliver(job, [initial_record, next_record]),
        [(3, 1, "u", timestamp_at(3), 1000.0, 2000.0)],
    )
    assert_rows_equal(
        deliver(job, [late_record]), [(2, 1, "u", timestamp_at(2), 1000.0, 2000.0)]
    )


def test_previous_salary_state_does_not_expire(spark, root, deliver):
    first, second, third = (
        make_sighting(n, 1, hours=n**5, faixa_salario=f"R$ {n}") for n in (1, 2, 5)
    )
    job = SalaryChangeStream(spark, root)
    deliver(job, [first, second])
    events_df = deliver(job, [third]).select("run_id", "old_salary", "new_salary")
    assert_rows_equal(events_df, [(2, 1.0, 2.0), (5, 2.0, 5.0)])


def test_in_order_salary_does_not_scan_history(spark, root, deliver):
    job = SalaryChangeStream(spark, root)
    deliver(job, [make_sighting(n, 1, hours=n, faixa_salario="R$ 1") for n in (1, 2)])
    for path in Path(job.salaries.path).rglob("*.parquet"):
        path.write_text("made up to be unreadable")
    events_df = deliver(job, [make_sighting(3, 1, hours=3, faixa_salario="R$ 2")])
    assert_rows_equal(events_df, [(3, 1, "u", timestamp_at(3), 1.0, 2.0)])


def test_skill_windows_scan_only_days_near_batch(spark, root, deliver):
    job = SkillWindowStream(spark, root)
    deliver(
        job,
        [
            make_sighting(day, 1, hours=24 * day, descricao_vaga="sql")
            for day in range(100)
        ],
    )
    batch_df = create_df(
        spark, [(timestamp_at(24 * day).date(),) for day in (20, 100)], "day date"
    )
    scanned_df = job._nearby(job.asked.read(), batch_df).select("day")
    assert_rows_equal(
        scanned_df,
        [(timestamp_at(24 * day).date(),) for day in [*range(14, 27), *range(94, 100)]],
    )
    assert "PushedFilters: [In(day" in get_physical_plan(scanned_df)


def test_newer_uploads_replace_older_ones(
    spark, root, deliver_with_a_crash, medium_data
):
    uploads = read_table_rows(medium_data, "csv_drops")
    empty_upload = {
        **uploads[0],
        "drop_id": -1,
        "dropped_at": timestamp_at(1000),
        "csv_text": "",
    }
    uploads = [empty_upload, *random.Random(1).sample(uploads, len(uploads))]
    expected = [
        (upload["file_name"], upload["drop_id"], int(record[0]), *record[1:])
        for upload in get_latest_uploads(uploads)
        for record in filter(is_usable, parse_csv_records(upload["csv_text"]))
    ]
    job = BronzeStream(spark, root)
    assert_rows_equal(deliver_with_a_crash(job, uploads), expected)
    invalid_records = [
        r
        for upload in uploads
        for r in parse_csv_records(upload["csv_text"])
        if not is_usable(r)
    ]
    assert job.quarantine.read().count() == len(invalid_records) > 0


def test_failed_fetch_preserves_last_valid_posting(spark, root, deliver_with_a_crash):
    job = ExtractStream(spark, root)
    result_df = deliver_with_a_crash(job, random.Random(2).sample(PAGES, len(PAGES)))
    expected = [
        (url, n, fetched_at, *flat(n))
        for n, url, *_, fetched_at in PAGES
        if n in (11, 13, 20, 21)
    ]
    assert_rows_equal(result_df, expected)
    assert_rows_equal(
        job.rejected.read().select("page_id", "missing"),
        EXPECTED_MISSING_FIELDS.items(),
    )


def test_card_fetches_match_brute_force(spark, as_if_large, root, deliver_with_a_crash):
    rng = random.Random(4)
    pages = []
    cards = []
    details = []
    urls = [f"https://alfa.example/{n}" for n in (0, 0, 0, 1, 2, 3, 4)]
    for page_id in rng.sample(range(90), 90):
        fetched_at = timestamp_at(
            rng.choice([0, 0.5, 1, 2, 30, 31, 60]), microseconds=rng.choice([0, 0, 1])
        )
        url, page_type = rng.choice(urls), rng.choice(["listing", "detail"])
        links, failed = rng.choices([*urls, None], k=3), rng.random() < 0.1
        pages.append(
            (
                page_id,
                url,
                None if failed else render_listing(ALFA, links),
                ALFA,
                page_type,
                fetched_at,
            )
        )
        if page_type == "listing" and not failed:
            cards += [
                (page_id, position, link, fetched_at)
                for position, link in enumerate(links, 1)
            ]
        elif not failed:
            details.append((url, fetched_at, page_id))

    expected = []
    for *card_key, link, listed_at in cards:
        deadline = listed_at + timedelta(hours=1)
        matches = [
            (ts, id)
            for url, ts, id in details
            if url == link and listed_at <= ts <= deadline
        ]
        fetched_at, id = min(matches, default=(None, None))
        expected.append((*card_key, link, id, fetched_at))
    assert_rows_equal(
        deliver_with_a_crash(CardFetchStream(spark, root), pages), expected
    )


def test_table_is_fully_replayed_in_multiple_micro_batches(spark, root, awkward_data):
    writer = inputs.read_stream(spark, awkward_data, "bronze_postings").writeStream
    query = writer.trigger(availableNow=True).start(
        format="noop", checkpointLocation=root
    )
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert len(batch_sizes) == 3 and sum(batch_sizes) == len(generate_bronze_rows())


def test_partitioned_table_is_streamed_in_place(spark, root, tmp_path):
    df = create_df(
        spark, [make_sighting(n, 1, hours=100 * n) for n in range(4)], "bronze_postings"
    )
    df.write.partitionBy("run_id").parquet(f"{tmp_path}/by-run")
    job = SpellStream(spark, root)
    query = job.start(read_table_stream(spark, f"{tmp_path}/by-run", df.schema, 2))
    query.awaitTermination()
    assert "by-run" in query.lastProgress.sources[0].description
    assert job.read().count() == 4

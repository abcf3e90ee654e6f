"""Test the CSV dialect and the landing and bronze layers. The malformed files are synthetic."""

import random
from pathlib import Path

import pytest

from garimpo.plans import ingestion
from garimpo.plans.drift import schema_drift
from garimpo.queries import layers
from garimpo.schema import POSTING, POSTING_COLUMNS
from garimpo.sources.csv_files import (
    read_file_records,
    read_csv,
    parse_uploads,
    write_csv,
)
from garimpo.sources.folders import IncompleteLayerError
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    create_df,
    read_table_rows,
    write_table,
)
from tests.uploads import to_csv_text, is_usable, get_latest_uploads, parse_csv_records

HEADER = ";".join(POSTING_COLUMNS)
FRAGMENTS = [*';"\n\r \t\\#,é🚀\0', '""', "\r\n", "null", "007"]


def generate_fuzz_rows(num_rows):
    rng = random.Random(5)
    return [
        (n, *("".join(rng.choices(FRAGMENTS, k=rng.randint(0, 4))) for _ in range(9)))
        for n in range(num_rows)
    ]


def test_round_trip_preserves_edge_case_values(spark, tmp_path):
    rows = [*generate_fuzz_rows(1500), (None,) * 10, (1, *["x" * 200_000 + '"\n'] * 9)]
    write_csv(create_df(spark, rows, POSTING).repartition(3), str(tmp_path))
    expected = [(id, *(text or None for text in texts)) for id, *texts in rows]
    assert_rows_equal(read_csv(spark, str(tmp_path)), expected)
    files = list(tmp_path.glob("*.csv"))
    assert len(files) == 3
    assert all(file.read_bytes().startswith(f"{HEADER}\n".encode()) for file in files)


def test_write_overwrites_output_and_read_infers_schema(spark, tmp_path):
    write_csv(create_df(spark, generate_fuzz_rows(5), POSTING), str(tmp_path))
    write_csv(create_df(spark, [(7, *"abcdefghi")], POSTING), str(tmp_path))
    inferred_df = read_csv(spark, str(tmp_path), schema=None)
    assert inferred_df.dtypes[:2] == [("id", "int"), ("nome_vaga", "string")]
    assert_rows_equal(inferred_df, [(7, *"abcdefghi")])


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_parse_uploads_preserves_edge_case_values(spark, ending):
    rows = [
        *generate_fuzz_rows(1000),
        (-1, *["\ufeff", " \uffff", "x" * 200_000 + '"' * 50_000] * 3),
    ]
    uploads_df = create_df(spark, [(to_csv_text(rows, ending),)], "csv_text string")
    expected = [
        (str(id), *(text or None for text in texts), None) for id, *texts in rows
    ]
    assert_rows_equal(parse_uploads(uploads_df), expected)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_read_file_records_preserves_edge_case_values(spark, tmp_path, ending):
    rows = generate_fuzz_rows(1000)
    (tmp_path / "a b+c%.csv").write_bytes(to_csv_text(rows, ending).encode())
    expected = [
        ("a b+c%.csv", str(id), *(text or None for text in texts), None)
        for id, *texts in rows
    ]
    assert_rows_equal(read_file_records(spark, str(tmp_path)), expected)


def test_parse_uploads_handles_truncation_at_any_offset(spark):
    text = to_csv_text(
        [(1, *"abcdefg", 'h;"x"', 'fim "de"\nlinha;'), (2, *"abcdefgh", '"')]
    )
    prefixes = [(n, text[:n]) for n in range(len(text))]
    records = parse_uploads(
        create_df(spark, prefixes, "cut int, csv_text string")
    ).collect()
    actual = [
        (offset, None if malformed else fields)
        for offset, *fields, malformed in records
    ]
    expected = [
        (offset, r if len(r) == 10 else None)
        for offset, prefix in prefixes
        for r in parse_csv_records(prefix)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.fixture(scope="module")
def damaged_data(tmp_path_factory):
    text_fields = ";a;;c;d;e;f;g;h; i "
    ids = ["1", "1", "007", "9" * 18, "9" * 19, "", " 2", "-3", "4.0", '"5\n"', "٦"]
    edge_case_lines = [
        "",
        " ",
        '""',
        HEADER,
        "8;short",
        f"9{text_fields};",
        ";" * 9,
        "#10" + text_fields,
    ]
    malformed_csv = "\n".join(
        ["", HEADER, *(id + text_fields for id in ids), *edge_case_lines]
    )
    uploads = [
        (1, "a.csv", timestamp_at(5), malformed_csv),
        (2, "a.csv", timestamp_at(4), to_csv_text(generate_fuzz_rows(3))),
        (3, "b.csv", timestamp_at(1), to_csv_text(generate_fuzz_rows(3))),
        (4, "b.csv", timestamp_at(1), ""),
        (5, "c.csv", timestamp_at(1), HEADER + "\r\n"),
        (6, "", timestamp_at(1), malformed_csv),
        (7, 'd;"\n.csv', timestamp_at(1), to_csv_text(generate_fuzz_rows(40), "\r\n")),
    ]
    return str(
        Path(
            write_table(tmp_path_factory.mktemp("damaged"), "csv_drops", uploads)
        ).parent
    )


@pytest.fixture(params=["medium_data", "damaged_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_landing_and_bronze_keep_latest_upload_per_file(spark, data_dir):
    uploads = get_latest_uploads(read_table_rows(data_dir, "csv_drops"))
    records = [
        (u["file_name"], record)
        for u in uploads
        for record in parse_csv_records(u["csv_text"])
    ]
    expected_landing = [
        (name, *record) for name, record in records if len(record) == 10
    ]
    expected_bronze = [
        (name, int(record[0]), *record[1:])
        for name, record in records
        if is_usable(record)
    ]
    assert_rows_equal(layers.land_raw(spark, data_dir), expected_landing)
    assert_rows_equal(layers.promote_bronze(spark, data_dir), expected_bronze)


def test_scan_reads_every_upload(spark, data_dir):
    expected = [
        (upload["drop_id"], int(record[0]), *record[1:])
        for upload in read_table_rows(data_dir, "csv_drops")
        for record in filter(is_usable, parse_csv_records(upload["csv_text"]))
    ]
    assert_rows_equal(layers.upload_scan(spark, data_dir), expected)


def test_files_and_uploads_yield_same_valid_and_quarantined_records(
    spark, data_dir, tmp_path
):
    uploads = [
        (f"{u['drop_id']}.csv", u["csv_text"])
        for u in read_table_rows(data_dir, "csv_drops")
    ]
    for name, text in uploads:
        (tmp_path / name).write_bytes(text.encode())
    parsed_uploads_df = parse_uploads(
        create_df(spark, uploads, "file_name string, csv_text string")
    )
    assert_rows_equal(
        read_file_records(spark, tmp_path.as_uri()), parsed_uploads_df.collect()
    )
    valid_rows = [
        (n, int(r[0]), *r[1:])
        for n, text in uploads
        for r in parse_csv_records(text)
        if is_usable(r)
    ]
    assert_rows_equal(ingestion.scan_files(spark, tmp_path.as_uri()), valid_rows)


def test_schema_drift_infers_types_per_file(spark, tmp_path):
    cases = [
        (["1", "-2147483648", "+007", ""], "int"),
        (["1", "2147483648"], "bigint"),
        (["1", "9" * 19], "double"),
        (["1", "-0.5"], "double"),
        (["2024-02-29"], "date"),
        (["2024-02-29", "2024-01-01T23:59", "2024-01-01 00:00:59"], "timestamp"),
        (["TRUE", "false"], "boolean"),
        (["1", "true"], "string"),
        (["1", "2024-01-01"], "string"),
        *(
            ([text], "string")
            for text in ("", " 1", "1\n", "1.", "2023-02-29", "2024-01-01 24:00")
        ),
    ]
    expected = []
    for i, (values, dtype) in enumerate(cases):
        (tmp_path / str(i)).write_text(
            to_csv_text([*([v] * 10 for v in values), ["short"]])
        )
        non_empty_count = sum(map(bool, values))
        expected.append(
            (str(i), "id", non_empty_count, dtype, dtype not in ("int", "bigint"))
        )
        expected += [
            (str(i), c, non_empty_count, dtype, dtype != "string")
            for c in POSTING_COLUMNS[1:]
        ]
    assert_rows_equal(schema_drift(read_file_records(spark, str(tmp_path))), expected)


def test_audit_reports_record_counts_and_duplicate_uploads(spark, data_dir):
    uploads = read_table_rows(data_dir, "csv_drops")
    expected = []
    for upload in uploads:
        text = upload["csv_text"]
        records = parse_csv_records(text)
        num_malformed = sum(len(r) != 10 for r in records)
        num_valid = sum(map(is_usable, records))
        original_id = min(
            other["drop_id"] for other in uploads if other["csv_text"] == text
        )
        expected.append(
            (
                upload["drop_id"],
                upload["file_name"],
                upload in get_latest_uploads(uploads),
            )
            + (
                len(records),
                num_malformed,
                len(records) - num_malformed - num_valid,
                num_valid,
                text.endswith("\n"),
            )
            + (None if original_id == upload["drop_id"] else original_id,)
        )
    assert_rows_equal(layers.drop_audit(spark, data_dir), expected)


def test_every_record_is_routed_to_bronze_or_quarantine(spark, tmp_path):
    records = [(1, *"abcdefghi"), ("x", *"abcdefghi"), (3, "short")]
    (tmp_path / "in.csv").write_text(to_csv_text(records))
    landing_dir, bronze_dir, malformed_dir, invalid_id_dir = (
        str(tmp_path / name) for name in ("l", "b", "widths", "ids")
    )
    for _ in range(2):
        ingestion.write_landing(
            read_file_records(spark, str(tmp_path / "*.csv")),
            landing_dir,
            malformed_dir,
        )
        ingestion.promote_to_bronze(spark, landing_dir, bronze_dir, invalid_id_dir)
    assert_rows_equal(
        ingestion.read_bronze(spark, bronze_dir), [("in.csv", 1, *"abcdefghi")]
    )
    assert_rows_equal(
        spark.read.parquet(invalid_id_dir), [("in.csv", "x", *"abcdefghi")]
    )
    assert_rows_equal(spark.read.parquet(malformed_dir), [("in.csv", "3;short")])
    assert ingestion.read_landed(spark, landing_dir).count() == 2


def test_incomplete_landing_layer_is_not_promoted(spark, tmp_path):
    (tmp_path / "part-0.csv").write_text(HEADER)
    with pytest.raises(IncompleteLayerError):
        ingestion.promote_to_bronze(
            spark, str(tmp_path), str(tmp_path / "bronze"), str(tmp_path / "ids")
        )

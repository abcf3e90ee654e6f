"""Tests for the extraction job, using a synthetic crawl with known expected results."""

import csv
from collections import Counter
from operator import itemgetter

import pytest

from garimpo.plans import extraction
from garimpo.queries import extraction as queries
from garimpo.schema import POSTING_COLUMNS, TEXT_COLUMNS
from garimpo.sources import layouts
from garimpo.sources.pages import parse_postings
from tests.boards import ALFA, BETA, alfa_detail, beta_detail
from tests.crawl import (
    EXPECTED_ACCEPTED,
    EXPECTED_EXTRACTED,
    JOB,
    EXPECTED_MISSING_FIELDS,
    PAGES,
    SEARCHES,
    A,
    B,
    flat,
    write_crawl,
)
from tests.plain_reader import ReferencePageParser
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    create_df,
    get_physical_plan,
    read_table_rows,
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_crawl(tmp_path_factory.mktemp("crawl"))


@pytest.fixture(scope="module")
def crawl(spark, data_dir):
    return queries.load_crawl(spark, data_dir)


def test_listing_cards_resolve_links_to_current_pages(spark, data_dir):
    valid_card = (f"{A}/boa", 11)
    alfa = [
        (f"{A}/quebrada", 12),
        valid_card,
        (None, None),
        (f"{A}/falhou", None),
        valid_card,
    ]
    beta = [(f"{B}/v?n=1&t=a", 20), (f"{B}/v?n=2", 21), (f"{B}/v?n=3", 22)]
    listings = {1: beta, 2: alfa, 7: alfa}
    expected = [
        (s, n, *card)
        for s, cards in listings.items()
        for n, card in enumerate(cards, 1)
    ]
    assert_rows_equal(queries.listing_cards(spark, data_dir), expected)


def test_cards_per_search_reports_status_and_counts(crawl):
    counts = [("ok", 3, 3), ("ok", 5, 3), ("ok", 0, 0), ("no_page", 0, 0)]
    counts += [("no_container", 0, 0), ("no_container", 0, 0), ("ok", 5, 3)]
    expected = [(s[0], s[1], s[3], *count) for s, count in zip(SEARCHES, counts)]
    assert_rows_equal(extraction.cards_per_search(crawl), expected)


@pytest.mark.parametrize(
    ("query", "page_ids"),
    [
        (queries.extract_layout_a, [10, 11, 12, 13]),
        (queries.extract_layout_b, [20, 21, 22]),
    ],
)
def test_extracts_postings_from_detail_pages(spark, data_dir, query, page_ids):
    expected = [
        (n, *EXPECTED_EXTRACTED[n].values(), EXPECTED_MISSING_FIELDS.get(n, []))
        for n in page_ids
    ]
    assert_rows_equal(query(spark, data_dir), expected)


def test_filter_does_not_duplicate_parser_udf(spark, data_dir):
    valid_df = queries.extract_layout_a(spark, data_dir).filter(
        "size(missing) = 0 AND empresa <> ''"
    )
    assert get_physical_plan(valid_df).count("ArrowEvalPython") == 1


def test_individual_extraction_steps(spark, data_dir):
    site_by_page_id = {page[0]: page[3] for page in PAGES}
    assert_rows_equal(
        queries.required_fields(spark, data_dir),
        [
            (
                n,
                site_by_page_id[n],
                n not in EXPECTED_MISSING_FIELDS,
                EXPECTED_MISSING_FIELDS.get(n, []),
            )
            for n in EXPECTED_EXTRACTED
        ],
    )
    assert_rows_equal(
        queries.join_arrays(spark, data_dir),
        [(n, *flat(n)[-2:]) for n in EXPECTED_EXTRACTED],
    )
    assert_rows_equal(
        queries.assemble_description(spark, data_dir),
        [(n, EXPECTED_EXTRACTED[n]["descricao_vaga"]) for n in (20, 21, 22)],
    )
    assert_rows_equal(
        queries.source_defaults(spark, data_dir).filter("page_id < 22"),
        [
            (20, "", "", "", ["nivel_experiencia"]),
            (21, "", "A Combinar", "CLT", list(layouts.BETA.defaults)),
        ],
    )
    assert_rows_equal(
        queries.repeated_elements(spark, data_dir).filter("page_id = 11"),
        [
            (11, name, n, text)
            for name in TEXT_COLUMNS[-2:]
            for n, text in enumerate(JOB[name], 1)
        ],
    )


def test_accepted_cards_are_numbered_by_board_search_and_position(spark, data_dir):
    expected = [(id, *card) for id, card in enumerate(EXPECTED_ACCEPTED, 1)]
    assert_rows_equal(queries.sequential_id(spark, data_dir), expected)


def test_unions_postings_from_both_boards(spark, data_dir):
    expected = [(*card, *flat(page_id)) for *card, page_id in EXPECTED_ACCEPTED]
    assert_rows_equal(queries.union_sources(spark, data_dir), expected)


def test_rejected_cards_have_a_reason(crawl):
    rejections = [
        (1, f"{A}/quebrada", 12, "missing_fields", EXPECTED_MISSING_FIELDS[12]),
        (3, None, None, "no_link", []),
        (4, f"{A}/falhou", None, "no_page", []),
    ]
    expected = [
        (search_id, *rejection) for search_id in (2, 7) for rejection in rejections
    ]
    expected.append(
        (1, 3, f"{B}/v?n=3", 22, "missing_fields", EXPECTED_MISSING_FIELDS[22])
    )
    assert_rows_equal(crawl.rejected_cards(), expected)


def test_refetch_queue_prioritizes_most_referenced_urls(spark, data_dir):
    expected = [
        (f"{A}/falhou", 1, 2, 2, "no_page", 1, timestamp_at(1)),
        (f"{A}/quebrada", 2, 2, 2, "missing_fields", 2, timestamp_at(3, seconds=1)),
        (f"{B}/v?n=3", 3, 1, 1, "missing_fields", 1, timestamp_at(1)),
    ]
    assert_rows_equal(queries.refetch_queue(spark, data_dir), expected)


def test_large_crawl_is_parsed_without_join_or_hash_shuffle(
    spark, as_if_large, data_dir
):
    crawl = queries.load_crawl(spark, data_dir)
    plan = get_physical_plan(crawl._parsed_details())
    assert "Join" not in plan and "hashpartitioning" not in plan
    assert "descricao_vaga" not in get_physical_plan(crawl.rejected_cards())
    assert crawl.rejected_cards().count() == 7


@pytest.mark.parametrize("large", [False, True])
def test_extracts_pages_with_mislabeled_kind_or_site(request, spark, large):
    if large:
        request.getfixturevalue("as_if_large")
    wrong_labels = {1: (ALFA, "detail"), 11: (BETA, "detail"), 20: (BETA, "listing")}
    pages = [
        (*page[:3], *wrong_labels.get(page[0], page[3:5]), page[5]) for page in PAGES
    ]
    crawl = extraction.Crawl(
        create_df(spark, SEARCHES, "searches"), create_df(spark, pages, "board_pages")
    )
    assert_rows_equal(
        crawl.extract(),
        [(n, *flat(card[3])) for n, card in enumerate(EXPECTED_ACCEPTED, 1)],
    )


def test_both_layouts_handle_svg_and_misnested_tags(spark):
    job = {**JOB, "descricao_vaga": ["x"]}
    pages = [
        (site, render(job).replace("<p>x</p>", markup))
        for site, render in [(ALFA, alfa_detail), (BETA, beta_detail)]
        for markup in (
            "<svg/><p>um dois</p><p>tres</p>",
            "<b><p>um</b> dois</p><p>tres</p>",
        )
    ]
    postings_df = parse_postings(create_df(spark, pages, "site string, html string"))
    expected = [
        (["um dois", "tres"],),
        (["Descrição:", "um dois", "tres", "Requisitos:"],),
    ]
    assert_rows_equal(postings_df.select("descricao_vaga"), expected * 2)


def test_totals_cover_every_search_and_board(crawl):
    expected = [(ALFA, 2, 2, 3, 1), (ALFA, 7, 2, 3, 1), (ALFA, None, 4, 6, 1)]
    expected += [(ALFA, n, 0, 0, 0) for n in (3, 4, 5)]
    expected += [(BETA, n, 2, 1, 2) for n in (1, None)]
    expected += [("gama.example", n, 0, 0, 0) for n in (6, None)]
    assert_rows_equal(extraction.extraction_totals(crawl), expected)


def test_selector_health(spark, data_dir):
    day = timestamp_at().date()
    expected = [
        (ALFA, day, name, 3, 1, 1 / 3, 0) for name in EXPECTED_MISSING_FIELDS[12]
    ]
    expected += [(BETA, day, "descricao_vaga", 3, 1, 1 / 3, 1)]
    assert_rows_equal(queries.selector_health(spark, data_dir), expected)


def test_extract_is_written_as_csv_and_overwritten_on_rerun(
    spark, as_if_large, data_dir, tmp_path
):
    crawl = queries.load_crawl(spark, data_dir)
    for _ in range(2):
        extract_df = extraction.write_extract(
            crawl, f"{tmp_path}/extract", f"{tmp_path}/rejected"
        )
    expected = [(n, *flat(card[3])) for n, card in enumerate(EXPECTED_ACCEPTED, 1)]
    assert_rows_equal(extract_df, expected)

    written_rows = []
    for path in (tmp_path / "extract").glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            header, *records = csv.reader(file, delimiter=";")
        assert tuple(header) == POSTING_COLUMNS
        written_rows += [(int(id), *texts) for id, *texts in records]
    assert sorted(written_rows) == expected
    assert spark.read.parquet(str(tmp_path / "rejected")).count() == 7


@pytest.mark.parametrize(
    ("query", "site"),
    [(queries.extract_layout_a, ALFA), (queries.extract_layout_b, BETA)],
)
def test_sample_detail_pages_match_reference_parser(spark, large_data, query, site):
    expected = [
        {"page_id": page["page_id"], **ReferencePageParser(page).posting()}
        for page in read_table_rows(large_data, "board_pages")
        if page["html"] and (page["site"], page["kind"]) == (site, "detail")
    ]
    assert_rows_equal(query(spark, large_data), expected)


def test_sample_listing_pages_match_reference_parser(spark, large_data):
    pages = sorted(
        read_table_rows(large_data, "board_pages"),
        key=itemgetter("fetched_at", "page_id"),
    )
    latest_by_url = {page["url"]: page for page in pages if page["html"] is not None}
    expected = [
        (
            search["search_id"],
            position,
            link,
            latest_by_url.get(link, {}).get("page_id"),
        )
        for search in read_table_rows(large_data, "searches")
        if search["url_base"] in latest_by_url
        for position, link in enumerate(
            ReferencePageParser(latest_by_url[search["url_base"]]).links(), 1
        )
    ]
    assert_rows_equal(queries.listing_cards(spark, large_data), expected)


def test_every_sample_card_is_either_extracted_or_rejected(spark, medium_data):
    crawl = queries.load_crawl(spark, medium_data)
    ids = sorted(row.id for row in crawl.extract().dropna().collect())
    reason_counts = Counter(row.reason for row in crawl.rejected_cards().collect())
    assert ids == list(range(1, crawl.cards().count() - reason_counts.total() + 1))
    assert set(reason_counts) == {"no_link", "no_page", "missing_fields"}

"""Test that Python memory usage does not grow with the page count, using synthetic pages."""

import mmap
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, rpad

from garimpo.functions import markup
from garimpo.queries import extraction as queries
from garimpo.queries import streams
from garimpo.sources.pages import extract_fields
from tests.boards import ALFA, alfa_detail, render_listing
from tests.crawl import JOB, A, write_crawl
from tests.support import timestamp_at, write_table

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
PAGES, ITEMS = 4000, 20


@pytest.fixture
def objects_held(monkeypatch, tmp_path):
    """Return a callable giving the peak growth in Python objects since any task's first page."""
    parse = markup.parse
    log_path = tmp_path / "held"
    baseline = {}

    def instrumented_parse(html):
        allocated_blocks = sys.getallocatedblocks()
        with log_path.open("a") as log_file:
            log_file.write(
                f"{allocated_blocks - baseline.setdefault('held', allocated_blocks)}\n"
            )
        return parse(html)

    monkeypatch.setattr(markup, "parse", instrumented_parse)
    return lambda: max(map(int, log_path.read_text().split()))


@pytest.fixture
def result_bytes_held(monkeypatch, tmp_path):
    """Return a callable giving the peak growth in Arrow memory since any task's first page."""
    parse = markup.parse
    log_path = tmp_path / "bytes"
    baseline = {}

    def instrumented_parse(html):
        allocated_bytes = pa.total_allocated_bytes()
        with log_path.open("a") as log_file:
            log_file.write(
                f"{allocated_bytes - baseline.setdefault('held', allocated_bytes)}\n"
            )
        return parse(html)

    monkeypatch.setattr(markup, "parse", instrumented_parse)
    return lambda: max(map(int, log_path.read_text().split()))


@pytest.fixture
def largest_batch(spark):
    """Yield a callable giving the session's maximum Arrow batch size in bytes for large pages."""

    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    pages_df = spark.range(400, numPartitions=1).select(rpad("id", 100_000, "x"))
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    yield lambda: max(pages_df.mapInArrow(get_batch_sizes, "size long").collect()).size
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)


def test_listing_links_do_not_accumulate_in_memory(spark, tmp_path, objects_held):
    html = render_listing(ALFA, [f"/vaga{n}" for n in range(ITEMS)])
    urls = [*enumerate(f"{A}/busca{n}" for n in range(PAGES))]
    write_table(
        tmp_path, "searches", [(n, ALFA, 1, "Analista", url) for n, url in urls]
    )
    write_table(
        tmp_path,
        "board_pages",
        [(*page, html, ALFA, "listing", timestamp_at()) for page in urls],
    )
    assert queries.listing_cards(spark, str(tmp_path)).count() == PAGES * ITEMS
    assert objects_held() < PAGES * ITEMS / 4


@pytest.mark.parametrize(("chosen", "megabytes"), [(None, 8), ("16m", 16)])
def test_crawl_uses_small_arrow_batches_unless_overridden(
    spark, tmp_path, largest_batch, chosen, megabytes
):
    if chosen:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, chosen)
    queries.load_crawl(spark, write_crawl(tmp_path)).listings()
    assert largest_batch() == pytest.approx(megabytes << 20, rel=0.05)


def test_detail_page_items_do_not_accumulate_in_memory(
    spark, tmp_path, objects_held, largest_batch
):
    benefits = [f"Vale {n}" for n in range(ITEMS)]
    html = alfa_detail({**JOB, "beneficios": benefits, "descricao_vaga": []})
    pages = [
        (n, f"{A}/vaga{n}", html, ALFA, "detail", timestamp_at()) for n in range(PAGES)
    ]
    write_table(tmp_path, "board_pages", pages)
    assert queries.repeated_elements(spark, str(tmp_path)).count() == PAGES * ITEMS
    assert objects_held() < PAGES * ITEMS / 4
    assert largest_batch() < 9 << 20


def test_results_are_flushed_before_input_batch_ends(
    spark, tmp_path, result_bytes_held
):
    texts = [f"Texto {n} " + "x" * 2000 for n in range(PAGES)]
    details = [
        alfa_detail({**JOB, "beneficios": [], "descricao_vaga": [text]})
        for text in texts
    ]
    pages = [
        (n, f"{A}/vaga{n}", html, ALFA, "detail", timestamp_at())
        for n, html in enumerate(details)
    ]
    write_table(tmp_path, "board_pages", pages)
    actual = queries.repeated_elements(spark, str(tmp_path)).collect()
    assert sorted(actual) == [
        (n, "descricao_vaga", 1, text) for n, text in enumerate(texts)
    ]
    assert result_bytes_held() < 1 << 20


def test_freed_memory_is_released_to_os_between_batches(spark, tmp_path, monkeypatch):
    parse = markup.parse
    log_path = tmp_path / "resident"
    live_blocks = []

    def instrumented_parse(html):
        if not live_blocks:
            # Free 100 MB between live blocks to simulate heap fragmentation during a long scan.
            live_blocks.extend([str(n).ljust(50_000) for n in range(2000)][::-100])
        with log_path.open("a") as log_file:
            log_file.write(Path("/proc/self/statm").read_text().split()[1] + "\n")
        return parse(html)

    monkeypatch.setattr(markup, "parse", instrumented_parse)
    columns = {"site": lit(ALFA), "html": lit(alfa_detail(JOB).ljust(100_000))}
    pages_df = spark.range(100, numPartitions=1).withColumns(columns)
    assert len(extract_fields(pages_df).collect()) == 100
    initial_rss_pages, *_, final_rss_pages = map(int, log_path.read_text().split())
    assert (initial_rss_pages - final_rss_pages) * mmap.PAGESIZE > 50 << 20


def test_listing_stream_uses_small_arrow_batches(spark, tmp_path, largest_batch):
    page = (
        1,
        f"{A}/busca",
        render_listing(ALFA, ["/vaga1"]),
        ALFA,
        "listing",
        timestamp_at(),
    )
    write_table(tmp_path, "board_pages", [page])
    assert streams.stream_card_fetches(spark, str(tmp_path)).count() == 1
    assert largest_batch() < 9 << 20

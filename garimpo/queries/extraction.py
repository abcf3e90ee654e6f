"""Queries that extract postings from stored pages, covering the full job and each of its steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, flatten, posexplode, size

from garimpo.plans import extraction
from garimpo.queries import inputs
from garimpo.schema import TEXT_COLUMNS
from garimpo.sources import pages
from garimpo.sources.layouts import ALFA, BETA, LAYOUTS, Layout
from garimpo.sources.tables import read_table, repartition_documents, write_parquet
from garimpo.sources.workspace import new_shared_path


def load_crawl(spark: SparkSession, data_dir: str) -> extraction.Crawl:
    """Load the searches and pages from a data directory."""
    return extraction.Crawl(
        read_table(spark, data_dir, "searches"), inputs.pages(spark, data_dir)
    )


def _read_detail_pages(
    spark: SparkSession, data_dir: str, *layouts: Layout
) -> DataFrame:
    detail_pages = pages.detail_pages(inputs.pages(spark, data_dir), layouts)
    return repartition_documents(detail_pages.select("page_id", "site", "html"))


def search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search with its latest stored results page, if any."""
    result_pages = load_crawl(spark, data_dir).search_pages()
    return result_pages.select("search_id", "site", "nome", "url_base", "page_id")


SEARCH_PAGES_SQL = """
    SELECT search_id, site, nome, url_base, (
        SELECT page_id FROM board_pages WHERE url = url_base AND html IS NOT NULL
        ORDER BY fetched_at DESC, page_id DESC LIMIT 1) AS page_id
    FROM searches"""


def listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's job cards in page order, joined to their detail pages."""
    return load_crawl(spark, data_dir).cards().select(*extraction.CARD_COLUMNS)


def cards_per_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cards per search, distinguishing empty results from missing or unparseable pages."""
    return extraction.cards_per_search(load_crawl(spark, data_dir))


def extract_layout_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a posting from each stored `ALFA` detail page."""
    return pages.parse_postings(_read_detail_pages(spark, data_dir, ALFA)).drop("site")


def extract_layout_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a posting from each stored `BETA` detail page, applying that board's defaults."""
    return pages.parse_postings(_read_detail_pages(spark, data_dir, BETA)).drop("site")


def repeated_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each detail page's benefits and description paragraphs, numbered in page order."""
    extracted = pages.extract_fields(_read_detail_pages(spark, data_dir, *LAYOUTS))
    return (
        extracted.withColumn("descricao_vaga", flatten("sections"))
        .unpivot("page_id", ["beneficios", "descricao_vaga"], "field", "items")
        .select("page_id", "field", posexplode("items").alias("position", "text"))
        .withColumn("position", col("position") + 1)
    )


def required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each detail page has all required fields, and list any that are missing."""
    postings = pages.parse_postings(_read_detail_pages(spark, data_dir, *LAYOUTS))
    return postings.select(
        "page_id", "site", (size("missing") == 0).alias("accepted"), "missing"
    )


def source_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the optional `BETA` fields and list those that were filled with defaults."""
    optional_fields = list(BETA.defaults)
    extracted = pages.extract_fields(_read_detail_pages(spark, data_dir, BETA))
    flagged = extracted.withColumn("defaulted", pages.missing_fields(optional_fields))
    return pages.apply_defaults(flagged).select(
        "page_id", *optional_fields, "defaulted"
    )


def assemble_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each `BETA` description from its two titled sections."""
    extracted = pages.extract_fields(_read_detail_pages(spark, data_dir, BETA))
    return extracted.select(
        "page_id", pages.assemble_description().alias("descricao_vaga")
    )


def join_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each detail page's benefit and paragraph arrays into strings for CSV output."""
    postings = pages.parse_postings(_read_detail_pages(spark, data_dir, *LAYOUTS))
    return pages.concat_array_columns(postings).select(
        "page_id", "beneficios", "descricao_vaga"
    )


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the postings from all searches on both boards, keeping duplicates."""
    postings = load_crawl(spark, data_dir).postings()
    return postings.select("site", "search_id", "card_pos", *TEXT_COLUMNS)


def sequential_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign IDs 1..N to accepted cards, ordered by board, search and card position."""
    numbered_cards = load_crawl(spark, data_dir).numbered_cards()
    return numbered_cards.select("id", "site", "search_id", "card_pos", "page_id")


def extract_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extraction job: write the ten-column CSV extract and quarantine rejected cards."""
    root = new_shared_path(spark, "extraction")
    crawl = load_crawl(spark, data_dir)
    return extraction.write_extract(crawl, f"{root}/extract", f"{root}/rejected")


def rejected_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected cards with their rejection reasons, to guide refetches and selector fixes."""
    return load_crawl(spark, data_dir).rejected_cards()


def refetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the URLs that the scraper should refetch, highest priority first."""
    queue = extraction.refetch_queue(load_crawl(spark, data_dir))
    return write_parquet(queue, new_shared_path(spark, "refetch-queue"))


def extraction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count extracted postings and rejected cards per search and per board."""
    return extraction.extraction_totals(load_crawl(spark, data_dir))


def selector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each required field is missing, per board and day."""
    return extraction.selector_health(
        repartition_documents(inputs.pages(spark, data_dir))
    )

"""The extraction job: from searches to their cards, to detail pages, to the raw extract."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from garimpo.functions.dates import utc_day
from garimpo.operators.lookup import Lookup, join_lookup
from garimpo.operators.ordered import number_rows
from garimpo.operators.ranking import latest
from garimpo.schema import FETCH_ORDER, POSTING_COLUMNS
from garimpo.sources.csv_files import write_csv
from garimpo.sources.layouts import LAYOUTS, Layout
from garimpo.sources.pages import (
    card_links,
    detail_pages,
    filter_successful_fetches,
    concat_array_columns,
    parse_postings,
)
from garimpo.sources.tables import (
    repartition_documents,
    configure_arrow_batch_size,
    write_parquet,
)
from garimpo.sources.workspace import checkpoint

CARD_COLUMNS = ("search_id", "card_pos", "url", "page_id")
_CARD_ORDER = ("site_rank", "search_id", "card_pos")
_PARSE_KEY = ("page_id", "site")


@dataclass
class Crawl:
    """The configured searches together with the pages stored for them.

    Every step works on URLs and page ids. A page is parsed once, in the task that scans it,
    regardless of how many searches or cards reference it. Shared intermediate results are
    checkpointed on first use.
    """

    searches: DataFrame
    pages: DataFrame
    layouts: Sequence[Layout] = LAYOUTS

    def search_pages(self) -> DataFrame:
        """Return each search with its latest listing's `page_id`, or null if none is stored."""
        searches = self.searches.withColumnRenamed("url_base", "url")
        return join_lookup(searches, self._current_pages, ["url"]).withColumnRenamed(
            "url", "url_base"
        )

    def listings(self) -> DataFrame:
        """Return `search_pages` with card `links`, which are null if the page has no card list."""
        return join_lookup(self.search_pages(), self._links, _PARSE_KEY)

    def cards(self) -> DataFrame:
        """Return one row per search and card, with the card's `url` and that URL's latest page."""
        cards = self.listings().select(
            "site",
            "site_rank",
            "search_id",
            posexplode("links").alias("card_pos", "url"),
        )
        numbered = cards.withColumn("card_pos", col("card_pos") + 1)
        return join_lookup(numbered, self._current_pages, ["url"])

    def checked_cards(self) -> DataFrame:
        """Return `cards` with `missing` required fields and a rejection `reason`, null if valid."""
        reason = (
            when(isnull("url"), "no_link")
            .when(isnull("page_id"), "no_page")
            .when(size("missing") > 0, "missing_fields")
        )
        return join_lookup(self._cards, self._verdicts, _PARSE_KEY).withColumns(
            {"reason": reason, "missing": coalesce("missing", array())}
        )

    def rejected_cards(self) -> DataFrame:
        """Return the cards that yield no posting, with the rejection reason."""
        rejected = self.checked_cards().filter(isnotnull("reason"))
        return rejected.select(*CARD_COLUMNS, "reason", "missing")

    def accepted_cards(self) -> DataFrame:
        """Return the cards whose page has every required field."""
        return (
            self.checked_cards()
            .filter(isnull("reason"))
            .select(*_CARD_ORDER, *_PARSE_KEY)
        )

    def numbered_cards(self) -> DataFrame:
        """Return the accepted cards with an `id` from 1, ordered by board, search and position."""
        return number_rows(self.accepted_cards(), _CARD_ORDER)

    def postings(self) -> DataFrame:
        """Return the accepted cards of all boards and searches, joined to their parsed postings."""
        return self._with_posting(self.accepted_cards)

    def extract(self) -> DataFrame:
        """Build the ten-column raw extract. Cards are numbered first to avoid sorting the text."""
        return self._with_posting(self.numbered_cards).select(*POSTING_COLUMNS)

    def _with_posting(self, get_cards: Callable[[], DataFrame]) -> DataFrame:
        """Join postings to cards, parsing before `get_cards` runs so that it reuses the result."""
        postings = self._postings
        self._verdicts = postings.part(postings.table.select(*_PARSE_KEY, "missing"))
        return concat_array_columns(
            join_lookup(get_cards(), postings, _PARSE_KEY, "inner")
        ).drop("missing")

    @cached_property
    def _current_pages(self) -> Lookup:
        stored_as = struct("site", "kind").alias("stored_as")
        stored_pages = self.pages.filter(isnotnull("html")).select(
            "url", stored_as, *FETCH_ORDER
        )
        return Lookup.of(latest(stored_pages, ["url"], FETCH_ORDER).drop("fetched_at"))

    @cached_property
    def _links(self) -> Lookup:
        configure_arrow_batch_size(self.pages.sparkSession)
        listings = self._pages_for(self.search_pages(), "listing")
        return Lookup.of(
            listings.select(*_PARSE_KEY, card_links(self.layouts).alias("links"))
        )

    @cached_property
    def _cards(self) -> DataFrame:
        return checkpoint(self.cards())

    @cached_property
    def _postings(self) -> Lookup:
        return Lookup.of(self._parsed_details())

    @cached_property
    def _verdicts(self) -> Lookup:
        return Lookup.of(self._parsed_details().select(*_PARSE_KEY, "missing"))

    def _parsed_details(self) -> DataFrame:
        return parse_postings(
            self._pages_for(self._cards, "detail").drop("url"), self.layouts
        )

    def _pages_for(self, page_refs: DataFrame, kind: str) -> DataFrame:
        """Return a superset of the pages in `page_refs`, each with the board whose layout applies.

        If there are too many ids to broadcast, all pages of that kind are selected under their own
        board, because parsing a superseded fetch costs less than shuffling HTML. Only the rare
        page that is referenced as another kind or for another board is then looked up by id.
        """
        required_ids = Lookup.of(
            page_refs.select(*_PARSE_KEY, "stored_as").dropna().distinct()
        )
        stored_pages = repartition_documents(
            self.pages.select(*_PARSE_KEY, "kind", "url", "html")
        )
        columns = *_PARSE_KEY, "url", "html"

        def select_by_id(ids: Lookup) -> DataFrame:
            return join_lookup(
                stored_pages.drop("site"), ids, ["page_id"], "inner"
            ).select(*columns)

        if required_ids.fits:
            return select_by_id(required_ids)
        on_known_board = col("site").isin([layout.site for layout in self.layouts])
        matching_pages = (
            filter_successful_fetches(stored_pages, kind)
            .filter(on_known_board)
            .select(*columns)
        )
        referenced_as = struct("site", lit(kind).alias("kind"))
        mismatched = Lookup.of(
            required_ids.table.filter(col("stored_as") != referenced_as)
        )
        return (
            matching_pages.union(select_by_id(mismatched))
            if mismatched.size
            else matching_pages
        )


def write_extract(crawl: Crawl, extract_path: str, rejected_path: str) -> DataFrame:
    """Overwrite the CSV extract and the Parquet table of rejected cards; return the extract."""
    write_parquet(crawl.rejected_cards(), rejected_path)
    extract = crawl.extract()
    write_csv(extract, extract_path)
    return extract


def refetch_queue(crawl: Crawl) -> DataFrame:
    """Return the URLs of rejected cards, ranked by the number of searches that reference them."""
    rejected = crawl.rejected_cards().filter(isnotnull("url"))
    pending_urls = rejected.groupBy("url", "reason").agg(
        count_distinct("search_id").alias("searches"), count("*").alias("cards")
    )
    attempts = crawl.pages.groupBy("url").agg(
        count("*").alias("fetches"), F.max("fetched_at").alias("last_fetched_at")
    )
    queue = pending_urls.join(attempts, "url", "left").fillna({"fetches": 0})
    ranked = number_rows(
        queue.withColumn("order", -col("searches")), ["order", "url"], "rank"
    )
    return ranked.select(
        "url", "rank", "searches", "cards", "reason", "fetches", "last_fetched_at"
    )


def cards_per_search(crawl: Crawl) -> DataFrame:
    """Count the cards found by each search, with a `status` that explains a count of zero."""
    links = coalesce("links", array())
    status = when(isnull("page_id"), "no_page").when(isnull("links"), "no_container")
    return crawl.listings().select(
        "search_id",
        "site",
        "nome",
        status.otherwise("ok").alias("status"),
        size(links).cast("long").alias("cards"),
        size(array_distinct(array_compact(links))).cast("long").alias("distinct_urls"),
    )


def extraction_totals(crawl: Crawl) -> DataFrame:
    """Count extracted, rejected and distinct postings per search and per board (null search id)."""
    cards = crawl.checked_cards().select(
        "site", "search_id", "url", isnull("reason").alias("ok")
    )
    all_searches = crawl.searches.select("site", "search_id")
    return (
        cards.unionByName(all_searches, allowMissingColumns=True)
        .groupingSets([["site", "search_id"], ["site"]], "site", "search_id")
        .agg(
            count_if("ok").alias("extracted"),
            count_if(~col("ok")).alias("rejected"),
            count_distinct(when(col("ok"), col("url"))).alias("distinct_postings"),
        )
    )


def selector_health(pages: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Report each required field's missing rate per board and day, to detect layout changes."""
    details = detail_pages(pages, layouts).withColumn("day", utc_day("fetched_at"))
    # Pre-aggregate to one row per combination of missing fields, so the window below stays small.
    missing_counts = (
        parse_postings(details, layouts).groupBy("site", "day", "missing").count()
    )
    sole_cause_count = when(size("missing") == 1, col("count")).otherwise(0)
    return (
        missing_counts.withColumn(
            "pages", F.sum("count").over(Window.partitionBy("site", "day"))
        )
        .withColumn("field", explode("missing"))
        .groupBy("site", "day", "field", "pages")
        .agg(
            F.sum("count").alias("missing_pages"),
            (F.sum("count") / col("pages")).alias("missing_share"),
            F.sum(sole_cause_count).alias("sole_cause"),
        )
    )

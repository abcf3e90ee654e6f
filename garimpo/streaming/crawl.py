"""Crawl monitoring over a stream of fetched pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    struct,
    unix_micros,
    when,
)

from garimpo.functions.dates import hours_between
from garimpo.operators.ordered import OrderedGroups
from garimpo.schema import FETCH_ORDER
from garimpo.sources.pages import card_links
from garimpo.sources.tables import configure_arrow_batch_size
from garimpo.sources.workspace import checkpoint
from garimpo.streaming.job import StreamJob, get_time_bounds

_CARD_COLUMNS = ("listing_id", "card_pos", "url", "listed_at")


class CardFetchStream(StreamJob):
    """Match each listing card to the first fetch of its detail page within `hours`.

    Either side may arrive first and arbitrarily late, which rules out a watermarked stream-stream
    join. Both sides are stored instead, and each batch reads only rows near its own time range.
    """

    source = "board_pages"

    def __init__(self, spark: SparkSession, root: str, hours: int = 1):
        super().__init__(spark, root)
        self.hours = hours
        self.details = self.table(
            "details", "url string, fetched_at timestamp, page_id bigint"
        )
        self.cards = self.table(
            "cards",
            "listing_id bigint, card_pos int, url string, listed_at timestamp, "
            "detail struct<fetched_at: timestamp, page_id: bigint>",
            lambda df: df.groupBy(*_CARD_COLUMNS).agg(F.min("detail").alias("detail")),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        configure_arrow_batch_size(stream.sparkSession)
        return (
            stream.filter(isnotnull("html"))
            .withColumn("html", when(col("kind") == "listing", col("html")))
            .select("kind", "url", *FETCH_ORDER, card_links().alias("links"))
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        pages = checkpoint(batch)
        bounds = get_time_bounds(pages, "fetched_at", self.hours)
        new_details = pages.filter(col("kind") == "detail").select("url", *FETCH_ORDER)
        new_cards = (
            pages.select("page_id", posexplode("links"), "fetched_at")
            .toDF(*_CARD_COLUMNS)
            .withColumns({"card_pos": col("card_pos") + 1, "is_new": lit(True)})
        )
        old_details = self.details.read(before=batch_id).filter(
            col("fetched_at").between(*bounds)
        )
        old_cards = self.cards.read(before=batch_id).filter(
            col("listed_at").between(*bounds)
        )
        matched = self._with_next_fetch(
            new_cards.unionByName(old_cards, allowMissingColumns=True),
            new_details.unionByName(old_details),
        )
        has_better_match = ~least("detail", "next_fetch").eqNullSafe(col("detail"))
        changed = matched.filter(col("is_new") | has_better_match)
        self.details.add(batch_id, new_details)
        self.cards.add(batch_id, changed.withColumn("detail", col("next_fetch")))

    def read(self) -> DataFrame:
        return self.cards.read().select(
            "listing_id",
            "card_pos",
            "url",
            col("detail.page_id").alias("detail_id"),
            col("detail.fetched_at").alias("detail_fetched_at"),
        )

    def _with_next_fetch(self, cards: DataFrame, details: DataFrame) -> DataFrame:
        """As-of join cards to their next fetch by scanning the union per URL in reverse time order.

        This avoids a many-to-many row explosion for postings that are listed and fetched often.
        """
        fetches = details.select("url", struct(*FETCH_ORDER).alias("fetch"))
        sort_keys = {
            "time_back": -unix_micros(coalesce("listed_at", "fetch.fetched_at")),
            "is_card": isnull("fetch"),
            "page_back": bitwise_not("fetch.page_id"),
        }
        timeline = cards.unionByName(fetches, allowMissingColumns=True).withColumns(
            sort_keys
        )
        in_window = hours_between("listed_at", "next_fetch.fetched_at") <= self.hours
        return (
            OrderedGroups.of(timeline, ["url"], [*sort_keys, "listing_id", "card_pos"])
            .with_previous("next_fetch", col("fetch"))
            .rows.filter("is_card")
            .select(
                *cards.columns, when(in_window, col("next_fetch")).alias("next_fetch")
            )
        )

"""Extract card links and postings from stored HTML pages. This module does not fetch pages.

Each page is parsed once, in an Arrow batch. Defaults, description assembly and required-field
validation are Spark expressions over the extracted values.
"""

import ctypes
import re
import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    concat,
    flatten,
    isnull,
    lit,
    size,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from garimpo.functions import markup
from garimpo.schema import TEXT_COLUMNS
from garimpo.sources import layouts as layout_types
from garimpo.sources.layouts import LAYOUTS, Layout
from garimpo.sources.tables import configure_arrow_batch_size

# Pickle both modules by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(layout_types)

SINGLE_FIELDS = TEXT_COLUMNS[:7]
_SELECTED_FIELD_TYPES = {
    **dict.fromkeys(SINGLE_FIELDS, "string"),
    "beneficios": "array<string>",
    "headings": "array<string>",
    "sections": "array<array<string>>",
}
_PAGES_PER_SLICE = 128


def _apply_page_udf(parse_fn: Callable, schema: str, *columns: str) -> Column:
    """Apply `parse_fn` to each row's `columns` in an Arrow UDF.

    Pages and results use several times more memory as Python objects, so only the current page
    is converted from Arrow, and results are yielded to Spark in small slices.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(schema))

    @arrow_udf(schema)
    def read_pages(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        libc = ctypes.CDLL(None) if sys.platform == "linux" else None
        for batch in batches:
            # Batches are allocated outside Arrow's pool, and glibc retains freed memory until trimmed.
            if hasattr(libc, "malloc_trim"):
                libc.malloc_trim(ctypes.c_size_t(0))
            parsed = (
                parse_fn(*(value.as_py() for value in row)) for row in zip(*batch)
            )
            while results := pa.array(islice(parsed, _PAGES_PER_SLICE), arrow_type):
                yield results

    # Mark as nondeterministic so predicate pushdown does not cause pages to be parsed twice.
    return read_pages.asNondeterministic()(*columns)


def card_links(layouts: Sequence[Layout] = LAYOUTS) -> Column:
    """Extract each listing card's URL, in page order, from the `site`, `url` and `html` columns.

    A card without a link yields a null element. A page without the card container yields null.
    """
    selectors_by_site = {layout.site: layout.cards for layout in layouts}

    def extract_links(site: str, url: str, html: str) -> list[str | None] | None:
        selector = selectors_by_site.get(site)
        container = (
            markup.find(markup.parse(html), selector.container)
            if selector and html
            else None
        )
        if container is None:
            return None
        return [
            markup.link_target(markup.find(card, selector.link), url)
            for card in container.findall(selector.tag)
            if re.search(selector.class_pattern, card.get("class", ""))
        ]

    return _apply_page_udf(extract_links, "array<string>", "site", "url", "html")


def extract_fields(pages: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Replace `html` with the fields extracted by the selectors for `site`, or null if unmatched.

    The result has the seven scalar fields, `beneficios`, `headings` and `sections`.
    """
    layouts_by_site = {layout.site: layout for layout in layouts}

    def parse_page(site: str, html: str) -> tuple:
        layout = layouts_by_site[site]
        body = markup.parse(html)

        def extract_text(path: str | None) -> str | None:
            return path and markup.visible_text(markup.find(body, path))

        return (
            *(extract_text(layout.fields.get(name)) for name in SINGLE_FIELDS),
            markup.sibling_texts(body, *layout.benefits),
            [extract_text(path) for path in layout.headings],
            [markup.sibling_texts(body, *section) for section in layout.sections],
        )

    configure_arrow_batch_size(pages.sparkSession)
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _SELECTED_FIELD_TYPES.items()
    )
    extracted = _apply_page_udf(parse_page, schema, "site", "html").alias("_selected")
    passthrough_cols = [name for name in pages.columns if name != "html"]
    return pages.select(*passthrough_cols, extracted).select(
        *passthrough_cols, "_selected.*"
    )


def apply_defaults(df: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Fill null fields with each board's defaults. Empty strings are preserved."""
    for layout in layouts:
        matches_site = col("site") == layout.site
        df = df.withColumns(
            {
                name: coalesce(name, when(matches_site, v))
                for name, v in layout.defaults.items()
            }
        )
    return df


def assemble_description(
    headings: str = "headings", sections: str = "sections"
) -> Column:
    """Flatten sections, prefixing each with its heading and a colon; null if a heading is missing."""

    def prepend_heading(heading: Column, paragraphs: Column) -> Column:
        title = concat(heading, lit(":"))
        return when(title.isNotNull(), array_prepend(paragraphs, title))

    titled_sections = when(
        size(headings) > 0, zip_with(headings, sections, prepend_heading)
    )
    return flatten(titled_sections.otherwise(col(sections)))


def missing_fields(required: Sequence[str] = TEXT_COLUMNS) -> Column:
    """Return the names of the required columns that are null, in the order given."""
    return array_compact(array(*(when(isnull(name), name) for name in required)))


def parse_postings(pages: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Replace `html` with the nine posting columns (two of them arrays) and `missing`."""
    passthrough_cols = [name for name in pages.columns if name != "html"]
    return (
        apply_defaults(extract_fields(pages, layouts), layouts)
        .withColumn("descricao_vaga", assemble_description())
        .select(*passthrough_cols, *TEXT_COLUMNS, missing_fields().alias("missing"))
    )


def concat_array_columns(postings: DataFrame) -> DataFrame:
    """Join the benefits and description arrays into strings for the CSV layers."""
    return postings.withColumns(
        {
            "beneficios": array_join("beneficios", ", "),
            "descricao_vaga": array_join("descricao_vaga", " "),
        }
    )


def filter_successful_fetches(pages: DataFrame, kind: str) -> DataFrame:
    """Return the successfully fetched pages of the given kind, `listing` or `detail`."""
    return pages.where((col("kind") == kind) & col("html").isNotNull())


def detail_pages(pages: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Return the successfully fetched detail pages for the given boards."""
    return filter_successful_fetches(pages, "detail").where(
        col("site").isin([layout.site for layout in layouts])
    )

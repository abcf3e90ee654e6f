"""Spark expressions for text spans. Offsets are in code points, and end offsets are exclusive."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_prepend,
    concat,
    concat_ws,
    format_string,
    greatest,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    upper,
    when,
)

from garimpo.functions.expressions import let


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with `combine` in O(log n) passes."""

    def apply_pass(items: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")

        def merge(item: Column, i: Column) -> Column:
            return when(i < stride, item).otherwise(combine(items[i - stride], item))

        return transform(items, merge)

    def scan(items: Column) -> Column:
        powers = sequence(lit(0), log2(size(items) + 1).cast("int"))
        return aggregate(powers, items, apply_pass)

    return let(values, scan)


def find_regex_matches(text: Column, pattern: str, context_chars: int = 0) -> Column:
    """Find the leftmost non-overlapping matches of `pattern`, which must never be zero-length.

    Each match has `value`, `start` and `end`, plus up to `context_chars` characters `before` and
    `after` it, stopping at adjacent matches. Offsets are derived from the lengths of the matches
    and the gaps between them, so the text is scanned twice regardless of the number of matches.
    """

    def build_matches(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]
        offset_deltas = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            prefix_scan(offset_deltas, lambda a, b: a + b),
            lambda end, i: struct(
                values[i].alias("value"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                right(gaps[i], lit(context_chars)).alias("before"),
                left(gaps[i + 1], lit(context_chars)).alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, pattern))
        return let(struct(values.alias("values"), gaps.alias("gaps")), build_matches)

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with a `[KIND]` placeholder. `spans` must be sorted by `start`.

    Overlapping spans are merged and labeled with the kind of the first.
    """

    def build_masked_text(inputs: Column) -> Column:
        characters = inputs["characters"]
        max_ends = inputs["covered"]

        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def render_segment(span: Column, i: Column) -> Column:
            placeholder = format_string("[%s]", upper(span.kind))
            prefix = slice_text(max_ends[i], span.start)
            return when(span.start >= max_ends[i], concat(prefix, placeholder))

        suffix = slice_text(max_ends[size(spans)], size(characters))
        return concat(array_join(transform(spans, render_segment), ""), suffix)

    max_ends = array_prepend(prefix_scan(spans["end"], greatest), 0)
    inputs = struct(split(text, "").alias("characters"), max_ends.alias("covered"))
    return when(size(spans) > 0, let(inputs, build_masked_text)).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
    )

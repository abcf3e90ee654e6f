"""General-purpose text functions. All column expressions run in the JVM."""

import re
import unicodedata
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    reflect,
    regexp_extract_all,
    regexp_replace,
    sha2,
    trim,
    unhex,
    when,
)

from garimpo.functions.expressions import let

# All characters removed by Unicode-aware trimming. The highest is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
SPACE_PATTERN = r"[\s\x1c-\x1f\p{IsWhite_Space}]"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def fold_text(text: str) -> str:
    """Apply the `fold_accents` normalization to a Python string, such as a vocabulary term."""
    return "".join(
        c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c)
    )


_FOLDABLE_LATIN1_CHARS = "".join(
    c for c in map(chr, range(0xA0, 0x100)) if fold_text(c).isascii()
)


@cache
def _combining_mark_pattern() -> str:
    # All combining marks are in U+0300..U+1FFFF. The cheapest and most likely checks come first.
    combining_classes = bytes(map(unicodedata.combining, map(chr, range(0x20000))))
    runs = re.finditer(rb"[^\x00]+", combining_classes)
    accent_range, *other_ranges = (
        rf"\x{{{run.start():X}}}-\x{{{run.end() - 1:X}}}" for run in runs
    )
    return rf"(?=[^\x00-\x{{2FF}}])(?:[{accent_range}]|[{''.join(other_ranges)}])"


def _call_java_method(class_name: str, method: str, *arguments: Column) -> Column:
    return reflect(lit(class_name), lit(method), *arguments)


def _if_non_ascii(text: Column, replacement: Column) -> Column:
    return when(octet_length(text) > length(text), replacement).otherwise(text)


def fold_accents(text: Column | str) -> Column:
    """Apply Unicode NFKD and drop combining marks: "1º Sênior" becomes "1o Senior".

    Case, padding and letters without a decomposition, such as ß and ø, are preserved.
    Spark has no normalization function, so this calls two of its bundled libraries. Replacing
    Latin-1 characters handles nearly all Portuguese text; only the rest is decomposed.
    Spark treats reflection calls as nondeterministic, so select the result before joining on it.
    """

    def strip_combining_marks(value: Column) -> Column:
        decomposed = _call_java_method(
            "com.ibm.icu.text.Normalizer", "decompose", value, lit(True)
        )
        return _if_non_ascii(
            value, regexp_replace(decomposed, _combining_mark_pattern(), "")
        )

    text = as_column(text)
    char_mapping = lit(_FOLDABLE_LATIN1_CHARS), lit(fold_text(_FOLDABLE_LATIN1_CHARS))
    replaced = _call_java_method(
        "org.apache.commons.lang3.StringUtils", "replaceChars", text, *char_mapping
    )
    return _if_non_ascii(text, let(replaced, strip_combining_marks))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace, unlike `trim`, which only removes spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces. The result is never null."""
    return coalesce(trim(text), lit("")) == ""


def contains_any(text: Column | str, terms: Iterable[str]) -> Column:
    """Check whether the text contains any of the terms as a literal substring."""
    return as_column(text).rlike("|".join(map(re.escape, terms)) or "(?!)")


def words(text: Column | str, digits: bool = True) -> Column:
    """Lowercase the text and extract tokens made of a-z, plus 0-9 if `digits` is true.

    Null text yields an empty array.
    """
    lowered = lower(coalesce(text, lit("")))
    return regexp_extract_all(
        lowered, lit(r"\p{Alnum}+" if digits else r"\p{Alpha}+"), 0
    )


def fingerprint(*columns: Column | str) -> Column:
    """Return a 32-byte SHA-256 digest of the columns, to compare long texts without shuffling them.

    Nulls hash the same as each other and differently from the empty string.
    """
    lengths = (coalesce(octet_length(text), lit(-1)) for text in columns)
    length_prefixed = concat_ws(",", lit(len(columns)), *lengths, *columns)
    return unhex(sha2(length_prefixed, 256))

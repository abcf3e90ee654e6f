"""Normalization and classification of posting fields: title, employer, contract and location.

An argument named `folded` is expected to have passed through `fold_accents`.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_replace,
    regexp_substr,
    rtrim,
    substring_index,
    upper,
    when,
)

from garimpo import vocabulary
from garimpo.functions.text import (
    SPACE_PATTERN,
    as_column,
    contains_any,
    fold_text,
    strip,
)

_FINAL_STATE_CODE = r"(?=[A-Z]{2}\n?\z)(?<![\p{L}\p{N}_])[A-Z]{2}"
_CLOCK_TIME = r"\p{Nd}{2}:\p{Nd}{2}"
_CLOCK_TIMES = rf"{_CLOCK_TIME}(?:{SPACE_PATTERN}*-{SPACE_PATTERN}*{_CLOCK_TIME})*+"
_TEXT_WITH_HOURS = r"(?s)^.*?\p{Nd}h.*"


def is_data_role(
    folded: Column | str,
    terms: Iterable[str] = vocabulary.ROLE_TERMS,
    any_case: bool = False,
) -> Column:
    """Check whether a title contains any of the role terms as a substring.

    Terms match verbatim by default. With `any_case`, matching ignores case and accents.
    """
    if any_case:
        return contains_any(lower(folded), [fold_text(term).lower() for term in terms])
    return contains_any(folded, terms)


def title_seniority(
    folded: Column | str,
    levels: Mapping[str, Iterable[str]] = vocabulary.SENIORITY_KEYWORDS,
) -> Column:
    """Infer seniority from whole-word keyword matches in the title; null if none match."""
    title = lower(folded)
    return coalesce(
        *(
            when(title.rlike(f"(?<![a-z])(?:{'|'.join(keywords)})(?![a-z])"), level)
            for level, keywords in levels.items()
        )
    )


def normalize_company(company: Column | str) -> Column:
    """Convert the employer name to an uppercase string, regardless of its input type."""
    return upper(as_column(company).cast("string"))


def normalize_contract(
    folded: Column | str, types: Mapping[str, Iterable[str]] = vocabulary.CONTRACT_TYPES
) -> Column:
    """Return the first matching contract type, falling back to the lowercased input."""
    text = lower(folded)
    matches = (
        when(contains_any(text, keywords), label) for label, keywords in types.items()
    )
    return coalesce(*matches, text)


def normalize_location(folded: Column | str) -> Column:
    """Normalize a location to its city name.

    Remove a trailing state code, everything from the first comma on, and clock times. Job boards
    show weekly hours ("40h") instead of a city for remote jobs, so those map to home office.
    """
    without_state = strip(regexp_replace(folded, _FINAL_STATE_CODE, ""))
    city = strip(substring_index(without_state, ",", 1))
    without_times = strip(regexp_replace(city, _CLOCK_TIMES, ""))
    return regexp_replace(without_times, _TEXT_WITH_HOURS, vocabulary.REMOTE_LOCATION)


def extract_state_code(folded: Column | str) -> Column:
    """Extract the trailing two-letter state code, ignoring a country suffix; null if absent."""
    without_country = regexp_replace(rtrim(folded), r", (?:BR|Brasil)\z", "")
    return regexp_substr(without_country, lit(r"(?<![\p{L}\p{N}_])[A-Z]{2}\z"))


def classify_work_mode(
    location: Column | str, unaccented_hybrid: bool = False
) -> Column:
    """Classify a location as home office, hybrid or on site. Nulls default to on site.

    By default only the accented spelling of "hibrido" counts as hybrid, although silver has
    already stripped accents. Set `unaccented_hybrid` to accept both spellings.
    """
    location_lower = lower(location)
    spellings = ["híbrido", "hibrido"] if unaccented_hybrid else ["híbrido"]
    return (
        when(location_lower.contains("home office"), vocabulary.HOME_OFFICE)
        .when(contains_any(location_lower, spellings), vocabulary.HYBRID)
        .otherwise(vocabulary.ON_SITE)
    )

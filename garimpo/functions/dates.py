"""Publication date parsing and date helpers, independent of the clock and session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    date_sub,
    datediff,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    translate,
    unix_micros,
    when,
)

from garimpo.functions.expressions import let
from garimpo.functions.text import SPACE_PATTERN, as_column

HOUR_MICROS = 3_600_000_000
_DAY_MICROS = 24 * HOUR_MICROS
_ISO_DATE = r"\p{Nd}{4}-\p{Nd}{2}-\p{Nd}{2}"
_NON_ASCII_DIGITS = "".join(filter(str.isdecimal, map(chr, range(0x80, 0x10000))))
_PUBLISHED_ON = rf"(?iu)publicada{SPACE_PATTERN}*em{SPACE_PATTERN}*"


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(instant)
    midnight = micros - pmod(micros, lit(_DAY_MICROS))
    return date_from_unix_date((midnight / _DAY_MICROS).cast("int"))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time between two timestamps in fractional hours."""
    return (unix_micros(end) - unix_micros(start)) / HOUR_MICROS


def _extract_first_number(text: Column) -> Column:
    """Parse the first sequence of Unicode digits as an int; null if missing or on overflow."""
    digits = regexp_extract(text, r"\p{Nd}+", 0)
    ascii_digits = "".join(str(int(digit)) for digit in _NON_ASCII_DIGITS)
    return translate(digits, _NON_ASCII_DIGITS, ascii_digits).try_cast("int")


def _parse_iso_date(text: Column) -> Column:
    return when(text.rlike(rf"^(?!0000){_ISO_DATE}\z"), text.try_cast("date"))


def _format_day_first(day: Column) -> Column:
    return regexp_replace(day.cast("string"), r"^(\d+)-(\d+)-(\d+)", "$3/$2/$1")


def publication_day(text: Column | str = "data_publicacao") -> Column:
    """Parse a strict dd/MM/yyyy date, returning null if it is malformed or invalid."""
    text = as_column(text)
    iso = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return when(text.rlike(r"^\d{2}/\d{2}/(?!0000)\d{4}\z"), iso.try_cast("date"))


def normalize_date(folded: Column | str, today: Column | date) -> Column:
    """Normalize an accent-folded publication date to dd/MM/yyyy.

    "Publicada em" is removed. ISO dates are reformatted, and "ha N ...", "ontem" and "hoje" are
    resolved relative to `today`, in that order of precedence. N is always treated as days,
    regardless of its unit. Text that matches one of these formats but yields no valid date
    becomes null instead of failing the job. Any other text passes through.
    """
    folded, today = as_column(folded), lit(today)
    min_date = lit("0001-01-01").cast("date")

    def normalize(text: Column) -> Column:
        days = _extract_first_number(text)
        resolved_date = when(days <= datediff(today, min_date), date_sub(today, days))
        return (
            when(text.rlike(f"^{_ISO_DATE}"), _format_day_first(_parse_iso_date(text)))
            .when(text.rlike("(?i)ha"), _format_day_first(resolved_date))
            .when(text.rlike("(?i)ontem"), _format_day_first(date_sub(today, 1)))
            .when(text.rlike("(?i)hoje"), _format_day_first(today))
            .otherwise(text)
        )

    return when(folded != "", let(regexp_replace(folded, _PUBLISHED_ON, ""), normalize))

"""Parse monthly salaries from the free-text pay field of job postings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_remove,
    lit,
    lower,
    regexp_extract_all,
    size,
    struct,
    transform,
    translate,
    when,
)

from garimpo.functions.expressions import let
from garimpo.functions.text import fold_accents

_AMOUNT = r"r\$ *(\d[\d.]*(?:,\d{2})?)"


def _extract_amounts(text: Column) -> Column:
    monthly_text = when(~text.contains("hora"), text).otherwise("")
    raw_amounts = regexp_extract_all(monthly_text, lit(_AMOUNT), 1)
    amounts = transform(
        raw_amounts, lambda amount: translate(amount, ",.", ".").cast("double")
    )
    return array_remove(amounts, 0.0)


def _salary_bounds(text: Column, amounts: Column) -> Column:
    is_range = size(amounts) > 1
    low = array_min(amounts)
    high = array_max(amounts)
    return struct(
        when(is_range | ~text.startswith("ate"), low).alias("salary_min"),
        when(is_range | ~text.rlike("^(?:acima|a partir)"), high).alias("salary_max"),
        ((low + high) / 2).alias("salario"),
    )


def salary_range(pay: Column | str = "faixa_salario") -> Column:
    """Return a struct of `salary_min`, `salary_max` and `salario`, the mean of the non-null bounds.

    Amounts use the format "R$ 3.500,50". "Até" leaves the lower bound null, and "Acima" or
    "A partir" leaves the upper bound null. Hourly rates and zero amounts are ignored.
    """
    return let(
        lower(fold_accents(pay)),
        lambda text: let(
            _extract_amounts(text), lambda amounts: _salary_bounds(text, amounts)
        ),
    )


def monthly_salary(pay: Column | str = "faixa_salario") -> Column:
    """Return the `salario` field of `salary_range`, or null if the text has no monthly amount."""
    return salary_range(pay)["salario"]

"""Data quality checks and profiling for bronze, run before or alongside the cleaning job."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_distinct,
    isnotnull,
    length,
    size,
    struct,
    when,
)

from garimpo.functions.dates import normalize_date, publication_day, utc_day
from garimpo.functions.expressions import let
from garimpo.functions.fields import is_data_role
from garimpo.functions.text import fold_accents, is_blank
from garimpo.plans.silver import deduplicate_records, fold_columns
from garimpo.schema import RECORD_KEY, TABLES, TEXT_COLUMNS, require_columns
from garimpo.sources.tables import write_parquet
from garimpo.sources.workspace import cached

# Fields required by both job boards, mapped to the error code reported when they are blank.
_REQUIRED = {
    "nome_vaga": "no_title",
    "empresa": "no_company",
    "data_publicacao": "no_date",
    "localizacao": "no_location",
}


def with_problems(bronze: DataFrame) -> DataFrame:
    """Add a `problems` array of error codes for blank required fields and unparseable dates."""
    cleaned_date = normalize_date("_folded_date", utc_day("scraped_at"))
    is_invalid_date = (
        ~is_blank("data_publicacao") & let(cleaned_date, publication_day).isNull()
    )
    checks = [
        when(is_blank(name), error_code) for name, error_code in _REQUIRED.items()
    ]
    return (
        bronze.withColumn("_folded_date", fold_accents("data_publicacao"))
        .withColumn(
            "problems", array_compact(array(*checks, when(is_invalid_date, "bad_date")))
        )
        .drop("_folded_date")
    )


def validate(bronze: DataFrame, valid_path: str, quarantine_path: str) -> DataFrame:
    """Split distinct records into valid and quarantine tables, and return the written quarantine."""
    require_columns(bronze, TABLES["bronze_postings"])
    with cached(with_problems(bronze.distinct())) as checked:
        is_valid = size("problems") == 0
        write_parquet(checked.filter(is_valid).drop("problems"), valid_path)
        return write_parquet(checked.filter(~is_valid), quarantine_path)


def profile(bronze: DataFrame) -> DataFrame:
    """Profile each text column per board: null, blank and distinct counts, max length and mode."""
    value_counts = (
        deduplicate_records(bronze, "site", *TEXT_COLUMNS)
        .unpivot("site", list(TEXT_COLUMNS), "column_name", "value")
        .groupBy("site", "column_name", "value")
        .count()
    )
    count = col("count")
    is_not_null = isnotnull("value")
    most_frequent = F.min(when(is_not_null, struct(-count, "value")))
    return value_counts.groupBy("site", "column_name").agg(
        F.sum(count).alias("records"),
        F.sum(when(is_not_null, 0).otherwise(count)).alias("null_values"),
        F.sum(when(is_not_null & is_blank("value"), count).otherwise(0)).alias(
            "blank_values"
        ),
        F.count("value").alias("distinct_values"),
        F.max(length("value")).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        F.max(when(is_not_null, count).otherwise(0)).alias("top_count"),
    )


def normalization_report(
    bronze: DataFrame, column: str, rule: Callable[[str], Column]
) -> DataFrame:
    """Return each distinct raw value of a column with its normalised value and record count.

    The rule is evaluated once per distinct value rather than once per record.
    """
    value_counts = (
        deduplicate_records(bronze, col(column).alias("raw_value"))
        .groupBy("raw_value")
        .agg(F.count("*").alias("records"))
        .withColumn(column, fold_accents("raw_value"))
    )
    return value_counts.select("raw_value", rule(column).alias(column), "records")


def role_filter_misses(bronze: DataFrame) -> DataFrame:
    """Count records and postings per title that the role filter misses due to case sensitivity."""
    titles = fold_columns(bronze.select(*RECORD_KEY, "url", "nome_vaga"), ["nome_vaga"])
    false_negatives = titles.filter(
        ~is_data_role("nome_vaga") & is_data_role("nome_vaga", any_case=True)
    )
    return (
        false_negatives.distinct()
        .groupBy("nome_vaga")
        .agg(F.count("*").alias("records"), count_distinct("url").alias("postings"))
    )

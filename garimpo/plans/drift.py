"""Schema drift detection for files whose inferred column types differ from the posting schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, coalesce, col, count, isnull, lit, when

from garimpo.schema import POSTING_COLUMNS
from garimpo.sources.csv_files import MALFORMED

# Each type's bitmask includes the bits of the narrower types it can hold. The bitwise OR of mixed
# values gives their common type, and any combination not listed here falls back to string.
_TYPE_BITMASKS = {
    "int": 0b1,
    "bigint": 0b11,
    "double": 0b111,
    "date": 0b1000,
    "timestamp": 0b11000,
    "boolean": 0b100000,
    "string": 0b1000000,
}
_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[ T](?:[01][0-9]|2[0-3])(?::[0-5][0-9]){1,2}"


def schema_drift(records: DataFrame) -> DataFrame:
    """Report the non-null count (`filled`), `inferred_type` and `drifts` flag per file and column.

    `records` come from `read_file_records` or `get_latest_upload_records`. Spark infers one schema
    for all files together; this infers one per file, in a single pass. The `id` column is expected
    to be an integer, and all others strings.
    """
    values = records.filter(isnull(MALFORMED)).unpivot(
        "file_name", list(POSTING_COLUMNS), "column_name", "value"
    )
    combined_mask = bit_or(_narrowest_type(col("value")))
    type_matches = (
        when(combined_mask == mask, name) for name, mask in _TYPE_BITMASKS.items()
    )
    type_name = coalesce(*type_matches, lit("string"))
    column_stats = values.groupBy("file_name", "column_name").agg(
        count("value").alias("filled"), type_name.alias("inferred_type")
    )
    inferred_type = col("inferred_type")
    is_expected = when(col("column_name") == "id", inferred_type.isin("int", "bigint"))
    return column_stats.withColumn(
        "drifts", ~is_expected.otherwise(inferred_type == "string")
    )


def _narrowest_type(value: Column) -> Column:
    def can_cast(text: Column, data_type: str) -> Column:
        return text.try_cast(data_type).isNotNull()

    integer_mask = when(can_cast(value, "int"), _TYPE_BITMASKS["int"]).when(
        can_cast(value, "bigint"), _TYPE_BITMASKS["bigint"]
    )
    is_valid_date = can_cast(value.substr(1, 10), "date")
    return (
        when(
            value.rlike(r"^[+-]?[0-9]++\z"),
            integer_mask.otherwise(_TYPE_BITMASKS["double"]),
        )
        .when(value.rlike(r"^[+-]?[0-9]++\.[0-9]++\z"), _TYPE_BITMASKS["double"])
        .when(
            value.rlike(rf"{_DATE_PATTERN}\z") & is_valid_date, _TYPE_BITMASKS["date"]
        )
        .when(
            value.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}\z") & is_valid_date,
            _TYPE_BITMASKS["timestamp"],
        )
        .when(value.rlike(r"^(?i:true|false)\z"), _TYPE_BITMASKS["boolean"])
        .when(value.isNotNull(), _TYPE_BITMASKS["string"])
    )

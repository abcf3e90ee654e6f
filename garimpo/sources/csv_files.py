"""CSV readers and writers for the extract, the uploads, and the landing and bronze layers.

Files are UTF-8 with a header and a ";" delimiter. Fields containing ";", a quote or a line break
are quoted, with embedded quotes doubled. Empty fields are read as null; other values are unchanged.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from garimpo.functions.expressions import pushdown_barrier
from garimpo.schema import POSTING, UNTYPED_POSTING
from garimpo.sources.folders import write_folder

MALFORMED = "malformed"

_DIALECT = {
    "encoding": "UTF-8",
    "header": "true",
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# A multiline CSV file is not splittable across tasks, so cap the number of records per file.
_WRITE_OPTIONS = {
    **_DIALECT,
    "lineSep": "\n",
    "emptyValue": "",
    "maxRecordsPerFile": "250000",
}
# If unset, `charToEscapeQuoteEscaping` would be NUL, which the reader would then drop from values.
_READ_OPTIONS = {**_DIALECT, "multiLine": "true", "charToEscapeQuoteEscaping": '"'}

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?:[^;\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+)(?:\r?\n|\z)"


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the directory at `path` with CSV files, each with a header."""
    write_folder(df, path, "csv", **_WRITE_OPTIONS)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = POSTING
) -> DataFrame:
    """Read CSV files. With `schema=None`, the schema is inferred in an extra pass."""
    return spark.read.options(**_READ_OPTIONS).csv(
        path, schema=schema, inferSchema=schema is None
    )


def read_file_records(spark: SparkSession, path: str) -> DataFrame:
    """Read scraped files into `file_name`, the ten fields as strings, and `malformed`.

    `malformed` holds the raw text of a record without exactly ten fields, and is otherwise null.
    Spark's CSV reader would convert a quoted CRLF to LF, so each file is read whole and parsed
    like an upload. A file must therefore fit in a task's memory.
    """
    files = spark.read.text(path, wholetext=True).withColumnRenamed("value", "csv_text")
    return parse_uploads(files.select(_file_name(), *files.columns))


def read_written_records(spark: SparkSession, path: str) -> DataFrame:
    """Read `write_csv` output with the `read_file_records` schema. Files need not fit in memory."""
    records = read_csv(spark, path, UNTYPED_POSTING)
    null_string = lit(None).cast("string")
    return records.select(_file_name(), *records.columns, null_string.alias(MALFORMED))


def _file_name() -> Column:
    # Spark returns a URI-encoded name. Escape plus signs so they are not decoded as spaces.
    name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return name.alias("file_name")


def parse_uploads(
    uploads: DataFrame, schema: StructType = UNTYPED_POSTING
) -> DataFrame:
    """Parse each upload's `csv_text` as a CSV file with an explicit all-string schema.

    The text is exploded into one row per record, as in `read_file_records`. The header and
    empty lines are skipped, and an unterminated quote extends to the end of its own file.
    Fields are split by regex because `from_csv` alters values containing a byte-order mark.
    """
    passthrough_cols = [name for name in uploads.columns if name != "csv_text"]
    records = array_remove(regexp_extract_all("csv_text", lit(_RECORD_PATTERN), 1), "")
    raw_fields = regexp_extract_all(
        concat(lit(";"), "record"), lit(f";({_FIELD_PATTERN})"), 1
    )
    return (
        uploads.select(
            *passthrough_cols, posexplode(records).alias("position", "record")
        )
        .filter(col("position") > 0)
        .withColumn("fields", pushdown_barrier(transform(raw_fields, _parse_field)))
        .select(
            *passthrough_cols,
            *(
                get("fields", position).alias(name)
                for position, name in enumerate(schema.names)
            ),
            when(size("fields") != len(schema), col("record")).alias(MALFORMED),
        )
    )


def _parse_field(written: Column) -> Column:
    unquoted = regexp_replace(written, f'^"({_QUOTED_CONTENT_PATTERN})"?', "$1")
    unescaped = when(~written.isin('"', '""'), replace(unquoted, lit('""'), lit('"')))
    return when(written.startswith('"'), unescaped).when(written != "", written)

"""Input schemas, readers and shared document preprocessing for the corpus jobs."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from garimpo.sources.tables import table_path, configure_arrow_batch_size

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}
ROW_KEY = ["id_hash", "text_hash"]

_SMALL_BYTES_PER_CORE = 16 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table using its schema from `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from `data_dir` and apply `prepare_text_scan`."""
    return prepare_text_scan(read_corpus_table(spark, data_dir, "documents"))


def prepare_text_scan(df: DataFrame) -> DataFrame:
    """Set a small Arrow batch size unless the session overrides it, then apply `repartition_if_small`."""
    configure_arrow_batch_size(df.sparkSession)
    return repartition_if_small(df)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is a few small files; otherwise return it as is."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    is_small = (
        size_bytes < num_cores * _SMALL_BYTES_PER_CORE
        and 0 < len(df.inputFiles()) < num_cores
    )
    return df.repartition(num_cores) if is_small else df


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def keyed_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id`, the sanitized `text`, and the `ROW_KEY` columns used to join results back."""
    return documents.select(
        col("doc_id").cast("long"), sanitize_text().alias("text"), *_row_key()
    )


def keyed_rows(documents: DataFrame) -> DataFrame:
    """Select `ROW_KEY` and nest all input columns in a `row` struct to avoid name collisions."""
    return documents.select(*_row_key(), struct("*").alias("row"))


def _row_key() -> list[Column]:
    """Build a deterministic join key from the row's values, so it is stable across task retries.

    The key is never null, distinguishes texts that share an id, and avoids skew from duplicate texts.
    """
    return [F.hash("doc_id").alias(ROW_KEY[0]), xxhash64("text").alias(ROW_KEY[1])]

"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage reads the previous stage's output and is materialized as Parquet before the next starts.

Null or empty text passes every stage and yields no tokens. Rows are deduplicated by id; rows with
a null id are not compared with others. Extra columns, regardless of name, are preserved until the
last stage. An empty labels or benchmark table filters out no documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, zeroifnull

from garimpo.llm import bpe, decontamination, near_duplicates, personal_data, toxicity
from garimpo.llm.corpus import (
    prepare_text_scan,
    read_corpus_table,
    read_documents,
    tokenizer_file,
)
from garimpo.llm.queries import BYTE_TOKENIZER
from garimpo.sources.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents in `sf_dir` and drop docs predicted toxic."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    model = toxicity.train(read_documents(spark, sf_dir), labels)
    return toxicity.drop_toxic(prepare_text_scan(docs), model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group that shares 80% of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(prepare_text_scan(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a copy of a benchmark item."""
    benchmark_items = read_corpus_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(prepare_text_scan(docs), benchmark_items)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its type label and adjust `n_chars` by the change in text length."""
    n_chars = col("n_chars")
    length = zeroifnull(F.length("text"))
    redacted = personal_data.redact(
        prepare_text_scan(docs).withColumn("n_chars", n_chars - length)
    )
    return redacted.withColumn("n_chars", n_chars + length)


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `doc_id`, `n_tokens`, BPE `ids` and decoded `text`."""
    tokenizer = tokenizer_file(BYTE_TOKENIZER)
    decoded = bpe.decode(bpe.encode(prepare_text_scan(docs), tokenizer), tokenizer)
    return decoded.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", "text"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("bpe", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

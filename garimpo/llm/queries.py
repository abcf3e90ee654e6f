"""Query entry points for the corpus operators, each taking a SparkSession and an input directory.

Queries that can be expressed in SQL have an equivalent DuckDB statement next to them. It is a
simple, non-scalable reference implementation that the tests compare the Spark job against.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, octet_length, sha2, size

from garimpo.llm import (
    bpe,
    decontamination,
    language_model,
    near_duplicates,
    personal_data,
    quality,
    sharding,
    spans,
    token_counts,
    token_files,
    toxicity,
)
from garimpo.llm.corpus import (
    read_corpus_table,
    read_documents,
    tokenizer_file,
    sanitize_text,
)
from garimpo.sources.workspace import new_shared_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
SHARDS = 24
END_ID = 0


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether `doc_id` hashes to the given fold. A null ID belongs to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token IDs and decoded text."""
    tokenizer = tokenizer_file(BYTE_TOKENIZER)
    encoded = bpe.encode(read_documents(spark, data_dir), tokenizer)
    return bpe.decode(encoded, tokenizer).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2(col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under an n-gram model fit on 80% of the corpus."""
    documents = read_documents(spark, data_dir)
    held_out = _in_fold(1, 5)
    model = language_model.fit(documents.filter(~held_out))
    return language_model.score(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens.occurrences).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and its base rule and outlier check results."""
    return quality.evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot by ID, and its shard after adding one more shard."""
    text_bytes = sanitize_text().cast("binary")
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = sharding.shard_for_key("doc_id", SHARDS + 1)
    return sharding.assign_shards(records, SHARDS).withColumn(
        "grown_shard", shard_after_resize
    )


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word, 1) OVER along, lead(word, 2) OVER along) AS shingle
    FROM placed WINDOW along AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)
), sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 85 * (x.n + y.n - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id,
       min(other) = doc_id AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity of three-word shingles (>= 0.85)."""
    options = near_duplicates.SimilarityOptions(shingle_words=3, threshold=0.85)
    return near_duplicates.find_groups(read_documents(spark, data_dir), options)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains a copy of a benchmark item."""
    benchmark_items = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.contamination_report(
        read_documents(spark, data_dir), benchmark_items
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's highest-scoring unigram segmentation."""
    vocabulary = token_counts.UnigramVocabulary.from_sentencepiece(
        tokenizer_file(PIECE_VOCABULARY)
    )
    counts = token_counts.count_tokens(read_documents(spark, data_dir), vocabulary)
    return counts.select("doc_id", "n_tokens", "lang", "source")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on 75% of the labels."""
    documents = read_documents(spark, data_dir)
    held_out = _in_fold(2, 4)
    model = toxicity.train(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    is_toxic = col("score") >= toxicity.DEFAULT_THRESHOLD
    return scored.withColumn("predicted", is_toxic.cast("int"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the rule-based spans."""

    def count_rule_spans(kind: str) -> Column:
        return size(F.filter("base_spans", lambda span: span.kind == kind)).cast("long")

    return personal_data.find_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_rule_spans(kind).alias(f"n_{kind}") for kind in personal_data.RULES),
        sha2(spans.format_spans(col("base_spans")).cast("binary"), 256).alias(
            "base_sha256"
        ),
        spans.format_spans(col("spans")).alias("spans"),
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and read back each document's offset, token count and checksum."""
    documents = read_corpus_table(spark, data_dir, "documents")
    path = new_shared_path(spark, "tokens")
    files = token_files.write_tokens(
        documents, tokenizer_file(BYTE_TOKENIZER), path, END_ID
    )
    checksum = crc32("packed_ids").alias("ids_crc32")
    return files.documents().select("doc_id", "start", "n_tokens", checksum)

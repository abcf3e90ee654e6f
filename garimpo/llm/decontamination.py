"""Detect edited or reworded copies of test items in training documents with seed-and-extend.

Seeds are the rare word n-grams of the items. They are the join keys between document positions and
items, and a Smith-Waterman alignment of the item with the surrounding passage scores each match.

An n-gram is rare if its words are unlikely to co-occur by chance, based on their corpus-wide
frequencies. The n-gram's own frequency is not used, since that would hide frequently leaked items.

Text shared by many items would join every document containing a few of its words to all of them.
To avoid this fan-out, each distinct template is aligned once and only its matches join its items.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    lit,
    log,
    min_by,
    pmod,
    size,
    struct,
    transform,
    xxhash64,
)

from garimpo.llm.arrays import as_lists, lengths_to_offsets, map_slices, split_batches
from garimpo.llm.bloom import contains, empty_filter, insert
from garimpo.llm.corpus import ROW_KEY, keyed_rows, keyed_texts, sanitize_text
from garimpo.llm.words import Windows, Words, utf8_start_mask
from garimpo.operators.lookup import join_lookup
from garimpo.sources.workspace import materialize

# Alignment scores per word.
MATCH, MISMATCH, GAP = 2, -1, -1

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_FILTER_BITS_PER_KEY = 64
_MAX_FILTER_BITS = 1 << 29
_KEYS_PER_ROW = 100_000
# Placeholder for the hash of an item-specific word or n-gram in a template.
_MASKED_WORD = 0
_MATCHES_SCHEMA = (
    "doc_id long, id_hash int, text_hash long, "
    "item_id long, score long, similarity double, start long, end long"
)


@dataclass(frozen=True)
class MatchOptions:
    """Thresholds for selecting seeds and accepting matches.

    A seed is an n-gram of `seed_words` words whose probability is at most `seed_chance`, or which
    is in the rarer half of its item's n-grams. Text shared by more than `template_items` items is
    a template, unless it makes up half of the item. A template-only match is ignored as a prompt
    if it is at most `prompt_words` long, and is otherwise evaluated like any other match.

    A match must reach `min_similarity` of the item's maximum score. The required score is capped
    at that of `sure_words` matching words, and is never below that of `least_words` matching
    words (or of the whole item, if shorter).
    """

    seed_words: int = 3
    seed_chance: float = 1e-7
    template_items: int = 10
    min_similarity: float = 0.5
    least_words: int = 8
    sure_words: int = 13
    prompt_words: int = 20

    def needed_score(self, item_length: int) -> float:
        """Return the minimum alignment score to match an item of `item_length` words."""
        required_words = min(self.min_similarity * item_length, self.sure_words)
        return MATCH * max(required_words, min(item_length, self.least_words))


def find_matches(
    documents: DataFrame, items: DataFrame, options: MatchOptions = MatchOptions()
) -> DataFrame:
    """Return the best alignment for each matching (document, item) pair.

    The columns are `doc_id`, the document's `ROW_KEY`, `item_id`, `score`, `similarity` (1 for an
    exact match), and `start` and `end` in code points. `items` must have `item_id` and `text`.

    Full texts are searched, ignoring case and punctuation. Null or empty texts and items shorter
    than a seed never match. Duplicate rows in either input produce one match, and null ids are
    preserved. Ties go to the earliest alignment. Extra columns are ignored.
    """
    texts = keyed_texts(documents)
    ngram_size = options.seed_words
    items = materialize(_read_items(items, ngram_size), "items")
    log_probs = _word_log_probabilities(texts, items)
    ngrams = materialize(
        _mark_shared(_ngrams(items, ngram_size), options.template_items), "ngrams"
    )
    templates = materialize(
        _templates(items, ngrams.filter("shared"), options), "templates"
    )
    item_seeds = _rare_seeds(ngrams.filter("NOT shared"), log_probs, options)
    positions = _find_seed_positions(texts, item_seeds, ngram_size)
    if not templates.isEmpty():
        positions = positions.unionByName(
            _find_template_positions(texts, templates, log_probs, options)
        )

    def align_batch(batch: pa.RecordBatch) -> dict:
        return _align_candidates(batch, options)

    return map_slices(
        _candidate_texts(texts, positions, items), align_batch, _MATCHES_SCHEMA
    ).distinct()


def contamination_report(
    documents: DataFrame, items: DataFrame, options: MatchOptions = MatchOptions()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, the match count `n_items` and the best match for each row.

    The best match has the highest similarity, with ties broken by lowest `item_id`. Clean documents
    have similarity 0 and a null item, start and end. If `items` is empty, all documents are clean.
    """
    match = struct("item_id", "similarity", "start", "end")
    best_match = min_by(match, struct(-col("similarity"), "item_id", "start", "end"))
    matches = find_matches(documents, items, options).groupBy(ROW_KEY)
    summary = matches.agg(count("*").alias("n_items"), best_match.alias("best"))
    report = join_lookup(keyed_texts(documents).drop("text"), summary, ROW_KEY)
    is_contaminated = col("n_items").isNotNull().alias("contaminated")
    return report.select("doc_id", is_contaminated, "n_items", "best.*").fillna(
        0, ["n_items", "similarity"]
    )


def drop_contaminated(
    documents: DataFrame, items: DataFrame, options: MatchOptions = MatchOptions()
) -> DataFrame:
    """Drop the rows matched by `find_matches`, preserving all columns."""
    matched_keys = find_matches(documents, items, options).select(ROW_KEY).distinct()
    return join_lookup(
        keyed_rows(documents), matched_keys, ROW_KEY, "left_anti"
    ).select("row.*")


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score of the best local alignment, and its start and end in `passage`.

    Each cell packs its score into the high 32 bits and its path's start into the low 32, so no
    traceback is needed. With a linear gap penalty, gaps along a row reduce to a running maximum.
    """
    initial_row = np.arange(len(passage) + 1)
    gap_costs = initial_row * (-GAP << 32)
    row = initial_row
    best = initial_row
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH << 32, MISMATCH << 32)
        row = np.maximum(row + (GAP << 32), initial_row)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row + gap_costs) - gap_costs
        best = np.maximum(best, row)
    end = int(np.argmax(best >> 32))
    return int(best[end] >> 32), int(best[end] & 0xFFFFFFFF), end


def _words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase alphanumeric words, preserving code point offsets."""
    normalized = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    return Words.of(pc.utf8_lower(normalized), _SEPARATORS)


def _read_items(items: DataFrame, ngram_size: int) -> DataFrame:
    """Hash each item's words and n-grams, deduplicate, and add the surrogate key `item`."""

    def hash_items(batch: pa.RecordBatch) -> dict:
        words = _words(batch["text"])
        windows = Windows.of(words, ngram_size)
        return {
            "item_id": batch["item_id"],
            "words": as_lists(words.hashes().view(np.int64), words.bounds),
            "seeds": as_lists(
                windows.hashes().view(np.int64), lengths_to_offsets(windows.counts)
            ),
        }

    texts = items.select(col("item_id").cast("long"), sanitize_text().alias("text"))
    hashed = map_slices(
        texts, hash_items, "item_id long, words array<long>, seeds array<long>"
    )
    return hashed.distinct().withColumn("item", xxhash64("item_id", "words"))


def _build_bloom_filter(keys: DataFrame) -> Broadcast:
    """Build and broadcast a size-capped Bloom filter over a single column.

    If the filter saturates, more false positives reach the join.
    """
    [key_col], key_count = keys.columns, keys.count()
    cells = empty_filter(min(key_count * _FILTER_BITS_PER_KEY, _MAX_FILTER_BITS))
    chunks = keys.groupBy(pmod(key_col, lit(key_count // _KEYS_PER_ROW + 1))).agg(
        collect_set(key_col)
    )
    for _, chunk in chunks.coalesce(key_count // _KEYS_PER_ROW + 1).toLocalIterator():
        insert(cells, np.array(chunk, np.int64).view(np.uint64))
    return keys.sparkSession.sparkContext.broadcast(cells)


def _word_log_probabilities(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the log probability (`log_chance`) of each item word that occurs in the corpus."""
    word_filter = _build_bloom_filter(items.select(explode("words")))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            hashes = _words(batch["text"]).hashes()
            masked = pa.array(
                hashes.view(np.int64), mask=~contains(word_filter.value, hashes)
            )
            yield pa.record_batch(masked.value_counts().flatten(), ["word", "n"])

    partial_counts = texts.select("text").mapInArrow(count_words, "word long, n long")
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    )
    total = counts.agg(F.sum("n")).first()[0] or 1
    return counts.select("word", log(col("n") / total).alias("log_chance"))


def _ngrams(items: DataFrame, ngram_size: int) -> DataFrame:
    """Explode each `item` into n-grams with their position `at`, hash `seed` and `words`."""

    def build_ngram(seed: Column, position: Column) -> Column:
        return struct(position, seed, F.slice("words", position + 1, ngram_size))

    ngrams = items.select("item", inline(transform("seeds", build_ngram)))
    return ngrams.toDF("item", "at", "seed", "words").filter(
        col("seed") != _MASKED_WORD
    )


def _rare_seeds(
    ngrams: DataFrame, log_probs: DataFrame, options: MatchOptions
) -> DataFrame:
    """Select rare n-grams as (`seed`, `item`) pairs, skipping any with a word not in the corpus."""
    ngram_size = options.seed_words
    log_prob = col("log_chance")
    words = ngrams.select("item", "at", "seed", explode("words").alias("word"))
    scored = (
        join_lookup(words, log_probs, ["word"], "inner")
        .groupBy("item", "at", "seed")
        .agg(
            F.sum(log_prob.cast("decimal(12, 6)")).alias("log_chance"),
            count("*").alias("n"),
        )
        .filter(col("n") == ngram_size)
    )
    median = F.median(log_prob).over(Window.partitionBy("item"))
    threshold = greatest(median, log(lit(options.seed_chance)))
    rare = scored.withColumn("limit", threshold).filter(
        log_prob.cast("double") <= col("limit")
    )
    return rare.select("seed", "item").distinct()


def _mark_shared(ngrams: DataFrame, template_items: int) -> DataFrame:
    """Add a `shared` flag for n-grams that occur in enough items to be part of a template."""
    item_counts = ngrams.groupBy("seed").agg(count_distinct("item").alias("holders"))
    frequent = item_counts.filter(col("holders") > template_items)
    with_counts = join_lookup(ngrams, frequent, ["seed"]).fillna({"holders": 0})
    median = F.median("holders").over(Window.partitionBy("item"))
    return with_counts.select(
        *ngrams.columns, (col("holders") > median).alias("shared")
    )


def _templates(
    items: DataFrame, shared_ngrams: DataFrame, options: MatchOptions
) -> DataFrame:
    """Trim each item's `words` and `seeds` to their shared span, masking item-specific entries.

    Identical templates get the same `template` key. Templates no longer than a prompt are dropped,
    since they cannot produce a longer match.
    """

    def mask_and_trim(values: list[int], keep_indices: np.ndarray) -> np.ndarray:
        masked = np.full(len(values), _MASKED_WORD, np.int64)
        masked[keep_indices] = np.take(values, keep_indices)
        return masked[keep_indices.min() : keep_indices.max() + 1]

    def extract_templates(batch: pa.RecordBatch) -> dict:
        words = []
        seeds = []
        list_type = pa.list_(pa.int64())
        for row in batch.to_pylist():
            starts = np.array(row["firsts"])
            words.append(
                mask_and_trim(
                    row["words"], starts[:, None] + np.arange(options.seed_words)
                )
            )
            seeds.append(mask_and_trim(row["seeds"], starts))
        columns = {
            "words": pa.array(words, list_type),
            "seeds": pa.array(seeds, list_type),
        }
        return {"item": batch["item"]} | columns

    templated_items = items.join(
        shared_ngrams.groupBy("item").agg(collect_list("at").alias("firsts")), "item"
    )
    templates = map_slices(
        templated_items,
        extract_templates,
        "item long, words array<long>, seeds array<long>",
        "words",
    )
    long_templates = templates.filter(size("words") > options.prompt_words)
    return long_templates.withColumn("template", xxhash64("words", "seeds"))


def _find_template_positions(
    texts: DataFrame, templates: DataFrame, log_probs: DataFrame, options: MatchOptions
) -> DataFrame:
    """Find template matches longer than a prompt and expand them to all of the template's items.

    The output has the same columns as `_find_seed_positions`.
    """

    def align_batch(batch: pa.RecordBatch) -> dict:
        return _align_templates(batch, options)

    template_id = col("template")
    ngram_size = options.seed_words
    unique_templates = templates.select(
        template_id.alias("item"), template_id.alias("item_id"), "words", "seeds"
    )
    unique_templates = materialize(unique_templates.distinct(), "distinct-templates")
    positions = _find_seed_positions(
        texts,
        _rare_seeds(_ngrams(unique_templates, ngram_size), log_probs, options),
        ngram_size,
    )
    schema = "id_hash int, text_hash long, template long, position long"
    matches = materialize(
        map_slices(
            _candidate_texts(texts, positions, unique_templates), align_batch, schema
        ),
        "copies",
    )
    item_matches = join_lookup(
        matches, templates.select("template", "item"), ["template"], "inner"
    )
    return item_matches.drop("template")


def _find_seed_positions(
    texts: DataFrame, seeds: DataFrame, ngram_size: int
) -> DataFrame:
    """Return the `ROW_KEY`, `position` and `item` of each seed occurrence in the documents."""
    seeds = materialize(seeds, "seeds")
    hits = materialize(
        _seed_hits(texts, _build_bloom_filter(seeds.select("seed")), ngram_size),
        "seed-hits",
    )
    return join_lookup(hits, seeds, ["seed"], "inner").drop("seed")


def _candidate_texts(
    texts: DataFrame, positions: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the texts that appear in `positions`, with their candidate items in column `of`."""
    hits = positions.groupBy(*ROW_KEY, "item").agg(
        collect_set("position").alias("positions")
    )
    hits_by_doc = join_lookup(hits, items.drop("seeds"), ["item"], "inner").groupBy(
        ROW_KEY
    )
    candidates = hits_by_doc.agg(
        collect_list(struct("item_id", "words", "positions")).alias("of")
    )
    return join_lookup(texts, candidates, ROW_KEY, "inner")


def _seed_hits(texts: DataFrame, seed_filter: Broadcast, ngram_size: int) -> DataFrame:
    """Return the document n-grams that pass the seed Bloom filter, with their word `position`."""

    def scan_batch(batch: pa.RecordBatch) -> dict:
        windows = Windows.of(_words(batch["text"]), ngram_size)
        hashes = windows.hashes()
        hits = np.flatnonzero(contains(seed_filter.value, hashes))
        row_indices = windows.owners[hits]
        columns = {"seed": hashes[hits].view(np.int64)}
        columns["position"] = hits - lengths_to_offsets(windows.counts)[row_indices]
        return {name: batch[name].take(row_indices) for name in ROW_KEY} | columns

    return map_slices(
        texts, scan_batch, "id_hash int, text_hash long, seed long, position long"
    )


def _passage_ranges(positions: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Yield the word ranges within `radius` of a seed, merging adjacent or overlapping ones."""
    sorted_positions = np.sort(positions)
    for cluster in np.split(
        sorted_positions, np.flatnonzero(np.diff(sorted_positions) > 2 * radius) + 1
    ):
        yield max(0, cluster[0] - radius), cluster[-1] + radius


def _iter_candidate_alignments(
    batch: pa.RecordBatch, words: Words
) -> Iterator[tuple[int, int | None, int, list]]:
    """Yield each candidate's row index, `item_id`, item length and best alignment per passage.

    An alignment is a tuple of its score and the first and last indices it covers in `words`.
    """
    hashes = words.hashes().view(np.int64)
    for row_index, candidates in enumerate(batch["of"].to_pylist()):
        offset = words.bounds[row_index]
        text = hashes[offset : words.bounds[row_index + 1]]
        for candidate in candidates:
            item = np.array(candidate["words"])
            alignments = []
            # Beyond this distance from the seed, gap penalties exceed the item's maximum score.
            radius = len(item) * (1 + MATCH // -GAP)
            for low, high in _passage_ranges(candidate["positions"], radius):
                score, start, end = smith_waterman(item, text[low:high])
                alignments.append((score, offset + low + start, offset + low + end - 1))
            yield row_index, candidate["item_id"], len(item), alignments


def _align_templates(batch: pa.RecordBatch, options: MatchOptions) -> dict:
    words = _words(batch["text"])
    matches = [
        (row_index, template_id, first_word)
        for row_index, template_id, length, alignments in _iter_candidate_alignments(
            batch, words
        )
        for score, first_word, last_word in alignments
        if score >= options.needed_score(length)
        and last_word - first_word >= options.prompt_words
    ]
    row_indices, template_ids, first_words = (
        np.array(matches, np.int64).reshape(-1, 3).T
    )
    columns = {
        "template": template_ids,
        "position": first_words - words.bounds[row_indices],
    }
    return {name: batch[name].take(row_indices) for name in ROW_KEY} | columns


def _align_candidates(batch: pa.RecordBatch, options: MatchOptions) -> dict:
    words = _words(batch["text"])
    item_ids, matches = [], []
    for row_index, item_id, length, alignments in _iter_candidate_alignments(
        batch, words
    ):
        best = max(alignments, key=lambda alignment: alignment[0])
        if best[0] >= options.needed_score(length):
            item_ids.append(item_id)
            matches.append((row_index, length, *best))

    row_indices, lengths, scores, first_words, last_words = (
        np.array(matches, np.int64).reshape(-1, 5).T
    )
    code_points = lengths_to_offsets(utf8_start_mask(words.data))
    text_offsets = code_points[words.text_bounds[row_indices]]
    return {name: batch[name].take(row_indices) for name in ("doc_id", *ROW_KEY)} | {
        "item_id": pa.array(item_ids, pa.int64()),
        "score": scores,
        "similarity": scores / (MATCH * lengths),
        "start": code_points[words.starts[first_words]] - text_offsets,
        "end": code_points[words.ends[last_words]] - text_offsets,
    }

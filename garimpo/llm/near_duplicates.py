"""Group near-duplicate documents using sketches, LSH banding and exact verification.

Only the connected components are needed, so pairs already known to be connected can be skipped.
The stages run from cheapest to most expensive, each handling only what is still unresolved:

1. Collapse documents with identical shingle sets to one representative.
2. Compare the members of each bucket with its two pivots. This takes linear time and connects
   nearly all true duplicates.
3. In buckets that still span several components, prune members with too many unique shingles to
   reach the threshold. This resolves the buckets caused by shared boilerplate.
4. Compare the remaining members pairwise within each bucket, in tiles of bounded size. Each tile
   returns a spanning forest rather than all matching pairs.

No bucket or candidate is dropped, and every edge is verified on the exact shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from garimpo.llm.arrays import as_binary, as_lists, map_slices, split_batches
from garimpo.llm.corpus import keyed_texts
from garimpo.llm.sketching import Banding, ShingleSets
from garimpo.operators.components import with_component
from garimpo.operators.lookup import Lookup, join_lookup, salted_join
from garimpo.sources.workspace import materialize

_SKETCH_SLICE_BYTES = 4 << 20
# A tile is a pair of blocks. Block size is measured in shingles, plus a fixed overhead per text.
_BLOCK_WEIGHT = 400_000
_TEXT_WEIGHT = 800


@dataclass(frozen=True)
class SimilarityOptions:
    """Options for near-duplicate detection.

    Two texts match if the Jaccard similarity of their shingle sets is at least `threshold`.
    `miss_chance` bounds the probability that a pair exactly at the threshold shares no bucket;
    the false-negative rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_bins: int = 256
    miss_chance: float = 1e-5

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(f"unusable similarity: {self}")

    def reached(self, intersection, union):
        """Check whether `intersection / union` meets the threshold, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return intersection * ratio.denominator >= union * ratio.numerator


def find_groups(
    documents: DataFrame, similarity: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Group near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    `component_id` is the minimum id in the connected component, and that document is `kept`.
    Full texts are compared. Texts that are null or have no words have no shingles and never match.
    Rows that share an id are versions of one document and belong to the same group. Rows with a
    null id are not compared: they have a null component and are kept. Extra columns are ignored.
    """
    texts = keyed_texts(documents).select("doc_id", "text")
    signatures = materialize(_compute_signatures(texts, similarity), "signatures")
    comparable = signatures.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    exact_edges, representatives = _split_exact_duplicates(comparable)

    members = materialize(_bucket_members(representatives), "bucket-members")
    candidates = join_lookup(
        texts, members.select("doc_id").distinct(), ["doc_id"], "left_semi"
    )
    texts = materialize(candidates.distinct(), "candidate-texts")
    edges = materialize(_links_to_pivots(members, texts, similarity), "links")
    non_pivots = members.filter(~array_contains("pivots", col("doc_id"))).drop("pivots")
    unresolved = _unresolved_members(with_component(non_pivots, "doc_id", edges))
    if not unresolved.isEmpty():
        unmatchable = _unmatchable_members(unresolved, texts, similarity)
        unresolved = _unresolved_members(
            join_lookup(unresolved, unmatchable, ["doc_id"], "left_anti")
        )
        edges = edges.union(_links_in_tiles(unresolved, texts, similarity))

    labeled = with_component(
        signatures.select("doc_id", "n_shingles"), "doc_id", edges.union(exact_edges)
    )
    min_ids = labeled.groupBy("component").agg(F.min("doc_id").alias("least"))
    with_min_id = join_lookup(
        labeled, min_ids.filter(col("least") != col("component")), ["component"]
    )
    component_id = coalesce("least", "component")
    is_canonical = component_id.eqNullSafe(col("doc_id"))
    return with_min_id.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Return the documents that `find_groups` marks as `kept`, preserving all columns.

    Rows that share an id are deduplicated deterministically by value. Rows with a null id are kept.
    """
    row_counts = find_groups(documents, similarity).groupBy("doc_id", "kept").count()
    duplicate_ids = Lookup.of(
        row_counts.filter(~col("kept") | (col("count") > 1)).drop("count")
    )
    rows = documents.select("doc_id", struct("*").alias("row"))
    deduplicated = join_lookup(rows, duplicate_ids, ["doc_id"], "left_anti")
    multi_version_ids = duplicate_ids.part(duplicate_ids.table.filter("kept"))
    if not multi_version_ids.table.isEmpty():
        versions = join_lookup(
            rows, multi_version_ids, ["doc_id"], "left_semi"
        ).groupBy("doc_id")
        deduplicated = deduplicated.union(
            versions.agg(min_by("row", col("row").cast("string")))
        )
    return deduplicated.select("row.*")


def _compute_signatures(texts: DataFrame, similarity: SimilarityOptions) -> DataFrame:
    banding = Banding.for_threshold(
        similarity.threshold, similarity.sketch_bins, similarity.miss_chance
    )

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        sets = ShingleSets.of(batch["text"], similarity.shingle_words)
        offsets = np.arange(len(batch) + 1)
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": sets.sizes,
            "fingerprint": as_binary(sets.fingerprints().ravel(), 2 * offsets),
            "buckets": as_lists(
                banding.keys(sets).ravel().view(np.int64), banding.bands * offsets
            ),
        }

    schema = "doc_id long, n_shingles long, fingerprint binary, buckets array<long>"
    return map_slices(texts, sketch_batch, schema, limit=_SKETCH_SLICE_BYTES)


def _split_exact_duplicates(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the edges from exact duplicates to their representatives, and the representatives.

    Each distinct shingle set is represented by the document with the lowest id.
    """
    min_id = F.min("doc_id").alias("a")
    doc_count = count("*").alias("n")
    groups = signatures.groupBy("fingerprint").agg(min_id, doc_count)
    joined = join_lookup(
        signatures, groups.filter(col("n") > 1).drop("n"), ["fingerprint"]
    )
    is_duplicate = coalesce("a", "doc_id") != col("doc_id")
    return joined.filter(is_duplicate).select(
        "a", col("doc_id").alias("b")
    ), joined.filter(~is_duplicate)


def _bucket_members(signatures: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, each with its bucket's `pivots`.

    One pivot has the lowest id. The other has the fewest shingles: when texts are small additions
    to a common template, that one is the most similar to all the others.
    """
    members = signatures.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    size_then_hash = shiftleft("n_shingles", 32) + F.hash("doc_id")
    pivots = array_distinct(array(F.min("doc_id"), min_by("doc_id", size_then_hash)))
    buckets = members.groupBy("bucket").agg(
        pivots.alias("pivots"), count("*").alias("n")
    )
    return join_lookup(
        members, buckets.filter(col("n") > 1).drop("n"), ["bucket"], "inner"
    )


def _links_to_pivots(
    members: DataFrame, texts: DataFrame, similarity: SimilarityOptions
) -> DataFrame:
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in split_batches(split_batches(batches), by="pivot_text"):
            encoded = pa.concat_arrays(
                [pairs["text"], pairs["pivot_text"]]
            ).dictionary_encode()
            sets = ShingleSets.of(
                encoded.dictionary, similarity.shingle_words, exact=True
            )
            pair_indices = encoded.indices.to_numpy().reshape(2, -1)
            overlaps = np.array(
                [len(np.intersect1d(sets[a], sets[b], True)) for a, b in pair_indices.T]
            )
            is_similar = similarity.reached(
                overlaps, sets.sizes[pair_indices].sum(axis=0) - overlaps
            )
            yield pairs.filter(is_similar & (overlaps > 0)).select(["a", "doc_id"])

    pairs = members.select(explode("pivots").alias("a"), "doc_id")
    pairs = materialize(
        pairs.filter(col("a") != col("doc_id")).distinct(), "pivot-pairs"
    )
    with_pivot_text = salted_join(pairs, texts.toDF("a", "pivot_text"), ["a"], "inner")
    text_pairs = with_pivot_text.join(texts.hint("merge"), "doc_id")
    return text_pairs.mapInArrow(verify_pairs, "a long, doc_id long").toDF("a", "b")


def _unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span several components, with block counts for tiling.

    A bucket's largest component by weight is `settled`: its members need not be compared with
    each other. It is split into `settled_blocks` blocks, and the rest into `loose_blocks`.
    """
    members = members.select("bucket", "doc_id", "n_shingles", "component")

    def count_blocks(weight: Column) -> Column:
        return ceil(weight / _BLOCK_WEIGHT)

    weight = F.sum(col("n_shingles") + _TEXT_WEIGHT).alias("weight")
    components = members.groupBy("bucket", "component").agg(weight)
    buckets = components.groupBy("bucket").agg(
        max_by("component", "weight").alias("settled"),
        count_blocks(F.max("weight")).alias("settled_blocks"),
        count_blocks(F.sum("weight") - F.max("weight")).alias("loose_blocks"),
    )
    unresolved_buckets = buckets.filter(col("loose_blocks") > 0)
    return materialize(
        join_lookup(members, unresolved_buckets, ["bucket"], "inner"), "undecided"
    )


def _unmatchable_members(
    members: DataFrame, texts: DataFrame, similarity: SimilarityOptions
) -> DataFrame:
    """Return the members with too many unique shingles to reach the threshold with any other."""

    def compute_shingles(batch: pa.RecordBatch) -> dict:
        sets = ShingleSets.of(batch["text"], similarity.shingle_words)
        shingles = as_lists(sets.elements.view(np.int64), sets.bounds)
        return {"doc_id": batch["doc_id"], "shingles": shingles}

    sizes = Lookup.of(
        members.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    )
    texts = join_lookup(texts, sizes, ["doc_id"], "inner")
    sets = map_slices(texts, compute_shingles, "doc_id long, shingles array<long>")
    docs_by_shingle = sets.select(
        "doc_id", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unique_shingles = docs_by_shingle.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("n")
    ).filter("n = 1")
    unique_counts = unique_shingles.groupBy("doc_id").agg(count("*").alias("own"))
    single_version_docs = (
        texts.groupBy("doc_id", "n_shingles").count().filter(col("count") == 1)
    )
    size = col("n_shingles")
    is_unmatchable = ~similarity.reached(size - col("own"), size)
    return (
        unique_counts.join(single_version_docs, "doc_id")
        .filter(is_unmatchable)
        .select("doc_id")
    )


def _links_in_tiles(
    members: DataFrame, texts: DataFrame, similarity: SimilarityOptions
) -> DataFrame:
    """Find edges by comparing pairs of blocks in each bucket, unless both blocks are `settled`."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        sets = ShingleSets.of(
            tile["text"].combine_chunks(), similarity.shingle_words, exact=True
        )
        overlaps = sets.overlaps()
        components = tile["component"].to_numpy()
        is_similar = similarity.reached(
            overlaps, sets.sizes[:, None] + sets.sizes - overlaps
        )
        roots = _component_roots(
            is_similar & (overlaps > 0) | (components[:, None] == components)
        )
        is_new_edge = components[roots] != components
        return pa.table(
            {"a": components[roots][is_new_edge], "b": components[is_new_edge]}
        )

    n_loose = col("loose_blocks")
    n_settled = col("settled_blocks")
    doc_hash = xxhash64("doc_id")
    is_settled = col("component") == col("settled")
    block_id = when(is_settled, n_loose + pmod(doc_hash, n_settled)).otherwise(
        pmod(doc_hash, n_loose)
    )
    max_partner_id = when(is_settled, n_loose).otherwise(n_loose + n_settled) - 1
    partner_ids = array_remove(sequence(lit(0).cast("long"), max_partner_id), block_id)
    replicated = members.join(texts.hint("merge"), "doc_id").select(
        "bucket",
        "component",
        "text",
        block_id.alias("block"),
        explode(partner_ids).alias("partner"),
    )
    tile_keys = {"low": least("block", "partner"), "high": greatest("block", "partner")}
    tiles = replicated.withColumns(tile_keys).groupBy("bucket", "low", "high")
    return tiles.applyInArrow(build_spanning_forest, "a long, b long")


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component.

    `adjacency` must be a symmetric boolean matrix with a true diagonal.
    """
    roots = np.arange(len(adjacency))
    while True:
        new_roots = np.where(adjacency, roots, len(roots)).min(axis=1)
        if (new_roots == roots).all():
            return roots
        roots = new_roots[new_roots]

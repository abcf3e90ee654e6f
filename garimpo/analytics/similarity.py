"""Similar-posting recommendations with a guaranteed approximation bound.

Postings with identical features share a profile. A profile's blocking keys are all subsets obtained
by dropping up to `depth` of its features. Two profiles that differ by no more than that share the
bucket for their intersection, and within that bucket the postings with the fewest features are the
most similar. Each bucket can therefore keep only its top postings without losing a better match.
Each single feature is also a blocking key, so a profile gets a full set of matches if one exists.
Cost scales with the number of profiles, not pairs. Each profile has hundreds of candidates, so they
are scored and pruned map-side, before the shuffle.

Any posting missed by blocking has a known upper bound on its similarity. The depth increases until
the total similarity of the matches reaches the required fraction of the total those bounds allow.
"""

import logging
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_union,
    col,
    collect_list,
    desc,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    lower,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from garimpo.analytics.selection import filter_non_empty
from garimpo.analytics.skills import with_skills
from garimpo.functions.text import words
from garimpo.operators.lookup import Lookup, join_lookup
from garimpo.operators.ranking import top_per_group
from garimpo.sources.tables import ensure_min_partitions
from garimpo.sources.workspace import checkpoint

log = logging.getLogger(__name__)

# Only this many of a profile's rarest features can be dropped, which caps the number of subsets.
_MAX_DROPPED_FEATURES = 14
_DEPTHS = (1, 3, 6, _MAX_DROPPED_FEATURES)


def similar_postings(
    postings: DataFrame, count: int = 5, quality: float = 0.9
) -> DataFrame:
    """Return up to `count` similar postings from other employers for each posting with skills.

    Similarity is the Jaccard index over skills and title words. The returned similarities sum to
    at least `quality` times the total for the exact top matches. If postings with very many
    features prevent verifying this bound, log a warning and return the best matches found.
    """
    skills = transform("skills", lambda skill: lower(skill))
    features = sort_array(array_union(skills, words("nome_vaga", digits=False)))
    eligible = with_skills(filter_non_empty(postings, "empresa"))
    # Keep both keys compact, as they are shuffled with every row. Features never contain spaces.
    keys = xxhash64("empresa").alias("employer"), array_join(features, " ").alias(
        "features"
    )
    eligible = checkpoint(eligible.select("id", *keys))
    profiles = _build_feature_profiles(eligible, count)
    hash_lookup = Lookup.of(profiles.select(col("profile").alias("other"), "hashes"))
    fallback_matches = checkpoint(
        _find_bucket_matches(
            _single_feature_blocking_keys(profiles), hash_lookup, count
        )
    )

    from_other_employers = F.filter(
        "candidates", lambda candidate: candidate["employer"] != col("employer")
    )
    lower_bound = 0.0
    for depth in _DEPTHS:
        subset_matches = _find_bucket_matches(
            _subset_blocking_keys(profiles, depth), hash_lookup, count
        )
        matched = join_lookup(
            eligible,
            _rank_candidates(subset_matches.union(fallback_matches), profiles, count),
            ["features"],
        )
        matched = matched.withColumn("best", F.slice(from_other_employers, 1, count))
        previous_bound = lower_bound
        lower_bound = _quality_lower_bound(matched, depth)
        if lower_bound >= quality or math.isclose(lower_bound, previous_bound):
            break
    if lower_bound < quality:
        log.warning(
            "only %.0f%% of the best similarities could be proven", 100 * lower_bound
        )

    return matched.select("id", posexplode("best").alias("position", "other")).select(
        "id",
        col("other.id").alias("similar_id"),
        (col("position") + 1).alias("rank"),
        "other.similarity",
    )


def _build_feature_profiles(postings: DataFrame, count: int) -> DataFrame:
    """Build one profile per set of `features`, with its top `offers` and `hashes` (rarest first)."""
    offers = collect_list(struct("id", "employer")).alias("offers")
    feature_sets = _top_offers_per_key(postings, "features", [], count).groupBy(
        "features"
    )
    feature_sets = checkpoint(feature_sets.agg(F.min("id").alias("profile"), offers))
    exploded = feature_sets.select(
        "profile", explode(split("features", " ")).alias("name")
    )
    by_rarity = sort_array(
        collect_list(struct("count", xxhash64("name").alias("hash")))
    )
    with_counts = join_lookup(exploded, exploded.groupBy("name").count(), ["name"])
    profile_hashes = with_counts.groupBy("profile").agg(
        by_rarity["hash"].alias("hashes")
    )
    return ensure_min_partitions(
        checkpoint(
            feature_sets.join(profile_hashes, "profile").withColumn(
                "size", F.size("hashes")
            )
        )
    )


def _quality_lower_bound(matched: DataFrame, depth: int) -> float:
    """Return the total similarity found as a fraction of the upper bound for exact top matches."""
    # A missed posting differs by more than `depth` features, or one of the pair has many features.
    size = F.size(split("features", " "))
    similarity = col("other.similarity")
    upper_bound = least(
        size / least(size + depth + 1, lit(_MAX_DROPPED_FEATURES + 1)), lit(1)
    )
    top_matches = matched.withColumn("other", explode("best"))
    return (
        top_matches.agg(
            F.sum(similarity) / F.sum(greatest(similarity, upper_bound))
        ).first()[0]
        or 1
    )


def _rank_candidates(matches: DataFrame, profiles: DataFrame, count: int) -> DataFrame:
    """Return the top `candidates` per feature set, sorted by descending exact similarity."""
    # Matches per profile are bounded, so the following steps can all reuse a single shuffle.
    deduplicated = matches.repartition("profile").distinct().drop("other")
    candidate = struct(
        (-col("similarity")).alias("order"), "id", "employer", "similarity"
    )
    return (
        _top_offers_per_key(deduplicated, "profile", [desc("similarity")], count)
        .groupBy("profile")
        .agg(sort_array(collect_list(candidate)).alias("candidates"))
        .join(profiles.select("profile", "features"), "profile")
        .drop("profile")
    )


def _find_bucket_matches(keys: DataFrame, hash_lookup: Lookup, count: int) -> DataFrame:
    """Find offers that share a blocking key with each profile and compute exact `similarity`."""
    offers = keys.select(
        "subset", "size", col("profile").alias("other"), inline("offers")
    )
    top_offers = _top_offers_per_key(
        offers, "subset", ["size", xxhash64("subset", "other")], count
    )
    top_offers = join_lookup(
        checkpoint(top_offers.drop("size")), hash_lookup, ["other"]
    )
    offer = struct("other", "id", "employer", col("hashes").alias("other_hashes"))
    buckets = top_offers.groupBy("subset").agg(collect_list(offer).alias("filed"))

    matches = join_lookup(
        keys.select("subset", "profile", "hashes"), buckets, ["subset"], "inner"
    )
    matches = matches.select("profile", "hashes", inline("filed"))
    overlap = F.size(array_intersect("hashes", "other_hashes"))
    similarity = (
        overlap / (F.size("hashes") + F.size("other_hashes") - overlap)
    ).alias("similarity")
    return _prune_matches(
        matches.select("profile", "other", "id", "employer", similarity), count
    )


def _prune_matches(matches: DataFrame, count: int) -> DataFrame:
    """Within each Arrow batch, drop matches that cannot rank among a profile's top candidates.

    A window function would first have to sort, and possibly spill, all rows in the task.
    """
    sort_keys = [("similarity", "descending"), ("id", "ascending")]

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = (
                pa.table(batch)
                .group_by(batch.column_names, use_threads=False)
                .aggregate([])
            )
            candidates = candidates.sort_by(sort_keys, null_placement="at_start")
            top_rows = candidates.select(["profile", "employer"]).to_pandas(
                use_threads=False
            )
            top_rows = top_rows.groupby(["profile", "employer"], sort=False).head(count)
            top_rows = top_rows.groupby("profile", sort=False).head(2 * count)
            yield from candidates.take(top_rows.index.to_numpy()).to_batches()

    return matches.mapInArrow(prune_batches, matches.schema)


def _subset_blocking_keys(profiles: DataFrame, depth: int) -> DataFrame:
    """Generate a blocking key for each feature subset of a profile by XORing its hashes."""
    full_set_hash = aggregate(
        "hashes", lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
    )
    subsets = profiles.withColumns(
        {
            "subset": full_set_hash,
            "rarest": F.slice("hashes", 1, _MAX_DROPPED_FEATURES),
            "dropped": lit(-1),
        }
    )
    # Features are dropped in ascending index order; the index past the end is a no-op.
    end_index = F.size("rarest")
    next_index = explode(sequence(least(col("dropped") + 1, end_index), end_index))
    subset_hash = col("subset").bitwiseXOR(zeroifnull(get("rarest", "dropped")))
    for _ in range(depth):
        subsets = subsets.withColumn("dropped", next_index).withColumn(
            "subset", subset_hash
        )
    return subsets.where(col("subset") != 0).select(
        "subset", "size", "profile", "hashes", "offers"
    )


def _single_feature_blocking_keys(profiles: DataFrame) -> DataFrame:
    """Generate single-feature blocking keys with the same schema as `_subset_blocking_keys`."""
    # A feature's bucket keeps its smallest profiles. To cover large ones, also keep a random sample
    # per log2 size band. Size is zeroed there so that each feature samples different profiles.
    feature_key = struct(xxhash64("one").alias("subset"), "size")
    size_band_key = xxhash64("one", floor(log2("size"))).alias("subset")
    blocking_keys = inline(
        array(feature_key, struct(size_band_key, lit(0).alias("size")))
    )
    exploded = profiles.withColumn("one", explode("hashes"))
    return exploded.select(blocking_keys, "profile", "hashes", "offers")


def _top_offers_per_key(
    offers: DataFrame, key: str, order: list[Column | str], count: int
) -> DataFrame:
    """Keep enough offers per key to retain the top `count` after excluding any one employer."""
    per_employer = top_per_group(offers, [key, "employer"], [*order, "id"], count).drop(
        "rank"
    )
    return top_per_group(per_employer, [key], [*order, "id"], 2 * count).drop("rank")

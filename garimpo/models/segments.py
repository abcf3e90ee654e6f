"""Job market segmentation by required skills, regardless of job title."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    arrays_zip,
    broadcast,
    col,
    inline,
    lit,
    transform,
    zip_with,
)

from garimpo.analytics.skills import with_skills
from garimpo.operators.lookup import join_lookup
from garimpo.sources.workspace import checkpoint
from garimpo.vocabulary import SKILLS


@dataclass(frozen=True)
class Segments:
    """The result of `skill_segments`.

    Attributes:
        postings: One row per posting, with its number of `skills`, its `cluster`, and the squared
            `distance` to the cluster centroid.
        profiles: One row per cluster and skill, with the cluster's number of `postings` and the
            `share` of them that mention the skill.
    """

    postings: DataFrame
    profiles: DataFrame


def skill_segments(
    postings: DataFrame, num_clusters: int = 8, seed: int = 1
) -> Segments:
    """Cluster the postings that have skills using k-means.

    The model is trained on distinct skill sets, weighted by their posting counts.
    """
    posting_skills = checkpoint(with_skills(postings).select("id", "skills"))
    flags = transform(
        lit(list(SKILLS)), lambda s: array_contains("skills", s).cast("double")
    )
    skill_sets = posting_skills.groupBy("skills").count().sortWithinPartitions("skills")
    skill_sets = checkpoint(skill_sets.withColumn("flags", flags))
    assigned = checkpoint(_assign_clusters(skill_sets, num_clusters, seed))

    size = F.sum("count")
    shares = [F.sum(col("flags")[i] * col("count")) / size for i in range(len(SKILLS))]
    centroids = checkpoint(
        assigned.groupBy("cluster").agg(
            size.alias("postings"), array(*shares).alias("share")
        )
    )
    sq_diffs = zip_with("flags", "share", lambda flag, share: F.pow(flag - share, 2))
    # There is one centroid per cluster, so the table is small enough to broadcast.
    distances = assigned.join(broadcast(centroids), "cluster").select(
        "skills",
        "cluster",
        aggregate(sq_diffs, lit(0.0), lambda a, b: a + b).alias("distance"),
    )
    return Segments(
        postings=join_lookup(posting_skills, distances, ["skills"]).select(
            "id", F.size("skills").alias("skills"), "cluster", "distance"
        ),
        profiles=centroids.withColumn("skill", lit(list(SKILLS))).select(
            "cluster", "postings", inline(arrays_zip("skill", "share"))
        ),
    )


def _assign_clusters(skill_sets: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    if skill_sets.isEmpty():
        return skill_sets.withColumn("cluster", lit(0))
    points = skill_sets.withColumn("features", array_to_vector("flags"))
    kmeans = KMeans(
        k=num_clusters, weightCol="count", predictionCol="cluster", tol=0.02, seed=seed
    )
    return kmeans.fit(points).transform(points).drop("features")

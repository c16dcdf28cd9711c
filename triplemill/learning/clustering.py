"""Group subjects by which predicates they have, to reveal kinds of records and what each kind lacks."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    element_at,
    explode,
    lit,
    max_by,
    size,
    sort_array,
    struct,
)

from triplemill.scale.joins import balanced_join
from triplemill.scale.ordering import top_rows
from triplemill.scale.pinning import Pinned, pin

# Each cluster centre has one number per predicate and is sent to every executor.
MAX_PREDICATES = 1_000_000

# The seeding samples by partition, so the partitioning depends on the data alone and not on the cluster.
_SIGNATURES_PER_PARTITION = 50_000


def cluster_subjects(facts: DataFrame, k: int = 8, seed: int = 0) -> DataFrame:
    """``(subject, predicates, cluster)`` by k-means over 0/1 vectors of predicates.

    Subjects with the same predicates, a *shape*, are one weighted point, so training cost follows the number
    of distinct shapes. All ``k`` clusters are used if there are that many shapes.
    """
    subjects = pin(
        facts.where(col("subject").isNotNull())
        .groupBy("subject")
        .agg(sort_array(collect_set("predicate")).alias("shape"))
    ).frame
    shapes = pin(subjects.groupBy("shape").agg(count("*").alias("weight")))
    clustered = (
        _run_k_means(shapes, k, seed)
        if shapes.rows > k > 1
        else shapes.frame.withColumn("cluster", lit(0))
    )
    assigned = balanced_join(subjects, _fill_empty_clusters(clustered, k), "shape")
    return assigned.select("subject", size("shape").alias("predicates"), "cluster")


def _run_k_means(shapes: Pinned, k: int, seed: int) -> DataFrame:
    listed = (
        shapes.frame.select(explode("shape"))
        .distinct()
        .limit(MAX_PREDICATES + 1)
        .collect()
    )
    if len(listed) > MAX_PREDICATES:
        raise ValueError(
            f"cannot cluster by more than {MAX_PREDICATES} distinct predicates"
        )
    vectorizer = CountVectorizerModel.from_vocabulary(
        sorted(row[0] for row in listed), "shape", "features"
    )
    partitions = shapes.rows // _SIGNATURES_PER_PARTITION + 1
    points = vectorizer.transform(
        shapes.frame.repartition(partitions, "shape").sortWithinPartitions("shape")
    )
    model = KMeans(k=k, seed=seed, weightCol="weight", predictionCol="cluster").fit(
        points
    )
    return model.transform(points).drop("features")


def _fill_empty_clusters(clustered: DataFrame, k: int) -> DataFrame | Pinned:
    """Give each unused cluster one of the commonest shapes that is not the commonest of its own cluster."""
    shapes = pin(clustered, used=collect_set("cluster"))
    unused = sorted(set(range(k)) - set(shapes.metrics["used"]))
    if not unused:
        return shapes
    anchors = shapes.frame.groupBy("cluster").agg(
        max_by("shape", struct("weight", "shape")).alias("shape")
    )
    movable = shapes.frame.join(broadcast(anchors), "shape", "left_anti")
    moves = top_rows(movable, [desc("weight"), "shape"], len(unused)).select(
        "shape", element_at(lit(unused), col("rank")).alias("new")
    )
    return shapes.frame.join(broadcast(moves), "shape", "left").withColumn(
        "cluster", coalesce("new", "cluster")
    )

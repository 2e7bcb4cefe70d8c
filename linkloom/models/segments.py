"""Cluster individuals by activity into segments such as typical users, cookie churners and multi-device users."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, log1p

from linkloom.functions import ids
from linkloom.operators.edges import filter_merges
from linkloom.operators.skew import skew_join
from linkloom.schema import EDGE_DATE, INDIVIDUAL, NODE
from linkloom.sources.result_tables import publish
from linkloom.sources.workspace import materialize

MEASURES = ["cookies", "devices", "active_days"]
FEATURES = [f"log_{name}" for name in MEASURES]


def compute_activity_measures(edges: DataFrame) -> DataFrame:
    """Count distinct cookies, non-cookie nodes and active days per individual over all merge edges."""
    is_cookie = ids.is_cookie(col(NODE))
    node_counts = (
        filter_merges(edges)
        .select(INDIVIDUAL, NODE)
        .distinct()
        .groupBy(INDIVIDUAL)
        .agg(
            count_if(is_cookie).alias("cookies"), count_if(~is_cookie).alias("devices")
        )
    )
    active_days = (
        filter_merges(edges)
        .groupBy(INDIVIDUAL)
        .agg(count_distinct(EDGE_DATE).alias("active_days"))
    )
    return node_counts.join(active_days, INDIVIDUAL)


def segment_individuals(
    edges: DataFrame, centroids_path: str, num_segments: int = 5, num_restarts: int = 3
) -> DataFrame:
    """Assign each individual a ``segment`` using k-means on the log1p-transformed measures.

    Individuals with identical measures are aggregated into one weighted point, leaving a few thousand
    points regardless of input size. This makes multiple restarts cheap; the lowest-cost model is kept.
    Each segment's centroid and size are published to ``centroids_path``.
    """
    activity = materialize(compute_activity_measures(edges))
    weighted = activity.groupBy(*MEASURES).agg(count("*").alias("individuals"))
    log_features = {
        feature: log1p(measure) for feature, measure in zip(FEATURES, MEASURES)
    }
    points = materialize(weighted.withColumns(log_features).sort(*MEASURES))
    assignments = materialize(_fit_kmeans(points, num_segments, num_restarts))
    means = [
        (F.sum(col(feature) * col("individuals")) / F.sum("individuals")).alias(feature)
        for feature in FEATURES
    ]
    publish(
        assignments.groupBy("segment").agg(
            F.sum("individuals").alias("individuals"), *means
        ),
        centroids_path,
    )
    return skew_join(
        activity, assignments.select(*MEASURES, "segment"), MEASURES, "inner"
    )


def _fit_kmeans(points: DataFrame, num_segments: int, num_restarts: int) -> DataFrame:
    if points.isEmpty():
        return points.withColumn("segment", lit(0))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        points
    )
    # The block solver fails when there are fewer distinct points than segments.
    kmeans = KMeans(
        k=num_segments,
        weightCol="individuals",
        predictionCol="segment",
        maxIter=100,
        tol=1e-9,
        solver="row",
    )
    with ThreadPoolExecutor(num_restarts) as pool:
        models = list(
            pool.map(
                lambda seed: kmeans.fit(vectors, {kmeans.seed: seed}),
                range(num_restarts),
            )
        )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(vectors)
        .drop("features")
    )

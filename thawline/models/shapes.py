"""Similarity search and clustering for the dimensionless break-up hydrographs from ``compute_event_shapes``."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thawline.operators.breakups import SHAPE_DAYS
from thawline.operators.nearest import find_nearest_neighbours
from thawline.series import EVENT_KEY
from thawline.sinks.scratch import materialize

MAX_PROBED_CELLS = 24
_SEEDS = range(10)
# An invalid flow can yield a ratio whose square overflows. Searches clamp to this bound; reported distances do not.
_MIN_RATIO = -1e140


def _clamped_shape() -> Column:
    return F.transform("shape", lambda ratio: F.greatest(ratio, F.lit(_MIN_RATIO)))


def _euclidean_distance(left: Column | str, right: Column | str) -> Column:
    """Compute the Euclidean distance using ``hypot``, which scales before squaring to avoid overflow."""
    differences = F.zip_with(
        left, right, lambda x, y: F.when(x == y, 0.0).otherwise(x - y)
    )
    return F.aggregate(
        differences, F.lit(0.0), lambda acc, difference: F.hypot(acc, difference)
    )


def find_similar_events(shapes: DataFrame, k: int = 5) -> DataFrame:
    """Find each event's ``k`` nearest neighbours by shape across all gages, excluding the event itself.

    Each shape probes only its ``MAX_PROBED_CELLS`` closest cells, so the cost per shape does not grow with the
    dataset. On large datasets the search is approximate and may miss a few true neighbours. Distances are exact.
    """
    points = materialize(
        shapes.select(F.struct(*EVENT_KEY).alias("id"), "shape"), "shapes"
    )
    neighbours = find_nearest_neighbours(
        points.withColumn("vector", _clamped_shape()), k, most_visits=MAX_PROBED_CELLS
    )
    pairs = neighbours.join(points, "id").join(
        points.toDF("neighbour", "analog_shape"), "neighbour"
    )
    analog_columns = (
        F.col("neighbour")[name].alias(f"analog_{name}") for name in EVENT_KEY
    )
    return pairs.select(
        "id.*",
        *analog_columns,
        _euclidean_distance("shape", "analog_shape").alias("distance"),
    )


def cluster_shapes(shapes: DataFrame, k: int = 3) -> DataFrame:
    """Return each event's k-means ``cluster`` and its ``distance`` to the cluster centroid."""
    points = materialize(shapes, "shapes").withColumn(
        "features", array_to_vector(_clamped_shape())
    )
    n_clusters = points.select("shape").distinct().limit(k).count()
    if n_clusters < 2:
        return points.select(
            *EVENT_KEY, F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")
        )

    mean_shape = F.array(
        *(F.avg(F.get("shape", day)) for day in range(len(SHAPE_DAYS)))
    ).alias("mean")
    # K-means occasionally produces an empty cluster, so retry with a different seed.
    for seed in _SEEDS:
        k_means = KMeans(
            k=n_clusters, seed=seed, maxIter=300, solver="row", predictionCol="cluster"
        )
        assignments = k_means.fit(points).transform(points)
        centroids = dict(assignments.groupBy("cluster").agg(mean_shape).collect())
        if len(centroids) == n_clusters:
            break
    centroid = F.coalesce(
        *(
            F.when(F.col("cluster") == cluster, F.lit(shape))
            for cluster, shape in centroids.items()
        )
    )
    return assignments.select(
        *EVENT_KEY, "cluster", _euclidean_distance("shape", centroid).alias("distance")
    )

"""K-means clustering of city markets by price level and home size."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    element_at,
    expr,
    forall,
    lit,
    ln,
    posexplode,
    sqrt,
)

from hearthmart.functions.numeric import is_positive_finite
from hearthmart.marts.silver import CITY
from hearthmart.operators.frames import aggregate
from hearthmart.sources.scratch import materialize

NUM_CLUSTERS = 4
# Convergence tolerance: the maximum fraction of cities closer to another cluster's centroid than to their own.
MAX_REASSIGNED_FRACTION = 0.02

_FEATURE_COLUMNS = ("median_price", "avg_price_per_sqft", "avg_sqft")
_SEED = 7

Point = Sequence[float]


def _standardise_features(cities: DataFrame) -> DataFrame:
    """Add `point`, the log features scaled to zero mean and unit variance. Constant features become 0."""
    log_features = cities.select(
        posexplode(array(*map(ln, _FEATURE_COLUMNS))).alias("axis", "log")
    )
    scaling_stats = aggregate(
        log_features,
        ["axis"],
        "avg(log)",
        "if(min(log) < max(log), stddev_pop(log), 0)",
    )
    coordinates = (
        (ln(_FEATURE_COLUMNS[axis]) - mean) / stddev if stddev else lit(0.0)
        for axis, mean, stddev in sorted(scaling_stats.collect())
    )
    return cities.withColumn("point", array(*coordinates))


def _squared_distances(centroids: Sequence[Point]) -> Column:
    distance_exprs = (
        " + ".join(f"pow(point[{axis}] - ({x}D), 2)" for axis, x in enumerate(centroid))
        for centroid in centroids
    )
    return expr(f"array({', '.join(distance_exprs)})")


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    """Return the 1-based index of the centroid nearest to `point`."""
    distances = _squared_distances(centroids)
    return array_position(distances, array_min(distances)).cast("int")


def _refine_centroids(
    points: DataFrame, centroids: list[Point]
) -> tuple[list[Point], list[Point]]:
    """Run k-means iterations from `centroids` until no cluster is missing and few points would be reassigned.

    MLlib guarantees neither. Returns the centroids used for assignment and the resulting cluster means.
    """
    mean_sql = ", ".join(f"avg(point[{axis}])" for axis in range(len(_FEATURE_COLUMNS)))
    agg_exprs = (
        f"array({mean_sql}) AS mean",
        "min(point) AS least",
        "max(point) AS greatest",
        "count(*) AS cities",
    )
    while True:
        assigned = points.withColumn("cluster", _nearest_centroid(centroids))
        clusters = sorted(aggregate(assigned, ["cluster"], *agg_exprs).collect())
        means = [
            cluster.mean if cluster.least != cluster.greatest else cluster.least
            for cluster in clusters
        ]
        splittable = [
            cluster for cluster in clusters if cluster.least != cluster.greatest
        ]
        if len(clusters) < NUM_CLUSTERS and splittable:
            largest = max(splittable, key=lambda cluster: cluster.cities)
            means[clusters.index(largest)] = largest.least
            means.append(largest.greatest)
        elif len(clusters) == len(centroids):
            num_reassigned = assigned.filter(
                col("cluster") != _nearest_centroid(means)
            ).count()
            if num_reassigned <= MAX_REASSIGNED_FRACTION * sum(
                cluster.cities for cluster in clusters
            ):
                return centroids, means
        centroids = means


def cluster_markets(city_stats: DataFrame) -> DataFrame:
    """Assign cities with valid features a `market_cluster`, numbered by ascending price, and a centroid `distance`."""
    is_valid = forall(array(*_FEATURE_COLUMNS), lambda value: is_positive_finite(value))
    cities = materialize(city_stats.select(*CITY, *_FEATURE_COLUMNS).filter(is_valid))
    if cities.isEmpty():
        return cities.selectExpr(
            "*", "int(NULL) AS market_cluster", "double(NULL) AS distance"
        )
    points = _standardise_features(cities)
    vectors = points.select(array_to_vector("point").alias("features"))
    # The block solver fails when it finds fewer than k centroids.
    model = KMeans(k=NUM_CLUSTERS, seed=_SEED, maxIter=50, tol=0.01, solver="row").fit(
        vectors
    )
    centroids, means = _refine_centroids(
        points, [centroid.tolist() for centroid in model.clusterCenters()]
    )
    cluster_ranks = [sorted(means).index(mean) + 1 for mean in means]
    return points.withColumn("cluster", _nearest_centroid(centroids)).select(
        *cities.columns,
        element_at(lit(cluster_ranks), col("cluster")).alias("market_cluster"),
        sqrt(element_at(_squared_distances(means), col("cluster"))).alias("distance"),
    )

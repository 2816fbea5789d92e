"""Cluster repositories by stars, forks, open issues and size."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, expr, lit, log1p, stddev_pop, struct

from repotally.schemas import MEASURES
from repotally.workspace import materialise_with_metrics

Point = list[float]


def _nearest_centroid(centroids: list[Point]) -> Column:
    """Return the squared ``distance`` and ``cluster`` of the centroid nearest to ``point``."""

    def build_distance_sql(centroid: Point) -> str:
        return " + ".join(
            f"pow(point[{axis}] - {coord!r}D, 2)" for axis, coord in enumerate(centroid)
        )

    candidates = [
        f"named_struct('distance', {build_distance_sql(centroid)}, 'cluster', {cluster})"
        for cluster, centroid in enumerate(centroids)
    ]
    return expr(f"array_min(array({', '.join(candidates)}))")


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[Point], num_clusters: int
) -> list[Point]:
    """Reseed missing or empty clusters with the points farthest from their nearest centroid.

    Stops early if every point already coincides with a centroid.
    """
    while True:
        assignments = points.select(
            "point", _nearest_centroid(centroids).alias("nearest")
        )
        clusters = (
            assignments.groupBy("nearest.cluster")
            .agg(F.max(struct("nearest.distance", "point")).alias("worst"))
            .collect()
        )
        centroids = [
            centroids[cluster] for cluster in sorted(row.cluster for row in clusters)
        ]
        max_distance, farthest_point = max(row.worst for row in clusters)
        if len(centroids) == num_clusters or max_distance < 1e-24:
            return centroids
        centroids.append(farthest_point)


def cluster_repositories(
    repositories: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Return the maximum of each of the four measures per id, with its k-means ``cluster``.

    The measures are heavy-tailed, so clustering uses standardised ln(1 + value).
    """
    valid = repositories.filter(
        " AND ".join(f"{column} >= 0" for column in MEASURES.values())
    )
    profiles, moments = materialise_with_metrics(
        valid.groupBy("id").agg(
            *[F.max(column).alias(name) for name, column in MEASURES.items()]
        ),
        **{f"mean_{name}": avg(log1p(name)) for name in MEASURES},
        **{f"spread_{name}": stddev_pop(log1p(name)) for name in MEASURES},
    )
    if not moments["rows"]:
        return profiles.withColumn("cluster", lit(0))

    def standardise(name: str) -> Column:
        stddev = moments[f"spread_{name}"]
        return (log1p(name) - moments[f"mean_{name}"]) / stddev if stddev else lit(0.0)

    points = profiles.withColumn("point", array(*map(standardise, MEASURES)))
    kmeans = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=0.01)
    model = kmeans.fit(points.select(array_to_vector("point").alias("features")))
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    if len(centroids) < num_clusters or 0 in model.summary.clusterSizes:
        centroids = _reseed_empty_clusters(points, centroids, num_clusters)
    return points.select(
        *profiles.columns, _nearest_centroid(centroids)["cluster"].alias("cluster")
    )

"""Cluster beds by the mean and variability of their heart rate using k-means.

Spark ML's k-means may return empty clusters, or centroids that differ slightly from the cluster means. This
implementation avoids both. Each iteration is a single aggregation that returns one row per cluster.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Centroid = tuple[float, float]

# Once no centroid moves farther than this, no bed is closer to another centroid by more than twice this value.
CONVERGENCE_TOLERANCE = 0.04


def bed_profiles(points: DataFrame) -> DataFrame:
    """Compute each bed's mean heart rate (`mean_hr`) and population standard deviation (`sd_hr`).

    The rounding of `stddev_pop` depends on row order, so identical profiles could compare unequal.
    Integer sums are deterministic, so `stddev_pop` is only used as a fallback when they overflow.
    """
    rate = F.col("heart_rate").cast("bigint")
    n, total, sum_squares = (
        value.cast("decimal(19,0)")
        for value in (F.count("*"), F.sum(rate), F.try_sum(rate * rate))
    )
    variance = (n * sum_squares - total * total).cast("double") / (n * n).cast("double")
    return points.groupBy("bed_number").agg(
        F.avg(rate).alias("mean_hr"),
        F.coalesce(F.sqrt(variance), F.stddev_pop(rate)).alias("sd_hr"),
    )


def _with_nearest_centroid(
    profiles: DataFrame, centroids: Sequence[Centroid]
) -> DataFrame:
    """Add the index of the nearest centroid (`group`) and the `distance` to it."""
    distances = F.array(
        *(
            F.hypot(F.col("mean_hr") - mean, F.col("sd_hr") - sd)
            for mean, sd in centroids
        )
    )
    min_distance = F.array_min("distances")
    return profiles.withColumn("distances", distances).withColumns(
        {
            "distance": min_distance,
            "group": (F.array_position("distances", min_distance) - 1).cast("int"),
        }
    )


def _fit_kmeans(
    profiles: DataFrame, centroids: list[Centroid], k: int
) -> tuple[list[Centroid], dict[int, Centroid]]:
    """Return the centroids used for the final assignment, and the cluster means keyed by centroid index."""
    while True:
        cluster_stats = (
            _with_nearest_centroid(profiles, centroids)
            .groupBy("group")
            .agg(
                F.avg("mean_hr"),
                F.avg("sd_hr"),
                F.max(F.struct("distance", "mean_hr", "sd_hr")),
            )
            .take(k)
        )
        means = {cluster: (mean, sd) for cluster, mean, sd, _ in cluster_stats}
        farthest = max(outlier for *_, outlier in cluster_stats)
        if len(means) < k and farthest.distance > 0:
            centroids = [
                *(centroids[cluster] for cluster in means),
                (farthest.mean_hr, farthest.sd_hr),
            ]
        elif all(
            math.dist(centroids[cluster], mean) <= CONVERGENCE_TOLERANCE
            for cluster, mean in means.items()
        ):
            return centroids, means
        else:
            centroids = sorted(means.values())


def cluster_beds(profiles: DataFrame, k: int = 3) -> DataFrame:
    """Add `group_no`, `centre_mean` and `centre_sd` for `k` clusters, or one per distinct profile if there are fewer.

    `profiles` is scanned once per iteration, so materialize it first.
    """
    quantiles = [(index + 0.5) / k for index in range(k)]
    initial_rates, sd = profiles.agg(
        F.percentile_approx("mean_hr", quantiles), F.avg("sd_hr")
    ).first()
    centroids, means = [(0.0, 0.0)], {0: (0.0, 0.0)}
    if initial_rates:
        centroids, means = _fit_kmeans(
            profiles, [(rate, sd) for rate in initial_rates], k
        )

    sorted_clusters = sorted(means, key=means.get)
    values_by_column = {
        "group_no": {cluster: rank for rank, cluster in enumerate(sorted_clusters, 1)},
        "centre_mean": {cluster: mean for cluster, (mean, _) in means.items()},
        "centre_sd": {cluster: sd for cluster, (_, sd) in means.items()},
    }
    columns = (
        F.coalesce(
            *(
                F.when(F.col("group") == cluster, value)
                for cluster, value in values.items()
            )
        ).alias(name)
        for name, values in values_by_column.items()
    )
    return _with_nearest_centroid(profiles, centroids).select(
        *profiles.columns, *columns
    )

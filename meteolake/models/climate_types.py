"""Cluster cities into climate types by temperature, diurnal range and humidity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, get, lit

from meteolake.functions.cities import in_known_city
from meteolake.functions.measures import is_plausible
from meteolake.sources import tables
from meteolake.workspace import materialize_measured

FEATURES = ("warmth", "swing", "humidity")

# k-means can converge to a poor local optimum. Retry with a new seed if the fraction of
# unexplained variance exceeds this threshold.
_POOR_FIT_THRESHOLD = 0.2
_NUM_INITS = 5


def build_city_profiles(daily: DataFrame, min_days: int = 10) -> DataFrame:
    """Compute per-city medians over plausible days. Group size is bounded by the date range."""
    valid_days = daily.filter("date IS NOT NULL").filter(in_known_city())
    for statistic in (
        "avg_temperature",
        "min_temperature",
        "max_temperature",
        "avg_humidity",
    ):
        valid_days = valid_days.filter(
            is_plausible(statistic.partition("_")[2], statistic)
        )
    profiles = valid_days.groupBy("city").agg(
        expr("median(avg_temperature) AS warmth"),
        expr("median(max_temperature - min_temperature) AS swing"),
        expr("median(avg_humidity) AS humidity"),
        expr("count(*) AS days"),
    )
    return profiles.filter(f"days >= {min_days}").drop("days")


def _fit_best_kmeans(
    points: DataFrame, num_clusters: int, total_sum_squares: float
) -> KMeansModel:
    fits = []
    for seed in range(_NUM_INITS):
        model = KMeans(
            k=num_clusters, seed=seed, initSteps=3, maxIter=200, tol=1e-6
        ).fit(points)
        num_empty = num_clusters - sum(size > 0 for size in model.summary.clusterSizes)
        cost = model.summary.trainingCost
        fits.append((num_empty, cost, seed, model))
        if not cost or (
            not num_empty and cost <= _POOR_FIT_THRESHOLD * total_sum_squares
        ):
            break
    return min(fits)[-1]


def cluster_cities(daily: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each city's profile with a ``cluster`` ID, numbered from coldest to warmest."""
    stats_sql = ", ".join(
        f"struct(avg({name}), stddev_pop({name}))" for name in FEATURES
    )
    profiles, (num_cities, feature_stats) = materialize_measured(
        build_city_profiles(daily),
        "profiles",
        expr(f"struct(count(*), array({stats_sql}))"),
    )
    num_varying_features = sum(bool(stddev) for _, stddev in feature_stats)
    if not num_varying_features:
        return profiles.withColumn("cluster", lit(0))
    standardised = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats, strict=True)
    ]
    points = profiles.withColumn("features", array_to_vector(array(*standardised)))
    model = _fit_best_kmeans(points, num_clusters, num_cities * num_varying_features)
    centroids = [
        (*centroid, index) for index, centroid in enumerate(model.clusterCenters())
    ]
    cluster_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    cluster = get(cluster_ids, "prediction").alias("cluster")
    return model.transform(points).select("city", *FEATURES, cluster)


def city_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the cities in the daily view into four climate types."""
    return cluster_cities(tables.read(spark, data_dir, "daily_view"))

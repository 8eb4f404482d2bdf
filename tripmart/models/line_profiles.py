"""Clustering of lines by hourly trip distribution, such as all-day, peak or night service."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import trip
from tripmart.operators.columns import compute_once, all_not_null
from tripmart.runtime import materialize

_HOURS = range(24)


def build_hourly_profiles(trip_log: DataFrame, min_trips: int) -> DataFrame:
    """Return ``peak_hour`` and the 24 hourly trip shares for lines with at least ``min_trips``."""
    trips = compute_once(trip_log, hour=trip.hour()).filter(
        all_not_null("linha", "hour")
    )
    hourly_counts = trips.groupBy("linha", "hour").count()
    line_stats = hourly_counts.groupBy("linha").agg(
        F.sum("count").alias("trips"),
        F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias("by_hour"),
    )
    shares = F.transform(
        F.sequence(F.lit(_HOURS[0]), F.lit(_HOURS[-1])),
        lambda hour: F.coalesce(F.try_element_at("by_hour", hour), F.lit(0))
        / F.col("trips"),
    )
    peak_hour = F.array_position("profile", F.array_max("profile")) - 1
    return (
        line_stats.filter(F.col("trips") >= min_trips)
        .withColumn("profile", shares)
        .select("linha", "trips", peak_hour.cast("int").alias("peak_hour"), "profile")
    )


def cluster_lines(
    trip_log: DataFrame, n_clusters: int = 4, min_trips: int = 50, seed: int = 1
) -> DataFrame:
    """Return each line's k-means ``cluster`` and its Euclidean ``distance`` to the centroid."""
    profiles = materialize(build_hourly_profiles(trip_log, min_trips), "profiles")
    clustered = _assign_clusters(profiles, n_clusters, seed)
    mean_profile = F.array(*(F.avg(F.col("profile")[hour]) for hour in _HOURS))
    centroids = clustered.groupBy("cluster").agg(mean_profile.alias("mean"))
    squared_diffs = F.zip_with(
        "profile", "mean", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there is only one centroid per cluster.
    return clustered.join(F.broadcast(centroids), "cluster").select(
        "linha", "trips", "peak_hour", "cluster", distance.alias("distance")
    )


def _assign_clusters(profiles: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    # Spark's k-means fails if it is initialised with fewer distinct centres than clusters.
    n_clusters = profiles.select("profile").distinct().limit(n_clusters).count()
    if n_clusters < 2:
        return profiles.withColumn("cluster", F.lit(0))
    kmeans = KMeans(
        k=n_clusters,
        seed=seed,
        initSteps=n_clusters + 1,
        maxIter=100,
        predictionCol="cluster",
    )
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    return kmeans.fit(features_df).transform(features_df)

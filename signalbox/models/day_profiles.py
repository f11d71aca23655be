"""Cluster lines by their daily activity profile, such as rush-hour or all-day service."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.operators.lines import with_line_and_local_time
from signalbox.schemas import LINE_KEY
from signalbox.workspace import checkpoint_df

_HOURS = range(24)
_MAX_ITERATIONS = 500
_SEEDS = range(20)


def build_day_profiles(
    track: DataFrame, routes: DataFrame, agencies: DataFrame
) -> DataFrame:
    """Return each line's ``fixes`` count, ``peak_hour`` and ``profile`` (the fraction of fixes in each local hour)."""
    hourly_counts = (
        with_line_and_local_time(track, routes, agencies)
        .groupBy(*LINE_KEY, F.hour("wall_clock").alias("hour"))
        .count()
    )
    line_stats = hourly_counts.groupBy(*LINE_KEY).agg(
        F.sum("count").alias("fixes"),
        F.max_by("hour", F.col("count") * 24 - F.col("hour")).alias("peak_hour"),
        F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias("by_hour"),
    )
    hourly_fractions = F.transform(
        F.lit(list(_HOURS)),
        lambda hour: F.coalesce(F.col("by_hour")[hour], F.lit(0)) / F.col("fixes"),
    )
    return line_stats.withColumn("profile", hourly_fractions).drop("by_hour")


def cluster_profiles(profiles: DataFrame, n_clusters: int = 3) -> DataFrame:
    """Run k-means to convergence and replace ``profile`` with ``cluster_id`` and ``center_distance``.

    There are fewer than ``n_clusters`` clusters only if there are fewer distinct profiles.
    """
    profiles = checkpoint_df(profiles.sortWithinPartitions(*LINE_KEY))
    clustered_df = _assign_clusters(
        profiles, profiles.select("profile").distinct().limit(n_clusters).count()
    )
    means = F.array(*(F.avg(F.col("profile")[hour]) for hour in _HOURS))
    centroids = clustered_df.groupBy("cluster_id").agg(means.alias("centre"))
    squared_diffs = F.zip_with(
        "profile", "centre", lambda value, mean: (value - mean) * (value - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return clustered_df.join(F.broadcast(centroids), "cluster_id").select(
        *profiles.drop("profile").columns,
        "cluster_id",
        distance.alias("center_distance"),
    )


def _assign_clusters(profiles: DataFrame, n_clusters: int) -> DataFrame:
    if n_clusters < 2:
        return profiles.withColumn("cluster_id", F.lit(0))
    features_df = profiles.withColumn("features", array_to_vector(F.col("profile")))
    # K-means can converge with an empty cluster; retry with a different seed if it does.
    for seed in _SEEDS:
        model = KMeans(
            k=n_clusters,
            seed=seed,
            tol=0,
            maxIter=_MAX_ITERATIONS,
            predictionCol="cluster_id",
        ).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            return model.transform(features_df)
    raise RuntimeError(f"k-means did not find {n_clusters} non-empty clusters")

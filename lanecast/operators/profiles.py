"""Cluster roads by the shape of their daily speed profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.functions import arrays
from lanecast.operators.relational import with_columns_evaluated_once
from lanecast.sources.files import checkpoint_to_shared_folder

_HOURS = range(24)
_MAX_ATTEMPTS = 20
_MAX_ITERATIONS = 500


def daily_profiles(minutes: DataFrame) -> DataFrame:
    """Return hourly mean speeds, normalised by their mean, for each road with data in all 24 hours of the day."""
    hourly = minutes.groupBy("road_id", F.hour("ts").alias("hour")).agg(
        F.avg("speed").alias("speed")
    )
    curves = hourly.groupBy("road_id").agg(
        F.sort_array(F.collect_list(F.struct("hour", "speed")))["speed"].alias("day")
    )
    curves = with_columns_evaluated_once(
        curves.filter(F.size("day") == len(_HOURS)), level=arrays.mean("day")
    ).filter(F.col("level") > 0)
    # Round so that profiles differing only by floating-point summation order compare equal.
    profile = F.transform("day", lambda speed: F.round(speed / F.col("level"), 12))
    return curves.select("road_id", profile.alias("profile"))


def cluster_profiles(profiles: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Assign roads to non-empty k-means clusters, each identified by its smallest road id."""
    profiles = checkpoint_to_shared_folder(
        profiles.withColumn("features", array_to_vector("profile"))
    )
    labelled = _assign_clusters(
        profiles, min(num_clusters, profiles.select("profile").distinct().count())
    )
    centroids = labelled.groupBy("prediction").agg(
        F.min("road_id").alias("cluster_id"),
        F.array(*(F.avg(F.col("profile")[hour]) for hour in _HOURS)).alias("mean"),
    )
    distance = F.sqrt(
        arrays.sum_of_squares(
            F.zip_with("profile", "mean", lambda value, mean: value - mean)
        )
    )
    # `centroids` has only one row per cluster, so it is safe to broadcast.
    joined = labelled.join(F.broadcast(centroids), "prediction")
    return joined.select("road_id", "profile", "cluster_id", distance.alias("distance"))


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Run k-means to convergence, retrying with a new seed in the rare case that a cluster ends up empty."""
    if num_clusters < 2:
        return profiles.withColumn("prediction", F.lit(0))
    for seed in range(_MAX_ATTEMPTS):
        model = KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=2 + seed,
            tol=0.0,
            maxIter=_MAX_ITERATIONS,
        ).fit(profiles)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(profiles)
    raise RuntimeError(
        f"k-means found no {num_clusters} non-empty clusters in {_MAX_ATTEMPTS} attempts"
    )

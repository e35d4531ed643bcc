"""Road clustering, and pooled models evaluated on held-out days."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lanecast.jobs.learning import run_onset_model, run_speed_model
from lanecast.operators.profiles import cluster_profiles, daily_profiles
from lanecast.plans import inputs
from lanecast.sources.files import new_workspace

# Train/test split: models are trained on data available before this time and evaluated from it onward.
TRAINING_CUTOFF = datetime(2025, 10, 20)


def road_profile_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster roads by the shape of their daily speed profile."""
    return cluster_profiles(daily_profiles(inputs.minutes(spark, tables)))


def pooled_speed_model(
    spark: SparkSession, tables: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict speed one hour ahead with a pooled model of recent speed, weather and calendar features."""
    history_path, calendar_path = (
        inputs.path(spark, tables, name) for name in ("speed_history", "calendar_days")
    )
    model_dir = new_workspace(spark, "speed-models")
    return run_speed_model(
        spark,
        history_path,
        inputs.weather_topic(tables),
        calendar_path,
        model_dir,
        cutoff,
    )


def congestion_onset_model(
    spark: SparkSession, tables: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that a currently uncongested road will be congested in 30 minutes."""
    input_paths = (
        inputs.path(spark, tables, name)
        for name in ("speed_history", "road_list", "calendar_days")
    )
    return run_onset_model(
        spark, *input_paths, new_workspace(spark, "onset-models"), cutoff
    )

"""Train and version the pooled models, and score with a saved version."""

import logging
from datetime import datetime, timedelta

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.functions.clock import wall_clock
from lanecast.functions.numeric import clip
from lanecast.functions.traffic import SPEED_MAX, SPEED_MIN
from lanecast.operators.history import quarter_speeds, road_minutes, with_congestion
from lanecast.operators.learning import (
    ONSET_HORIZON_MINUTES,
    build_onset_examples,
    build_speed_examples,
)
from lanecast.operators.relational import estimate_partition_count
from lanecast.operators.weather import observations
from lanecast.sources import files
from lanecast.sources.inputs import read_calendar, read_history, read_road_list
from lanecast.sources.topics import Topic

log = logging.getLogger(__name__)

# Just enough L2 regularization to keep the solution unique when a feature, such as rain, is constant.
_RIDGE_PENALTY = 1e-4


def run_speed_model(
    spark: SparkSession,
    history: str,
    weather: Topic,
    calendar: str,
    models: str,
    cutoff: datetime,
    version: str | None = None,
) -> DataFrame:
    """Predict speeds an hour ahead from the cutoff on, with a saved `version` or a model trained up to the cutoff."""
    speeds_df, num_partitions = _prepare_quarter_hour_speeds(
        read_history(spark, history)
    )
    examples = build_speed_examples(
        speeds_df,
        observations(weather.retained(spark)),
        read_calendar(spark, calendar),
        num_partitions,
    )
    examples = files.checkpoint_to_shared_folder(examples)
    model_path = (
        f"{models}/{version}"
        if version
        else train_speed_model(examples, models, cutoff)
    )
    return predict_speeds(
        examples.filter(F.col("ts") >= wall_clock(cutoff)), model_path
    )


def run_onset_model(
    spark: SparkSession,
    history: str,
    road_list: str,
    calendar: str,
    models: str,
    cutoff: datetime,
    version: str | None = None,
) -> DataFrame:
    """Predict congestion onset 30 minutes ahead from the cutoff on, with a saved `version` or a model trained up to then."""
    speeds_df, num_partitions = _prepare_quarter_hour_speeds(
        read_history(spark, history)
    )
    congestion_df = with_congestion(speeds_df, read_road_list(spark, road_list))
    examples = files.checkpoint_to_shared_folder(
        build_onset_examples(
            congestion_df, read_calendar(spark, calendar), num_partitions
        )
    )
    model_path = (
        f"{models}/{version}"
        if version
        else train_onset_model(examples, models, cutoff)
    )
    return predict_onsets(
        examples.filter(F.col("ts") >= wall_clock(cutoff)), model_path
    )


def train_speed_model(examples: DataFrame, models: str, cutoff: datetime) -> str:
    """Train in one pass on `build_speed_examples` rows before the cutoff, and return the saved model's path."""
    return _fit_and_save(
        LinearRegression(solver="normal", regParam=_RIDGE_PENALTY),
        examples,
        cutoff,
        _new_version_path(models, cutoff),
    )


def predict_speeds(examples: DataFrame, model_path: str) -> DataFrame:
    """Score `build_speed_examples` rows with a saved model. If it is untrained, predict the last observed speed."""
    speed = F.col("last_speed")
    if not _is_untrained(examples, model_path):
        examples = LinearRegressionModel.load(model_path).transform(examples)
        speed = clip(speed + F.col("prediction") * F.col("level"), SPEED_MIN, SPEED_MAX)
    return examples.select(
        "road_id", "ts", "last_speed", "actual_speed", speed.alias("pred_speed")
    )


def train_onset_model(examples: DataFrame, models: str, cutoff: datetime) -> str:
    """Train on `build_onset_examples` rows whose label was known at the cutoff, and return the saved model's path."""
    train_cutoff = cutoff - timedelta(minutes=ONSET_HORIZON_MINUTES)
    return _fit_and_save(
        LogisticRegression(regParam=_RIDGE_PENALTY),
        examples,
        train_cutoff,
        _new_version_path(models, cutoff),
    )


def predict_onsets(examples: DataFrame, model_path: str) -> DataFrame:
    """Score `build_onset_examples` rows with a saved model. If it is untrained, predict a probability of 0.5."""
    probability = F.lit(0.5)
    if not _is_untrained(examples, model_path):
        examples = LogisticRegressionModel.load(model_path).transform(examples)
        probability = vector_to_array("probability")[1]
    return examples.select("road_id", "ts", "onset", probability.alias("probability"))


def _prepare_quarter_hour_speeds(history: DataFrame) -> tuple[DataFrame, int]:
    """Return the quarter-hour speeds and a partition count estimated from the size of the history."""
    num_partitions = estimate_partition_count(history)
    return quarter_speeds(road_minutes(history, tasks=num_partitions)), num_partitions


def _new_version_path(models: str, cutoff: datetime) -> str:
    """Build a version path from the cutoff and the training time, so that saved models are never overwritten."""
    return f"{models}/{cutoff:%Y%m%d%H%M%S}-{datetime.now():%Y%m%d%H%M%S%f}"


def _fit_and_save(
    estimator: Estimator, examples: DataFrame, train_cutoff: datetime, model_path: str
) -> str:
    train_df = examples.filter(F.col("ts") < wall_clock(train_cutoff))
    if train_df.agg(F.min("label") < F.max("label")).first()[0]:
        model = estimator.fit(train_df)
        model.save(model_path)
        if model.summary.totalIterations >= model.getMaxIter():
            log.warning(
                "The model %s had not converged after %d iterations",
                model_path,
                model.getMaxIter(),
            )
        log.info("Saved the model as %s", model_path)
    else:
        log.warning(
            "The cases before %s are all alike or absent, so %s holds no model",
            train_cutoff,
            model_path,
        )
        files.write_marker(examples.sparkSession, f"{model_path}/_UNTRAINED")
    return model_path


def _is_untrained(examples: DataFrame, model_path: str) -> bool:
    return files.exists(examples.sparkSession, f"{model_path}/_UNTRAINED")

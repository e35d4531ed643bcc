"""Forecast speeds as baseline plus residual model, with a seasonal fallback for series that cannot be modelled."""

from collections.abc import Sequence
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanecast.functions.clock import format_date, format_compact_timestamp, format_time
from lanecast.functions.numeric import clip
from lanecast.functions.traffic import congestion_index
from lanecast.models import grids
from lanecast.operators.baseline import fallback_prediction, explode_future_steps
from lanecast.operators.residual_models import (
    ResidualModel,
    fit_configured,
    with_calibration,
)
from lanecast.operators.roads import free_flow_speeds
from lanecast.operators.series import (
    BIN_ARRAYS,
    SERIES_KEY,
    DerivedColumns,
    fill_gaps,
    observed_series,
    with_speed_stddev,
)
from lanecast.settings import ForecastSettings

FALLBACK_VERSION = "fallback"
MAX_SUMMARY_WARNINGS = 20

_MODEL_INPUT_SCHEMA = "lags array<struct<yesterday_speed: double, lastweek_speed: double>>, residuals array<double>"


def insufficient_data_reason(settings: ForecastSettings) -> Column:
    """Return the reason a series has too little data to fit a model, or null if it has enough."""
    return F.when(F.col("samples") < settings.min_samples, "few_samples").when(
        F.col("missing_rate") > settings.max_missing_rate, "missing_rate"
    )


def filter_eligible_series(series: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Keep the series that have enough data to fit a model."""
    return series.filter(insufficient_data_reason(settings).isNull())


def build_model_inputs(series: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Fill gaps and reduce each series to its model inputs: lags, statistics and, given enough data, `residuals`.

    The results match the columns from `with_future_lags` and `with_residuals`. They are computed during gap filling
    to avoid passing weeks of filled bins downstream.
    """
    weights = settings.weights

    def compute_inputs(
        speeds: np.ndarray,
        median: float,
        run_offset: int,
        steps: int,
        day_bins: int,
        is_eligible: bool,
    ) -> tuple:
        residuals = (
            grids.residuals(speeds, median, day_bins, *weights) if is_eligible else None
        )
        return grids.future_lags(speeds, run_offset, steps, day_bins), residuals

    derived_columns = DerivedColumns(
        _MODEL_INPUT_SCHEMA,
        compute_inputs,
        (
            "run_offset",
            "steps",
            "day_bins",
            insufficient_data_reason(settings).isNull(),
        ),
    )
    inputs = with_speed_stddev(fill_gaps(series, derived_columns, drop=BIN_ARRAYS))
    return inputs.withColumn("last_residual", F.element_at("residuals", -1))


def apply_model(
    inputs: DataFrame, settings: ForecastSettings, fit: ResidualModel = fit_configured
) -> DataFrame:
    """Fit and calibrate the residual model on the output of `build_model_inputs`, returning *outlooks*.

    An outlook is one compact row per series with everything needed to compute its forecast steps.
    `fallback_reason` is null for a series with a fitted model.
    """
    outlooks = with_calibration(fit(inputs, settings), settings).drop("residuals")
    return outlooks.withColumn(
        "fallback_reason",
        F.coalesce(insufficient_data_reason(settings), "model.failure"),
    )


def build_outlooks(
    history: DataFrame,
    run_times: Sequence[datetime],
    settings: ForecastSettings,
    fit: ResidualModel = fit_configured,
) -> DataFrame:
    """Build the outlook for every series at each of the given run times."""
    series = observed_series(history, run_times, settings, one_scan=True)
    return apply_model(build_model_inputs(series, settings), settings, fit)


def with_free_flow(
    series: DataFrame, road_list: DataFrame, settings: ForecastSettings
) -> DataFrame:
    """Add a positive `free_flow_speed` and its `origin` to filled series or outlooks."""
    listed_speeds = free_flow_speeds(road_list).select(
        "road_id", F.col("free_flow_speed").alias("listed_free_flow")
    )
    candidates = {
        "road_list": F.col("listed_free_flow"),
        "history": F.col("history_free_flow"),
        "quantile": F.col("p90_speed"),
        "default": F.lit(max(1.0, float(settings.speed_max))),
    }
    free_flow_columns = {
        "free_flow_speed": F.coalesce(
            *(F.when(speed > 0, speed) for speed in candidates.values())
        ),
        "origin": F.coalesce(
            *(F.when(speed > 0, origin) for origin, speed in candidates.items())
        ),
    }
    return (
        series.join(listed_speeds, "road_id", "left")
        .withColumns(free_flow_columns)
        .drop("listed_free_flow")
    )


def model_speed(residual: Column, bias: Column, settings: ForecastSettings) -> Column:
    """Return baseline plus residual plus recent bias for a forecast step, clipped to the valid speed range."""
    return clip(
        F.col("baseline") + residual + bias, settings.speed_min, settings.speed_max
    )


def predict_steps(outlooks: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Return one row per series and step with the predicted speed, its components and its unclipped interval."""
    steps = explode_future_steps(outlooks, settings).withColumns(
        {
            "residual_forecast": F.get("model.path", F.col("step") - 1),
            "fallback_used": F.isnotnull("fallback_reason"),
        }
    )
    speed = model_speed(F.col("residual_forecast"), F.col("bias"), settings)
    model_prediction = F.struct(
        speed.alias("pred_speed"),
        (speed + F.col("lower_delta")).alias("lower_ci"),
        (speed + F.col("upper_delta")).alias("upper_ci"),
    )
    prediction = F.when(
        F.col("fallback_used"), fallback_prediction(settings)
    ).otherwise(model_prediction)
    return steps.withColumn("chosen", prediction).select(*steps.columns, "chosen.*")


def to_forecast_records(steps: DataFrame, version: Column | None = None) -> DataFrame:
    """Convert predictions to the published schema. Requires `free_flow_speed`; `version` defaults to the run time."""
    version = format_compact_timestamp("run_time") if version is None else version
    return steps.select(
        "run_time",
        "road_id",
        "road_name",
        format_time("predict_ts").alias("predict_time"),
        (F.col("step") * F.col("bin_minutes")).alias("horizon_minute"),
        "granularity",
        "pred_speed",
        congestion_index("pred_speed", "free_flow_speed").alias(
            "pred_congestion_index"
        ),
        "lower_ci",
        "upper_ci",
        F.when(F.col("fallback_used"), FALLBACK_VERSION)
        .otherwise(version)
        .alias("model_version"),
        "fallback_used",
        format_date("predict_ts").alias("dt"),
    )


def fallback_warnings(outlooks: DataFrame) -> DataFrame:
    """Return one row per series that used the fallback, with the reason, sample count and missing rate."""
    fallbacks = outlooks.filter(F.isnotnull("fallback_reason"))
    return fallbacks.select(*SERIES_KEY, "fallback_reason", "samples", "missing_rate")


def summarise_run(
    outlooks: DataFrame, max_warnings: int = MAX_SUMMARY_WARNINGS
) -> DataFrame:
    """Return one row with a run's counters and its first warnings. `outlooks` is read twice."""
    first_warnings = (
        fallback_warnings(outlooks)
        .orderBy("road_id", "granularity")
        .limit(max_warnings)
        .agg(
            F.sort_array(F.collect_list(F.array("road_id", "granularity"))).alias(
                "series"
            )
        )
        .select(F.transform("series", lambda key_parts: F.array_join(key_parts, ":")))
    )
    roads = outlooks.groupBy("road_id").agg(
        F.sum("steps").alias("rows"), F.count("fallback_reason").alias("warnings")
    )
    totals = roads.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows_written"),
        F.count("*").alias("roads_total"),
        F.count_if(F.col("rows") > 0).alias("roads_success"),
        F.count_if(F.col("warnings") > 0).alias("roads_fallback"),
        F.sum("warnings").alias("warning_count"),
    )
    is_empty = F.col("roads_total") == 0
    return totals.withColumns(
        {
            "warning_count": F.when(is_empty, 1).otherwise(F.col("warning_count")),
            "first_warnings": F.when(is_empty, F.array(F.lit("empty_input"))).otherwise(
                first_warnings.scalar()
            ),
        }
    )

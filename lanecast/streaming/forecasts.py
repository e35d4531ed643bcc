"""Short-term forecasts updated from the live traffic topic.

Reading weeks of history is affordable once an hour, but not once a minute. Each refit therefore stores one small row
per road with its prediction interval, its baseline until the next refit, and its exact model state: the coefficients
and only the trailing residuals and errors needed by the model equation and the bias correction. Between refits, each
micro-batch advances that state through the minutes received since the refit. Missing minutes are imputed with the
model's own forecast, so the influence of a road's last reading decays for as long as the road reports no data.
"""

from dataclasses import replace
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanecast.functions import arrays
from lanecast.functions.clock import (
    format_compact_timestamp,
    minutes_between,
    add_minutes,
    wall_clock,
)
from lanecast.functions.numeric import is_finite
from lanecast.operators.baseline import blend
from lanecast.operators.events import readings
from lanecast.operators.forecast import (
    to_forecast_records,
    build_outlooks,
    predict_steps,
    with_free_flow,
)
from lanecast.operators.history import parse_history_between
from lanecast.operators.relational import with_columns_evaluated_once
from lanecast.operators.residual_models import fit_configured, lag_bins
from lanecast.operators.series import DEFAULT_SPEED_STDDEV, aggregate_to_minutes
from lanecast.settings import DEFAULT_SETTINGS, MINUTE, ForecastSettings
from lanecast.sources import layouts
from lanecast.sources.inputs import (
    HISTORY_SCHEMA,
    read_history,
    read_road_list,
    prune_partitions,
)
from lanecast.sources.tables import conform_to_schema
from lanecast.sources.topics import Topic
from lanecast.streaming.revisions import RevisedTable
from lanecast.streaming.runner import (
    BatchReport,
    StreamRun,
    batch_summary_writer,
    run_streams,
)
from lanecast.streaming.speeds import live_minute_changes, merge_live_minutes


def live_forecasts(path: str) -> RevisedTable:
    """Return the table maintained by `refresh_forecasts`, which holds the steps of each road's latest forecast."""

    def select_latest_revision(revisions: DataFrame) -> DataFrame:
        with_max_revision = revisions.withColumn(
            "newest", F.max("revision").over(Window.partitionBy("road_id"))
        )
        return with_max_revision.filter(F.col("revision") == F.col("newest")).drop(
            "newest", "revision", "slot"
        )

    return RevisedTable(layouts.live_forecast_revisions(path), select_latest_revision)


def refresh_forecasts(
    spark: SparkSession,
    topic: Topic,
    history: str,
    road_list: str,
    output: str,
    run: StreamRun,
    refit_minutes: int = 60,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> list[BatchReport]:
    """Maintain a table of 1-minute forecasts for each reporting road, refitting all models every `refit_minutes`.

    The job runs on event time, so a replay behaves like the live stream. A road that first appears between two
    refits is forecast at its median speed until the next one. Minute aggregates and models are stored in the
    checkpoint directory. Restarting with a different model order triggers an immediate refit.
    """
    granularity = next((g for g in settings.granularities if g.minutes == 1), MINUTE)
    settings, refit_interval = settings.only(granularity), timedelta(
        minutes=refit_minutes
    )
    minute_table = layouts.live_minutes(f"{run.checkpoint}/minutes")
    model_table = layouts.live_models(f"{run.checkpoint}/models")

    def read_live_minutes(
        session: SparkSession, window: tuple[datetime, datetime]
    ) -> DataFrame:
        return conform_to_schema(
            prune_partitions(minute_table.read(session), window), HISTORY_SCHEMA
        )

    def refit_if_due(session: SparkSession, now: datetime, change_id: str) -> datetime:
        model_table.recover(session)
        matching_models = model_table.read(session).filter(
            F.col("orders") == F.lit(list(granularity.order))
        )
        fitted_at = matching_models.agg(F.max("run_time")).first()[0]
        if fitted_at is not None and now < fitted_at + refit_interval:
            return fitted_at
        window = settings.window([now])
        training_data = read_history(
            session, history, window, settings.dt_slack_days
        ).union(read_live_minutes(session, window))
        extended_settings = settings.only(
            replace(granularity, steps=refit_minutes + granularity.steps)
        )
        model_table.apply(
            _fit_outlooks(training_data, now, extended_settings), change_id, staged=True
        )
        return now

    def process_batch(changes: DataFrame, change_id: str) -> None:
        session = changes.sparkSession
        minute_table.upsert(changes, merge_live_minutes, change_id)
        now = datetime.fromisoformat(changes.agg(F.max("minute_bucket")).first()[0])
        fitted_at = refit_if_due(session, now, change_id)
        window = fitted_at + timedelta(minutes=1), fitted_at + refit_interval
        new_minutes = _minutes_since_refit(
            parse_history_between(read_live_minutes(session, window), *window),
            fitted_at,
            settings,
        )
        live_aggregates = F.min("road_name").alias("live_name"), F.avg(
            "avg_speed"
        ).alias("live_speed")
        roads = (
            changes.groupBy("road_id")
            .agg(*live_aggregates)
            .join(model_table.read(session), "road_id", "left")
        )
        outlooks = _advance_outlooks(
            roads.join(new_minutes, "road_id", "left"), fitted_at, settings
        )
        steps = predict_steps(
            with_free_flow(outlooks, read_road_list(session, road_list), settings),
            settings,
        )
        live_forecasts(output).revise(
            to_forecast_records(steps, format_compact_timestamp(wall_clock(fitted_at))),
            change_id,
        )

    stream = readings(topic.stream(spark)).filter(
        F.col("collect_ts") <= F.col("arrived_at")
    )
    return run_streams(
        spark,
        run,
        forecasts=batch_summary_writer(stream, live_minute_changes, process_batch),
    )


def _fit_outlooks(
    history: DataFrame, now: datetime, settings: ForecastSettings
) -> DataFrame:
    """Build outlooks with each model's `state`, whose `idle` field counts the minutes since the road's last reading."""
    order = settings.granularities[0].order

    def fit_with_state(series: DataFrame, fit_settings: ForecastSettings) -> DataFrame:
        state = F.struct(
            "model.coefficients",
            arrays.tail("residuals", order.warm_up).alias("residuals"),
            arrays.tail(
                "model.errors", max(order.error_lags, settings.bias_window_minutes, 1)
            ).alias("errors"),
            lag_bins().alias("idle"),
        )
        return fit_configured(series, fit_settings).withColumn("state", state)

    return build_outlooks(history, [now], settings, fit_with_state).withColumn(
        "orders", F.lit(list(order))
    )


def _minutes_since_refit(
    df: DataFrame, fitted_at: datetime, settings: ForecastSettings
) -> DataFrame:
    """Collect each road's minutes into a sorted `arrived` array of `step` (minutes since the refit) and `speed`."""
    observation = F.struct(
        minutes_between(wall_clock(fitted_at), "ts").cast("int").alias("step"), "speed"
    )
    return (
        aggregate_to_minutes(df, settings)
        .groupBy("road_id")
        .agg(F.sort_array(F.collect_list(observation)).alias("arrived"))
    )


def _advance_outlooks(
    roads: DataFrame, fitted_at: datetime, settings: ForecastSettings
) -> DataFrame:
    """Advance each road's outlook to its latest observed minute, or to the refit time if that is later."""
    (granularity,) = settings.granularities
    order = granularity.order
    steps = granularity.steps
    bias_window = max(settings.bias_window_minutes, 1)
    result_type = pa.struct({"path": pa.list_(pa.float64()), "bias": pa.float64()})

    def forecast_from_state(state: dict, new_minutes: list[dict] | None) -> dict:
        coefficients, residuals, errors = (
            np.array(state[name]) for name in ("coefficients", "residuals", "errors")
        )
        residual_by_step = {
            state["idle"] + minute["step"]: minute["residual"]
            for minute in new_minutes or ()
        }
        horizon = steps if new_minutes else state["idle"] + steps
        with np.errstate(all="ignore"):
            new_errors, forecast = order.resume(
                residuals, errors, coefficients, residual_by_step, horizon
            )
        return {
            "path": forecast[-steps:],
            "bias": np.concatenate([errors, new_errors])[-bias_window:].mean(),
        }

    @F.arrow_udf("path array<double>, bias double")
    def resume_models(states: pa.Array, observations: pa.Array) -> pa.Array:
        pairs = zip(states.to_pylist(), observations.to_pylist(), strict=True)
        return pa.array(
            [
                state and forecast_from_state(state, new_minutes)
                for state, new_minutes in pairs
            ],
            result_type,
        )

    def to_residual(minute: Column) -> Column:
        lag = F.get("lags", minute["step"] - 1)
        baseline = blend(
            lag["yesterday_speed"], lag["lastweek_speed"], "median_speed", settings
        )
        return F.struct(
            minute["step"].alias("step"), (minute["speed"] - baseline).alias("residual")
        )

    fallback_reason = F.when(F.isnull("run_time"), "new_road").otherwise(
        F.col("fallback_reason")
    )
    model = resume_models(
        F.when(fallback_reason.isNull(), F.col("state")),
        F.transform("arrived", to_residual),
    )
    elapsed_minutes = F.coalesce(F.array_max("arrived.step"), F.lit(0))
    as_of = add_minutes(wall_clock(fitted_at), elapsed_minutes)
    return with_columns_evaluated_once(roads, model=model).withColumns(
        {
            "run_time": as_of,
            "first_ts": as_of,
            "run_offset": F.lit(0),
            "granularity": F.lit(granularity.name),
            "bin_minutes": F.lit(granularity.minutes),
            "lags": F.coalesce(
                F.slice("lags", elapsed_minutes + 1, steps),
                F.array_repeat(F.lit(None), steps),
            ),
            "bias": F.col("model.bias"),
            "road_name": F.coalesce("road_name", "live_name"),
            "median_speed": F.coalesce(
                "median_speed", arrays.median("arrived.speed"), "live_speed"
            ),
            "std_speed": F.coalesce("std_speed", F.lit(DEFAULT_SPEED_STDDEV)),
            "fallback_reason": F.coalesce(
                fallback_reason,
                F.when(~F.forall("model.path", is_finite), "not_finite"),
            ),
        }
    )

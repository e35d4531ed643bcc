"""Forecast jobs and maintenance of the tables derived from their output."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.functions.clock import format_compact_timestamp, wall_clock
from lanecast.operators import evaluation
from lanecast.operators.exogenous import forecast_with_exogenous
from lanecast.operators.forecast import (
    fallback_warnings,
    to_forecast_records,
    build_outlooks,
    predict_steps,
    summarise_run,
    with_free_flow,
)
from lanecast.operators.history import prune_partitions_before
from lanecast.operators.registry import (
    latest_models,
    matches_orders,
    fitted_model_records,
    outlooks_from_models,
    replace_models,
)
from lanecast.operators.series import observed_series
from lanecast.operators.serving import latest_forecasts
from lanecast.operators.weather import observations
from lanecast.settings import DEFAULT_SETTINGS, ForecastSettings
from lanecast.sources import layouts
from lanecast.sources.files import checkpoint_to_shared_folder
from lanecast.sources.inputs import (
    read_calendar,
    read_forecasts,
    read_history,
    read_road_list,
)
from lanecast.sources.topics import Topic

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunSummary:
    """Metrics for one forecast run. Each warning identifies a series that used the fallback, as `road_id:granularity`."""

    run_time: datetime
    rows_written: int
    roads_total: int
    roads_success: int
    roads_fallback: int
    warning_count: int
    first_warnings: list[str]


def run_forecast(
    spark: SparkSession,
    history: str,
    road_list: str,
    output: str,
    models: str,
    run_times: Sequence[datetime] = (),
    settings: ForecastSettings = DEFAULT_SETTINGS,
    warnings: str | None = None,
) -> list[RunSummary]:
    """Forecast every road in the history, writing the forecasts to `output` and the fitted models to `models`.

    Rerunning a run time overwrites only that run, so an interrupted job is safe to restart.

    Args:
        run_times: The times to forecast from, all processed in one pass over the history. Defaults to now.
        warnings: Optional output path for every series that used the fallback, with the reason.
    """
    run_times = _normalize_run_times(run_times)
    # Checkpoint the outlooks (one small row per series) to avoid refitting the models.
    outlooks = checkpoint_to_shared_folder(
        build_outlooks(
            _read_history_for_runs(spark, history, run_times, settings),
            run_times,
            settings,
        )
    )
    layouts.model_log(models).replace_partitions(
        fitted_model_records(outlooks, settings)
    )
    _publish_forecasts(outlooks, road_list, output, warnings, settings)
    return [_build_run_summary(outlooks, run_time) for run_time in run_times]


def forecast_from_models(
    spark: SparkSession,
    history: str,
    road_list: str,
    output: str,
    models: str,
    run_times: Sequence[datetime] = (),
    settings: ForecastSettings = DEFAULT_SETTINGS,
    warnings: str | None = None,
) -> list[RunSummary]:
    """Forecast every road with models saved by earlier runs, without refitting.

    `models` is the path to a model log or registry. A series without a usable model uses the fallback.
    """
    run_times = _normalize_run_times(run_times)
    series = observed_series(
        _read_history_for_runs(spark, history, run_times, settings),
        run_times,
        settings,
        one_scan=True,
    )
    outlooks = checkpoint_to_shared_folder(
        outlooks_from_models(series, load_models(spark, models), settings)
    )
    _publish_forecasts(
        outlooks, road_list, output, warnings, settings, F.col("model_version")
    )
    return [_build_run_summary(outlooks, run_time) for run_time in run_times]


def forecast_with_weather(
    spark: SparkSession,
    history: str,
    road_list: str,
    weather: Topic,
    calendar: str,
    output: str,
    run_times: Sequence[datetime] = (),
    settings: ForecastSettings = DEFAULT_SETTINGS,
    warnings: str | None = None,
) -> list[RunSummary]:
    """Forecast every road using rain and non-working days as exogenous regressors.

    The regressors leave little trend to remove, so an order without differencing, such as 1,0,1,0,0,1,96, works well.
    """
    run_times = _normalize_run_times(run_times)
    history_df = _read_history_for_runs(spark, history, run_times, settings)
    input_dfs = (
        history_df,
        observations(weather.retained(spark)),
        read_calendar(spark, calendar),
    )
    outlook_dfs = [
        forecast_with_exogenous(*input_dfs, run_time, settings.only(granularity))
        for run_time in run_times
        for granularity in settings.granularities_at(run_time)
    ]
    if not outlook_dfs:
        return []
    outlooks = checkpoint_to_shared_folder(reduce(DataFrame.unionByName, outlook_dfs))
    _publish_forecasts(outlooks, road_list, output, warnings, settings)
    return [_build_run_summary(outlooks, run_time) for run_time in run_times]


def load_models(spark: SparkSession, models: str) -> DataFrame:
    """Read a model log or registry, logging a warning if any model's coefficients do not match its orders."""
    records = layouts.model_log(models).read(spark)
    if mismatched_count := records.filter(~matches_orders()).count():
        log.warning(
            "Skipping %d models at %s whose coefficients do not match their orders",
            mismatched_count,
            models,
        )
    return records


def _read_history_for_runs(
    spark: SparkSession,
    path: str,
    run_times: list[datetime],
    settings: ForecastSettings,
) -> DataFrame:
    return read_history(spark, path, settings.window(run_times), settings.dt_slack_days)


def _normalize_run_times(run_times: Sequence[datetime]) -> list[datetime]:
    """Truncate run times to seconds (the precision of run IDs), then deduplicate and sort. Defaults to now if empty."""
    return sorted(
        {run_time.replace(microsecond=0) for run_time in run_times or [datetime.now()]}
    )


def _publish_forecasts(
    outlooks: DataFrame,
    road_list: str,
    output: str,
    warnings: str | None,
    settings: ForecastSettings,
    version: Column | None = None,
) -> None:
    enriched_df = with_free_flow(
        outlooks, read_road_list(outlooks.sparkSession, road_list), settings
    )
    layouts.forecast_log(output).replace_partitions(
        _with_run_id(to_forecast_records(predict_steps(enriched_df, settings), version))
    )
    if warnings:
        layouts.forecast_warnings(warnings).replace_partitions(
            _with_run_id(fallback_warnings(outlooks))
        )


def _with_run_id(df: DataFrame) -> DataFrame:
    return df.withColumn("run", format_compact_timestamp("run_time"))


def _build_run_summary(outlooks: DataFrame, run_time: datetime) -> RunSummary:
    metrics = summarise_run(
        outlooks.filter(F.col("run_time") == wall_clock(run_time))
    ).first()
    summary = RunSummary(run_time, **metrics.asDict())
    log.log(logging.WARNING if summary.warning_count else logging.INFO, "%s", summary)
    return summary


def init_registry(models: DataFrame, registry: str) -> None:
    """Initialize a registry with the latest model record for each series."""
    layouts.model_registry(registry).replace_partitions(
        latest_models(models).withColumn("outcome", F.lit("kept"))
    )


def register_models(models: DataFrame, registry: str) -> None:
    """Upsert model records into the registry as the current models for their series, leaving other series unchanged."""
    layouts.model_registry(registry).upsert(
        checkpoint_to_shared_folder(models), replace_models
    )


def promote_models(
    spark: SparkSession, models: str, version: str, registry: str
) -> None:
    """Promote the logged models with the given version to be the current models in the registry."""
    register_models(
        layouts.model_log(models).read(spark).filter(F.col("model_version") == version),
        registry,
    )


def serve_forecasts(
    spark: SparkSession, forecasts: str, output: str, since: date | None = None
) -> None:
    """Upsert logged forecasts into the serving table, keeping the latest for each road and time bin.

    Pass `since` for an incremental run that skips earlier date partitions of the log.
    """

    # All forecasts for a time bin must share a partition to be deduplicated, regardless of their date in the log.
    def with_prediction_date(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"logged_dt": F.col("dt"), "dt": F.substring("predict_time", 1, 10)}
        )

    def merge_latest(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return with_prediction_date(
            latest_forecasts(to_forecast_log(existing_df.unionByName(updates_df)))
        )

    layouts.latest_forecasts(output).upsert(
        with_prediction_date(
            prune_partitions_before(read_forecasts(spark, forecasts), since)
        ),
        merge_latest,
    )


def to_forecast_log(serving_df: DataFrame) -> DataFrame:
    """Restore serving table rows to the exact columns and values they had in the forecast log."""
    return serving_df.withColumn("dt", F.col("logged_dt")).drop("logged_dt")


def run_backtest(
    spark: SparkSession,
    history: str,
    output: str,
    run_times: Sequence[datetime],
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> None:
    """Forecast from past run times and write each road's peak error, all-day error and fallback rate."""
    report = evaluation.backtest(read_history(spark, history), run_times, settings)
    layouts.backtest_report(output).replace_partitions(report)

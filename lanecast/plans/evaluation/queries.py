"""Queries that compare forecasts with actuals and validate the baseline and gap filling."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from lanecast.jobs.forecast import run_backtest
from lanecast.operators import diagnostics, evaluation
from lanecast.operators.baseline import with_residuals
from lanecast.operators.series import fill_gaps
from lanecast.plans import inputs
from lanecast.plans.inputs import QUARTER_HOUR_SETTINGS, RUN_TIME
from lanecast.settings import AR1, DEFAULT_SETTINGS
from lanecast.sources import layouts
from lanecast.sources.files import new_workspace

# Morning peak, midday and evening peak of the two days before the run time.
BACKTEST_TIMES = tuple(
    datetime(2025, 10, day, hour) for day in (20, 21) for hour in (7, 12, 17)
)

# Lags in 15-minute bins: up to one hour, plus one day and one week.
_AUTOCORRELATION_LAGS = (1, 2, 3, 4, 96, 672)


def forecast_vs_actual(spark: SparkSession, tables: str) -> DataFrame:
    """Join each issued forecast to the actual speed observed in its bin."""
    forecasts = inputs.issued_forecasts(spark, tables)
    return evaluation.join_with_actuals(
        forecasts, inputs.history(spark, tables), DEFAULT_SETTINGS
    )


def forecast_accuracy_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report all-day error, peak error and fallback rate of the issued forecasts per road."""
    return evaluation.accuracy_by_road(forecast_vs_actual(spark, tables))


def forecast_error_by_horizon(spark: SparkSession, tables: str) -> DataFrame:
    """Report error by forecast horizon and check prediction interval coverage against the nominal level."""
    return evaluation.error_by_horizon(
        forecast_vs_actual(spark, tables), DEFAULT_SETTINGS
    )


def forecast_error_by_day_type(spark: SparkSession, tables: str) -> DataFrame:
    """Report forecast error by day type, including weekends, holidays and make-up workdays."""
    return evaluation.error_by_day_type(
        forecast_vs_actual(spark, tables), inputs.calendar(spark, tables)
    )


def congestion_warning_skill(spark: SparkSession, tables: str) -> DataFrame:
    """Count congestion hits, misses and false alarms in the issued forecasts at each horizon."""
    return evaluation.evaluate_congestion_warnings(
        forecast_vs_actual(spark, tables), inputs.road_list(spark, tables)
    )


def band_recalibration(
    spark: SparkSession, tables: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Calibrate prediction interval widths on earlier days and validate them on the last day."""
    cutoff = run_time - timedelta(days=1)
    return evaluation.recalibrate_bands(
        forecast_vs_actual(spark, tables), cutoff, DEFAULT_SETTINGS
    )


def rolling_backtest(
    spark: SparkSession, tables: str, run_times: tuple[datetime, ...] = BACKTEST_TIMES
) -> DataFrame:
    """Backtest 15-minute AR(1) forecasts at past run times and report error and fallback rate per road."""
    output_path = new_workspace(spark, "backtest")
    settings = QUARTER_HOUR_SETTINGS.with_order(AR1)
    run_backtest(
        spark,
        inputs.path(spark, tables, "speed_history"),
        output_path,
        run_times,
        settings,
    )
    return layouts.backtest_report(output_path).read(spark).drop("granularity")


def forecast_method_comparison(
    spark: SparkSession, tables: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Score the fallback, baseline, autoregressive and default forecasts on the same held-out bins."""
    return evaluation.compare_methods(
        inputs.history(spark, tables), run_time, DEFAULT_SETTINGS
    )


def baseline_weight_tuning(
    spark: SparkSession, tables: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Find the weights for yesterday's and last week's speeds that minimise each road's historical forecast error."""
    filled = fill_gaps(inputs.series(spark, tables, run_time, QUARTER_HOUR_SETTINGS))
    return diagnostics.tune_baseline_weights(filled, DEFAULT_SETTINGS).drop(
        "run_time", "granularity"
    )


def gap_fill_accuracy(
    spark: SparkSession, tables: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Measure the accuracy of each imputation rule on deliberately masked speeds."""
    series = inputs.series(spark, tables, run_time, QUARTER_HOUR_SETTINGS)
    return diagnostics.evaluate_imputation(series).drop("run_time", "granularity")


def residual_autocorrelation(
    spark: SparkSession, tables: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Compute each road's baseline residual autocorrelation at short, daily and weekly lags for order selection."""
    series = with_residuals(
        fill_gaps(inputs.series(spark, tables, run_time, QUARTER_HOUR_SETTINGS)),
        DEFAULT_SETTINGS,
    )
    return diagnostics.autocorrelations(series, _AUTOCORRELATION_LAGS).drop(
        "run_time", "granularity"
    )

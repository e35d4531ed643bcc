"""Queries for end-to-end forecast runs and their individual components."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.jobs.chain import run_chain
from lanecast.jobs.forecast import (
    load_models,
    register_models,
    run_forecast,
    init_registry,
)
from lanecast.operators import baseline, forecast, registry
from lanecast.operators.residual_models import (
    coefficient_parts,
    compare_orders,
    lag_bins,
)
from lanecast.operators.series import (
    BIN_ARRAYS,
    explode_bins,
    fill_gaps,
    with_speed_stddev,
)
from lanecast.operators.workdays import calendar_baselines
from lanecast.plans import inputs
from lanecast.plans.inputs import MINUTE_SETTINGS, QUARTER_HOUR_SETTINGS, RUN_TIME
from lanecast.settings import (
    AR1_SETTINGS,
    DEFAULT_SETTINGS,
    QUARTER_HOUR,
    ForecastSettings,
)
from lanecast.sources import layouts
from lanecast.sources.files import checkpoint_to_shared_folder, new_workspace

# Edge cases: the last second of a peak period, the first second after it, and a run whose steps cross midnight.
REPLAY_TIMES = (
    datetime(2025, 10, 21, 9, 0, 0),
    datetime(2025, 10, 21, 9, 0, 1),
    datetime(2025, 10, 21, 23, 20),
)

_SERIES_KEY = ("road_id", "granularity")
_STEP_KEY = (*_SERIES_KEY, "step", "predict_ts")
_PREDICTION_COLUMNS = ("pred_speed", "lower_ci", "upper_ci")


def _run_forecast_job(
    spark: SparkSession,
    tables: str,
    run_times: tuple[datetime, ...],
    settings: ForecastSettings,
) -> DataFrame:
    root = new_workspace(spark, "forecast")
    history_path = inputs.path(spark, tables, "speed_history")
    road_list_path = inputs.path(spark, tables, "road_list")
    run_forecast(
        spark,
        history_path,
        road_list_path,
        f"{root}/forecasts",
        f"{root}/models",
        run_times,
        settings,
    )
    return layouts.forecast_log(f"{root}/forecasts").read(spark)


def forecast_run(
    spark: SparkSession, tables: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the default seasonal forecast job and return each road's speeds, congestion and prediction intervals."""
    return _run_forecast_job(spark, tables, (run_time,), DEFAULT_SETTINGS).drop("run")


def forecast_run_ar1(
    spark: SparkSession, tables: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the forecast job with an AR(1) residual model."""
    return _run_forecast_job(spark, tables, (run_time,), AR1_SETTINGS).drop("run")


def forecast_replay(
    spark: SparkSession, tables: str, run_times: tuple[datetime, ...] = REPLAY_TIMES
) -> DataFrame:
    """Replay the AR(1) forecast job at past run times, writing to a single output directory."""
    forecasts = _run_forecast_job(spark, tables, run_times, AR1_SETTINGS)
    return forecasts.select(
        F.to_timestamp_ntz("run", F.lit("yyyyMMddHHmmss")).alias("run_time"), "*"
    ).drop("run")


def forecast_run_summary(
    spark: SparkSession, tables: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the counters and first warnings of an AR(1) forecast run."""
    outlooks = forecast.build_outlooks(
        inputs.read_recent_history(spark, tables, run_time), [run_time], AR1_SETTINGS
    )
    return forecast.summarise_run(checkpoint_to_shared_folder(outlooks))


def forecast_warnings(
    spark: SparkSession, tables: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """List the series that use the fallback in a default run, with the reason and supporting metrics."""
    outlooks = forecast.build_outlooks(
        inputs.read_recent_history(spark, tables, run_time),
        [run_time],
        DEFAULT_SETTINGS,
    )
    return forecast.fallback_warnings(outlooks).drop("run_time")


def responses_to_forecast(
    spark: SparkSession, tables: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the full pipeline from raw traffic responses through events and minute averages to forecasts."""
    root = new_workspace(spark, "chain")
    responses_path = inputs.path(spark, tables, "traffic_responses")
    road_list_path = inputs.path(spark, tables, "road_list")
    run_chain(spark, responses_path, road_list_path, root, [run_time], AR1_SETTINGS)
    return layouts.forecast_log(f"{root}/forecasts").read(spark).drop("run")


def forecast_strategy(
    spark: SparkSession, tables: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Report whether each series has enough data for a model or needs the fallback, with the reason."""
    reason = forecast.insufficient_data_reason(DEFAULT_SETTINGS)
    strategy = F.when(reason.isNull(), "model").otherwise("fallback")
    series = inputs.series(spark, tables, run_time)
    return series.select(
        *_SERIES_KEY,
        "samples",
        "missing_rate",
        strategy.alias("strategy"),
        reason.alias("reason"),
    )


def free_flow_estimate(
    spark: SparkSession, tables: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Resolve each series' free-flow speed from the road list, the history or its own speeds."""
    filled = fill_gaps(inputs.series(spark, tables, run_time), drop=BIN_ARRAYS)
    enriched = forecast.with_free_flow(
        filled, inputs.road_list(spark, tables), DEFAULT_SETTINGS
    )
    return enriched.select(*_SERIES_KEY, "free_flow_speed", "origin")


def baseline_forecast(
    spark: SparkSession, tables: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Forecast each road as a weighted average of its speeds at the same time yesterday and last week."""
    series = baseline.with_future_lags(
        fill_gaps(inputs.series(spark, tables, run_time), drop=["observed"])
    )
    steps = baseline.explode_future_steps(series, DEFAULT_SETTINGS)
    return steps.select(*_STEP_KEY, "yesterday_speed", "lastweek_speed", "baseline")


def calendar_baseline_forecast(
    spark: SparkSession, tables: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the plain baseline alongside a calendar-aware one that accounts for holidays and make-up workdays."""
    filled = fill_gaps(inputs.series(spark, tables, run_time), drop=["observed"])
    steps = calendar_baselines(
        filled, inputs.calendar(spark, tables), run_time.date(), DEFAULT_SETTINGS
    )
    plain_baseline = F.col("baseline").alias("plain_baseline")
    return steps.select(
        *_STEP_KEY, "near_date", "week_date", plain_baseline, "calendar_baseline"
    )


def baseline_residuals(
    spark: SparkSession, tables: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the in-sample baseline and the residuals used to fit the models."""
    filled = fill_gaps(inputs.series(spark, tables, run_time), drop=["observed"])
    series = baseline.with_residuals(filled, DEFAULT_SETTINGS)
    return explode_bins(
        series, speed="speeds", baseline="baselines", residual="residuals"
    ).drop("run_time")


def fallback_forecast(
    spark: SparkSession, tables: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Forecast without a model, using the first available of yesterday's speed, last week's speed and the median."""
    filled = fill_gaps(inputs.series(spark, tables, run_time), drop=["observed"])
    series = baseline.with_future_lags(with_speed_stddev(filled))
    steps = baseline.explode_future_steps(series, DEFAULT_SETTINGS).withColumns(
        {
            "fallback": baseline.fallback_prediction(DEFAULT_SETTINGS),
            "origin": baseline.fallback_source(),
        }
    )
    return steps.select(
        *_STEP_KEY,
        "fallback.pred_speed",
        "origin",
        "fallback.lower_ci",
        "fallback.upper_ci",
    )


def _load_model_inputs(
    spark: SparkSession, tables: str, run_time: datetime, settings: ForecastSettings
) -> DataFrame:
    eligible = forecast.filter_eligible_series(
        inputs.series(spark, tables, run_time, settings), settings
    )
    return forecast.build_model_inputs(eligible, settings)


def _fit_models(
    spark: SparkSession, tables: str, run_time: datetime, settings: ForecastSettings
) -> DataFrame:
    return forecast.apply_model(
        _load_model_inputs(spark, tables, run_time, settings), settings
    )


def _first_coefficients(settings: ForecastSettings, *names: str) -> list[Column]:
    return [F.get(coefficient_parts(settings)[name], 0).alias(name) for name in names]


def ar1_residual_fit(
    spark: SparkSession, tables: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Fit an AR(1) model to each eligible series' residuals and return it with its recent bias and error bounds."""
    phi = F.get("model.coefficients", 0).alias("phi")
    fitted = _fit_models(spark, tables, run_time, AR1_SETTINGS)
    return fitted.select(
        *_SERIES_KEY,
        "samples",
        phi,
        "last_residual",
        "mse",
        "bias",
        "lower_delta",
        "upper_delta",
    )


def ar1_model_forecast(
    spark: SparkSession, tables: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the AR(1) forecast components and the predicted speed after aligning lagging series to the run time."""
    steps = forecast.predict_steps(
        _fit_models(spark, tables, run_time, AR1_SETTINGS), AR1_SETTINGS
    )
    decayed_residual = F.pow(
        F.get("model.coefficients", 0), lag_bins() + F.col("step")
    ) * F.col("last_residual")
    aligned_speed = forecast.model_speed(
        F.nanvl(decayed_residual, F.lit(0.0)), F.col("bias"), AR1_SETTINGS
    )
    components = ("baseline", "residual_forecast", "bias")
    return steps.select(
        *_STEP_KEY,
        *components,
        *_PREDICTION_COLUMNS,
        lag_bins().alias("gap"),
        aligned_speed.alias("aligned_speed"),
    )


def seasonal_residual_fit(
    spark: SparkSession, tables: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Fit the default seasonal ARIMA model to each eligible road's 15-minute residuals."""
    coefficients = _first_coefficients(QUARTER_HOUR_SETTINGS, *registry.TERMS)
    fitted = _fit_models(spark, tables, run_time, QUARTER_HOUR_SETTINGS)
    return fitted.select(
        "road_id",
        "samples",
        F.isnull("fallback_reason").alias("fitted"),
        *coefficients,
        "mse",
    )


def short_term_residual_fit(
    spark: SparkSession, tables: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Fit the default ARMA(1,1) model to each eligible road's 1-minute residuals."""
    fitted = _fit_models(spark, tables, run_time, MINUTE_SETTINGS)
    return fitted.select(
        "road_id", "samples", *_first_coefficients(MINUTE_SETTINGS, "ar", "ma"), "mse"
    )


def seasonal_likelihood_fit(
    spark: SparkSession,
    tables: str,
    run_time: datetime = RUN_TIME,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit the configured ARIMA orders to each eligible series by unconstrained maximum likelihood and report AIC."""
    return _fit_models(
        spark, tables, run_time, replace(settings, estimator="likelihood")
    ).select(
        *_SERIES_KEY,
        "samples",
        F.isnull("fallback_reason").alias("fitted"),
        "model.failure",
        "model.converged",
        *(
            coefficients.alias(name)
            for name, coefficients in coefficient_parts(settings).items()
        ),
        "mse",
        "model.log_likelihood",
        "aic",
    )


def model_order_selection(
    spark: SparkSession, tables: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Compare six low-order ARMA models by AIC on each eligible road's 15-minute residuals."""
    coefficients = {"ar1": F.get("ar", 0), "ar2": F.get("ar", 1), "ma1": F.get("ma", 0)}
    candidate_models = compare_orders(
        _load_model_inputs(spark, tables, run_time, QUARTER_HOUR_SETTINGS)
    )
    padded = candidate_models.withColumns(coefficients).fillna(0.0, list(coefficients))
    return padded.select("road_id", "p", "q", *coefficients, "mse", "aic", "chosen")


def _load_saved_models(
    spark: SparkSession, tables: str, verbatim: bool = False
) -> DataFrame:
    return registry.import_models(
        inputs.read_table(spark, tables, "saved_models"), verbatim
    )


def saved_model_forecast(
    spark: SparkSession, tables: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Forecast from the current history using each series' latest valid saved model, without refitting."""
    series = forecast.filter_eligible_series(
        inputs.series(spark, tables, run_time), DEFAULT_SETTINGS
    )
    outlooks = registry.outlooks_from_models(
        series, _load_saved_models(spark, tables), DEFAULT_SETTINGS
    )
    steps = forecast.predict_steps(
        outlooks.filter(F.isnull("fallback_reason")), DEFAULT_SETTINGS
    )
    return steps.select(
        *_STEP_KEY, "model_version", "residual_forecast", "bias", *_PREDICTION_COLUMNS
    )


def selected_model_forecast(
    spark: SparkSession, tables: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Forecast 15-minute speeds with each road's latest registered model, either saved or selected a day earlier."""
    settings = QUARTER_HOUR_SETTINGS
    registry_path = new_workspace(spark, "selected-models")
    candidate_models = compare_orders(
        _load_model_inputs(spark, tables, run_time - timedelta(days=1), settings)
    )
    series = checkpoint_to_shared_folder(
        forecast.filter_eligible_series(
            inputs.series(spark, tables, run_time, settings), settings
        )
    )
    qualifying_series = series.filter(F.col("samples") >= QUARTER_HOUR.order.min_length)
    saved_models = registry.latest_valid_models(_load_saved_models(spark, tables)).join(
        qualifying_series, list(_SERIES_KEY), "left_semi"
    )
    init_registry(
        saved_models.unionByName(registry.selected_model_records(candidate_models)),
        registry_path,
    )

    outlooks = registry.outlooks_from_models(
        series, load_models(spark, registry_path), settings
    )
    steps = forecast.predict_steps(
        outlooks.filter(F.isnull("fallback_reason")), settings
    )
    return steps.select(
        "road_id",
        "step",
        "predict_ts",
        "model_version",
        "orders",
        "model.coefficients",
        *_PREDICTION_COLUMNS,
    )


def model_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report coefficient drift between consecutive versions of each saved model to identify unstable fits."""
    return registry.coefficient_drift(_load_saved_models(spark, tables, verbatim=True))


def model_registry_upsert(
    spark: SparkSession, tables: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert a run's newly fitted models into the registry and return the current models."""
    registry_path = new_workspace(spark, "registry")
    init_registry(_load_saved_models(spark, tables, verbatim=True), registry_path)
    fitted = _fit_models(spark, tables, run_time, DEFAULT_SETTINGS)
    register_models(
        registry.fitted_model_records(fitted, DEFAULT_SETTINGS), registry_path
    )
    registered_models = layouts.model_registry(registry_path).read(spark)
    metadata_cols = "model_version", "freq", "samples", "missing_rate"
    coefficients = (F.get(name, 0).alias(name) for name in registry.TERMS)
    return registered_models.select(
        "road_id",
        "granularity",
        *metadata_cols,
        *coefficients,
        "artifact_name",
        "outcome",
    )

"""Validate queries that fit or apply ARIMA models against brute-force results on reference SQL residuals."""

from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from lanecast.operators.exogenous import forecast_with_exogenous
from lanecast.operators.forecast import build_outlooks, predict_steps
from lanecast.operators.registry import TERMS, import_models, latest_valid_models
from lanecast.plans import named_queries
from lanecast.plans.evaluation.queries import BACKTEST_TIMES
from lanecast.plans.inputs import RUN_TIME
from lanecast.settings import MINUTE, QUARTER_HOUR
from tests.builders import create_dataframe, collect_sorted_rows
from tests.comparison import run_reference_sql

SERIES_KEYS = ["road_id", "granularity"]
BAND_COLUMNS = ["pred_speed", "lower_ci", "upper_ci"]
MODEL_ORDERS = {"15m": QUARTER_HOUR.order, "1m": MINUTE.order}
VERSION = "20251022083000"


class LazyResults(dict):
    """Cache of pandas DataFrames keyed by query name and computed on first access."""

    def __init__(self, compute):
        self.compute = compute

    def __missing__(self, name):
        return self.setdefault(name, self.compute(name).to_pandas())


@pytest.fixture(scope="module")
def ours(spark, either_tables):
    return LazyResults(
        lambda name: named_queries()[name](spark, either_tables).toArrow()
    )


@pytest.fixture(scope="module")
def stated(either_tables):
    return LazyResults(lambda name: run_reference_sql(name, either_tables))


def group_by_series(pdf: pd.DataFrame, sort_column: str) -> dict[tuple, pd.DataFrame]:
    return dict(list(pdf.sort_values(sort_column).groupby(SERIES_KEYS)))


@pytest.fixture(scope="module")
def residuals(stated) -> dict[tuple, np.ndarray]:
    """Return the residuals of each series with enough data to fit a model."""
    eligible = stated["forecast_strategy"].query("strategy == 'model'")[SERIES_KEYS]
    eligible_residuals = stated["baseline_residuals"].merge(eligible)
    return {
        key: series.residual.to_numpy()
        for key, series in group_by_series(eligible_residuals, "ts").items()
    }


@pytest.fixture(scope="module")
def fittable(residuals) -> set[tuple]:
    return {
        key for key, series in residuals.items() if key[1] == "1m" or len(series) >= 208
    }


@pytest.fixture(scope="module")
def fresh(ours) -> dict[tuple, list[float]]:
    """Return the coefficients fitted for each series with the default model orders."""
    seasonal_fits = ours["seasonal_residual_fit"].query("fitted").itertuples()
    coefficients = {
        (row.road_id, "15m"): [row.ar, row.ma, row.seasonal_ar, row.seasonal_ma]
        for row in seasonal_fits
    }
    return coefficients | {
        (row.road_id, "1m"): [row.ar, row.ma]
        for row in ours["short_term_residual_fit"].itertuples()
    }


@pytest.fixture(scope="module")
def saved(either_tables) -> list[dict]:
    return (
        pq.read_table(f"{either_tables}/saved_models.parquet")
        .sort_by("model_version")
        .to_pylist()
    )


def test_invalid_model_falls_back_to_latest_valid_version(spark):
    versions = [
        ("1", 0.1, 0.1),
        ("2", 1.0, -1.0),
        ("3", 1.01, 0.0),
        ("4", None, 0.5),
        ("5", float("nan"), 0.0),
    ]
    models_df = create_dataframe(
        spark, "model_version string, ar double, ma double", versions
    ).selectExpr(
        "'r1' AS road_id",
        "'1m' AS granularity",
        "model_version",
        "'1min' AS freq",
        "100 AS samples",
        "0.0 AS missing_rate",
        "struct(ar, ma, 7d AS seasonal_ar, double(NULL) AS seasonal_ma) AS coef",
    )
    assert collect_sorted_rows(
        latest_valid_models(import_models(models_df)), "model_version", *TERMS
    ) == [("2", [1.0], [-1.0], [], [])]


def test_registry_upserts_new_fits_and_keeps_other_models(ours, fresh, saved):
    existing_models = {
        (model["road_id"], model["granularity"]): model for model in saved
    }
    registry = ours["model_registry_upsert"].set_index(SERIES_KEYS)
    assert sorted(registry.index) == sorted(existing_models.keys() | fresh.keys())
    for key, row in registry.iterrows():
        if key in fresh:
            expected = (
                VERSION,
                "replaced" if key in existing_models else "inserted",
                [*fresh[key], None, None][:4],
            )
        else:
            expected = (
                existing_models[key]["model_version"],
                "kept",
                [(existing_models[key]["coef"] or {}).get(name) for name in TERMS],
            )
        assert (row.model_version, row.outcome, row.artifact_name) == (
            *expected[:2],
            "/".join(key),
        )
        np.testing.assert_allclose(
            row[list(TERMS)].astype(float), np.array(expected[2], float), atol=1e-6
        )


def test_registry_is_unchanged_when_no_models_are_fitted(spark, tables):
    registry_df = named_queries()["model_registry_upsert"](
        spark, tables, datetime(2000, 1, 1)
    )
    assert collect_sorted_rows(registry_df.select("outcome").distinct()) == [("kept",)]


def test_forecast_methods_are_evaluated_on_same_bins(ours, stated):
    join_keys = [*SERIES_KEYS, "predict_ts"]
    forecasts = (
        ours["forecast_run"]
        .query("not fallback_used")
        .assign(predict_ts=lambda pdf: pd.to_datetime(pdf.predict_time))
    )
    source_queries = {"15m": "quarter_speeds", "1m": "road_minute_speeds"}
    observed = [
        stated[name].assign(granularity=granularity)
        for granularity, name in source_queries.items()
    ]
    actuals = pd.concat(
        pdf.rename(columns={"ts": "predict_ts"})[[*join_keys, "speed"]]
        for pdf in observed
    )
    pairs = forecasts.merge(actuals, on=join_keys).set_index(join_keys)
    predictions = {
        "fallback_mae": stated["fallback_forecast"].set_index(join_keys).pred_speed,
        "baseline_mae": stated["baseline_forecast"].set_index(join_keys).baseline,
        "ar1_mae": stated["ar1_model_forecast"].set_index(join_keys).pred_speed,
        "default_mae": pairs.pred_speed,
    }
    errors = pairs.assign(
        **{
            name: (predicted - pairs.speed).abs()
            for name, predicted in predictions.items()
        }
    )
    errors_by_horizon = errors.groupby(["granularity", "horizon_minute"])
    report = (
        ours["forecast_method_comparison"]
        .set_index(["granularity", "horizon_minute"])
        .sort_index()
    )
    assert report.pairs.to_dict() == errors_by_horizon.size().to_dict()
    np.testing.assert_allclose(
        report[list(predictions)],
        errors_by_horizon[list(predictions)].mean(),
        atol=1e-6,
    )


@pytest.mark.parametrize(
    ("scale", "run_times", "most"),
    [("sf0.01", BACKTEST_TIMES, 0.9), ("sf0.1", [RUN_TIME], 1)],
)
def test_exogenous_forecast_beats_baseline(spark, data_dir, scale, run_times, most):
    tables_dir = str(data_dir / scale)
    forecast_query = named_queries()["exogenous_seasonal_forecast"]
    forecasts = pd.concat(
        forecast_query(spark, tables_dir, run_time)
        .where("NOT fallback_used")
        .toPandas()
        for run_time in run_times
    )
    observed = run_reference_sql("quarter_speeds", tables_dir).to_pandas()
    pairs = forecasts.merge(
        observed, left_on=["road_id", "predict_ts"], right_on=["road_id", "ts"]
    )
    assert len(pairs) > 1000
    assert (pairs.pred_speed - pairs.speed).abs().mean() < most * (
        pairs.baseline - pairs.speed
    ).abs().mean()

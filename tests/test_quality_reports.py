"""Tests for the forecast and data quality reports, using inputs small enough to verify by hand."""

import math

import pytest

from lanecast.operators.evaluation import (
    join_with_actuals,
    recalibrate_bands,
    evaluate_congestion_warnings,
)
from lanecast.operators.minutes import superseded_bias
from lanecast.operators.registry import coefficient_drift
from lanecast.settings import DEFAULT_SETTINGS
from lanecast.sources import layouts
from lanecast.sources.inputs import FORECAST_SCHEMA, HISTORY_SCHEMA, ROAD_LIST_SCHEMA
from tests.builders import (
    T0,
    at,
    forecast_row,
    create_dataframe,
    history_row,
    collect_sorted_rows,
)

QUARTER_HOUR_SECONDS = 900


def make_forecast_actual_pairs(spark, speeds: list[tuple]):
    """Build joined forecasts and actuals from (predicted, observed) speeds in consecutive 15-minute bins."""
    forecast_rows = [
        forecast_row(at(n * QUARTER_HOUR_SECONDS), predicted)
        for n, (predicted, _) in enumerate(speeds)
    ]
    history_rows = [
        history_row("r1", at(n * QUARTER_HOUR_SECONDS), observed)
        for n, (_, observed) in enumerate(speeds)
    ]
    return join_with_actuals(
        create_dataframe(spark, FORECAST_SCHEMA, forecast_rows),
        create_dataframe(spark, HISTORY_SCHEMA, history_rows),
        DEFAULT_SETTINGS,
    )


def test_warning_evaluation_skips_missing_forecasts_and_actuals(spark):
    pairs_df = make_forecast_actual_pairs(
        spark,
        [
            (30, 30),
            (31, 30),
            (50, 10),
            (50, 20),
            (10, 31),
            (50, 50),
            (10, None),
            (math.nan, 10),
        ],
    )
    roads_df = create_dataframe(
        spark,
        ROAD_LIST_SCHEMA,
        [{"line_no": 1, "road_id": "r1", "free_flow_speed": "60"}],
    )
    assert collect_sorted_rows(evaluate_congestion_warnings(pairs_df, roads_df)) == [
        ("15m", 30, 6, 1, 3, 1, 0.25, 0.5)
    ]


def test_band_margin_is_calibrated_before_cutoff_and_evaluated_after(spark):
    calibration = [(50, 50 + error) for error in range(11)]
    holdout = [(50, 45), (50, 42), (50, 58), (50, 59), (50, None)]
    (report,) = recalibrate_bands(
        make_forecast_actual_pairs(spark, calibration + holdout),
        at(11 * QUARTER_HOUR_SECONDS),
        DEFAULT_SETTINGS,
    ).collect()
    assert (report.earlier_pairs, report.margin) == (11, pytest.approx(3))
    assert (report.pairs, report.coverage, report.recalibrated_coverage) == (
        4,
        0.25,
        0.75,
    )


def test_running_means_bias_minute_average_towards_first_reading(spark):
    rows = [
        history_row("r1", T0, mean, record_count=count)
        for count, mean in enumerate((10, 15, 30), start=1)
    ]
    rows += [history_row("r1", at(60), 200)] * 2 + [
        history_row("r1", at(120), "n/a"),
        history_row(None, T0, 5),
    ]
    (report,) = superseded_bias(create_dataframe(spark, HISTORY_SCHEMA, rows)).collect()
    assert report[1:] == pytest.approx((2, 1, -35 / 6, 35 / 6, 35 / 3))


def test_drift_skips_duplicate_versions_and_incomparable_coefficients(spark):
    common_fields = {
        "road_id": "r1",
        "granularity": "1m",
        "seasonal_ar": [],
        "seasonal_ma": [],
    }
    versions = [
        ("1", [0.5], [0.25]),
        ("2", [0.25, 0.9], [-0.5]),
        ("2", [0.25, 0.9], [-0.5]),
        ("3", [math.nan], []),
    ]
    models = [
        common_fields | {"model_version": version, "ar": ar, "ma": ma}
        for version, ar, ma in versions
    ]
    drift_df = coefficient_drift(
        create_dataframe(spark, layouts.model_log("models").schema, models)
    )
    assert collect_sorted_rows(
        drift_df, "previous_version", "model_version", "largest_move"
    ) == [("1", "2", 0.75), ("2", "3", None)]

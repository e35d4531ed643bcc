"""Tests for series preparation, baselines and the forecast job, using small synthetic histories."""

import csv
import math
from dataclasses import replace
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lanecast.jobs.forecast import (
    to_forecast_log,
    forecast_from_models,
    forecast_with_weather,
    promote_models,
    run_forecast,
    serve_forecasts,
)
from lanecast.operators import baseline, forecast
from lanecast.operators.residual_models import fit_ar1
from lanecast.operators.series import (
    fill_gaps,
    filled_bins,
    observed_series,
    with_speed_stddev,
)
from lanecast.settings import (
    AR1,
    AR1_SETTINGS,
    DEFAULT_SETTINGS,
    MINUTE,
    QUARTER_HOUR,
    ForecastSettings,
)
from lanecast.sources import layouts
from lanecast.sources.inputs import FORECAST_SCHEMA, HISTORY_SCHEMA, ROAD_LIST_SCHEMA
from tests.builders import (
    forecast_row,
    create_dataframe,
    history_row,
    collect_sorted_rows,
    write_table,
)
from tests.comparison import assert_same_rows, run_reference_sql

NOW = datetime(2026, 4, 17, 8, 30)
BY_MINUTE = DEFAULT_SETTINGS.only(MINUTE)
BY_QUARTER = DEFAULT_SETTINGS.only(QUARTER_HOUR)


def make_history_ending_at(
    end: datetime, speeds, road: str = "r1", step: int = 1, **fields
) -> list[dict]:
    timestamps = (
        end - timedelta(minutes=step * lag) for lag in reversed(range(len(speeds)))
    )
    return [
        history_row(road, ts, speed, **fields)
        for ts, speed in zip(timestamps, speeds, strict=True)
    ]


def build_future_steps(
    spark,
    observations: dict[datetime, float],
    run_time: datetime,
    settings: ForecastSettings,
):
    history_df = create_dataframe(
        spark,
        HISTORY_SCHEMA,
        [history_row("r1", ts, speed) for ts, speed in observations.items()],
    )
    filled_df = with_speed_stddev(
        fill_gaps(observed_series(history_df, [run_time], settings))
    )
    return baseline.explode_future_steps(
        baseline.with_future_lags(filled_df), settings
    ).orderBy("step")


@pytest.mark.parametrize(
    ("given", "used"),
    [((3, 1), (0.75, 0.25)), ((0, 0), (0.6, 0.4)), ((-1, 0), (0.6, 0.4))],
)
def test_weights_are_normalized(given, used):
    assert (
        ForecastSettings(yesterday_weight=given[0], lastweek_weight=given[1]).weights
        == used
    )


def test_minute_forecasts_run_only_during_peak_hours():
    assert DEFAULT_SETTINGS.granularities_at(NOW.replace(hour=9, minute=0)) == [
        QUARTER_HOUR,
        MINUTE,
    ]
    assert DEFAULT_SETTINGS.granularities_at(
        NOW.replace(hour=9, minute=0, second=1)
    ) == [QUARTER_HOUR]


def test_gap_filling_matches_pandas_reference(spark):
    rng = np.random.default_rng(3)
    rows = []
    expected = {}
    for road_id, (num_bins, observed_fraction) in enumerate(
        [(1, 1), (5, 0), (300, 0.02), (1500, 0.1), (2017, 0.7)]
    ):
        speeds = pd.Series(rng.uniform(-20, 170, num_bins)).where(
            rng.random(num_bins) < observed_fraction
        )
        rows += make_history_ending_at(NOW, speeds.tolist(), str(road_id), 15)
        observed = speeds.clip(0, 150)
        lag_filled = (
            observed.combine_first(observed.shift(96))
            .combine_first(observed.shift(672))
            .dropna()
        )
        expected[str(road_id)] = (
            np.interp(observed.index, lag_filled.index, lag_filled)
            if len(lag_filled)
            else np.zeros(num_bins)
        )
    series_df = observed_series(
        create_dataframe(spark, HISTORY_SCHEMA, rows), [NOW], BY_QUARTER
    )
    as_rows = (
        filled_bins(series_df)
        .toPandas()
        .sort_values("ts")
        .groupby("road_id")
        .speed.apply(list)
    )
    as_arrays = dict(collect_sorted_rows(fill_gaps(series_df), "road_id", "speeds"))
    for road_id, speeds in expected.items():
        np.testing.assert_allclose(
            [as_rows[road_id], as_arrays[road_id]], [speeds, speeds], atol=1e-9
        )


def test_baseline_is_weighted_average_of_yesterday_and_last_week(spark):
    observations = {datetime(2026, 4, 10, 8): 30, datetime(2026, 4, 16, 8): 50}
    assert build_future_steps(
        spark, observations, datetime(2026, 4, 17, 7, 45), BY_QUARTER
    ).first().baseline == pytest.approx(42)


def test_baseline_uses_median_when_both_lags_are_missing(spark):
    observations = {datetime(2026, 4, 16, 8): 40, datetime(2026, 4, 16, 8, 15): 50}
    assert (
        build_future_steps(
            spark, observations, datetime(2026, 4, 17, 8, 45), BY_QUARTER
        )
        .first()
        .baseline
        == 45
    )


def test_fallback_prefers_yesterday_over_median(spark):
    observations = {
        datetime(2026, 4, 16, 7, 59): 20,
        datetime(2026, 4, 16, 8): 40,
        datetime(2026, 4, 16, 8, 1): 41,
    }
    steps_df = build_future_steps(
        spark, observations, datetime(2026, 4, 17, 7, 59), BY_MINUTE
    )
    fallback_df = steps_df.select(
        baseline.fallback_prediction(BY_MINUTE)["pred_speed"],
        baseline.fallback_source(),
    )
    assert list(map(tuple, fallback_df.head(3))) == [
        (40, "yesterday"),
        (41, "yesterday"),
        (40, "median"),
    ]


@pytest.mark.parametrize(
    ("errors", "expected"),
    [
        ([9.0] * 2 + [1.0] * 30, [(141, 142, 142), (146, 147, 147), (150, 151, 151)]),
        ([], [(140, 135, 145)]),
    ],
)
def test_custom_model_gets_bias_correction_and_unclipped_interval(
    spark, errors, expected
):
    def fit_stub_model(series_df, settings):
        model = F.col("model").withField("errors", F.lit(errors).cast("array<double>"))
        return fit_ar1(series_df, settings).withColumn(
            "model", model.withField("path", F.lit([0.0, 5.0, 10.0]))
        )

    history_df = create_dataframe(
        spark, HISTORY_SCHEMA, make_history_ending_at(NOW, [140] * 96, step=15)
    )
    steps_df = forecast.predict_steps(
        forecast.build_outlooks(history_df, [NOW], BY_QUARTER, fit_stub_model),
        BY_QUARTER,
    )
    intervals_df = steps_df.orderBy("step").select("pred_speed", "lower_ci", "upper_ci")
    assert list(map(tuple, intervals_df.head(len(expected)))) == expected


def test_free_flow_speed_follows_source_precedence(spark):
    rows = make_history_ending_at(
        NOW, [10], "listed", free_flow_speed="70"
    ) + make_history_ending_at(NOW, [0], "standing")
    rows += make_history_ending_at(NOW, [10], "rated", free_flow_speed="70")
    rows += [
        history_row("unrated", NOW - timedelta(minutes=1), 10, free_flow_speed="70")
    ]
    rows += [history_row("unrated", NOW, 20, free_flow_speed="0")]
    roads_df = create_dataframe(
        spark,
        ROAD_LIST_SCHEMA,
        [{"line_no": 1, "road_id": "listed", "free_flow_speed": "60"}],
    )
    filled_df = fill_gaps(
        observed_series(create_dataframe(spark, HISTORY_SCHEMA, rows), [NOW], BY_MINUTE)
    )
    assert collect_sorted_rows(
        forecast.with_free_flow(filled_df, roads_df, BY_MINUTE),
        "road_id",
        "free_flow_speed",
        "origin",
    ) == [
        ("listed", 60, "road_list"),
        ("rated", 70, "history"),
        ("standing", 150, "default"),
        ("unrated", 19, "quantile"),
    ]


def test_forecast_job_end_to_end_with_csv(spark, tmp_path):
    speeds = [45 + 8 * math.sin(minute / 20) for minute in range(23_551)]
    history = pd.DataFrame(
        make_history_ending_at(NOW, speeds, "r001", road_name="Test Road")
        + make_history_ending_at(NOW, [30], "001")
    )
    for day, partition in history.groupby("dt"):
        (tmp_path / f"history/dt={day}").mkdir(parents=True)
        partition.drop(columns="dt").to_csv(
            tmp_path / f"history/dt={day}/part.csv", index=False
        )
    (tmp_path / "roads.csv").write_text("road_id,free_flow_speed\nr001,60.0\n")
    granularities = (replace(QUARTER_HOUR, steps=4), replace(MINUTE, steps=5))
    settings = ForecastSettings(
        granularities, history_days=14, min_samples=20, max_missing_rate=0.9
    ).with_order(AR1)
    paths = [f"{tmp_path}/{name}" for name in ("history", "roads.csv", "out", "models")]

    (summary,) = run_forecast(
        spark, *paths, [NOW], replace(settings, dt_slack_days=0), f"{tmp_path}/warnings"
    )

    assert (
        summary.rows_written,
        summary.roads_total,
        summary.roads_success,
        summary.roads_fallback,
    ) == (18, 2, 2, 1)
    assert summary.first_warnings == ["001:15m", "001:1m"]
    files = (tmp_path / "out/dt=2026-04-17/granularity=1m").rglob("*.csv")
    output_rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    (first_step,) = (
        row
        for row in output_rows
        if (row["road_id"], row["horizon_minute"]) == ("r001", "1")
    )
    assert (first_step["predict_time"], first_step["model_version"]) == (
        "2026-04-17 08:31:00",
        "20260417083000",
    )
    assert float(first_step["pred_speed"]) == pytest.approx(
        45 + 8 * math.sin(23_551 / 20), abs=1.5
    )
    assert float(first_step["pred_congestion_index"]) == pytest.approx(
        1 - float(first_step["pred_speed"]) / 60
    )
    models_df = layouts.model_log(f"{tmp_path}/models").read(spark)
    assert collect_sorted_rows(
        models_df, "artifact_name", "freq", "samples", "missing_rate"
    ) == [
        ("r001/15m", "15min", 14 * 96 + 1, 0),
        ("r001/1m", "1min", 14 * 1440 + 1, 0),
    ]
    warnings_df = layouts.forecast_warnings(f"{tmp_path}/warnings").read(spark)
    assert (
        collect_sorted_rows(warnings_df, "road_id", "fallback_reason")
        == [("001", "few_samples")] * 2
    )


def test_empty_input_writes_no_output(spark, tmp_path):
    (summary,) = run_forecast(
        spark, *(f"{tmp_path}/{name}" for name in ("none", "none.csv", "out", "models"))
    )
    assert (summary.rows_written, summary.roads_total, summary.first_warnings) == (
        0,
        0,
        ["empty_input"],
    )
    assert not list(tmp_path.rglob("part-*"))


def test_rerun_is_idempotent_and_preserves_earlier_runs(spark, tmp_path):
    history_path = write_table(
        tmp_path / "history.parquet", HISTORY_SCHEMA, make_history_ending_at(NOW, [30])
    )
    first_run_time = NOW.replace(hour=12)
    second_run_time = NOW.replace(hour=12, second=1)
    for run_times in ([first_run_time, second_run_time], [second_run_time]):
        paths = (f"{tmp_path}/{name}" for name in ("none.csv", "out", "models"))
        run_forecast(spark, history_path, *paths, run_times, AR1_SETTINGS)
    run_counts_df = (
        layouts.forecast_log(f"{tmp_path}/out").read(spark).groupBy("run").count()
    )
    assert collect_sorted_rows(run_counts_df) == [
        ("20260417123000", 8),
        ("20260417123001", 8),
    ]


def test_serving_upsert_is_independent_of_batching_and_replays(
    spark, awkward_tables, tmp_path
):
    forecasts_df = spark.read.parquet(f"{awkward_tables}/issued_forecasts.parquet")
    for horizon in (15, 30):
        forecasts_df.where(F.col("horizon_minute") == horizon).write.parquet(
            f"{tmp_path}/{horizon}"
        )
    for horizon in (15, 30, 30):
        serve_forecasts(spark, f"{tmp_path}/{horizon}", f"{tmp_path}/served")
    serving_df = to_forecast_log(
        layouts.latest_forecasts(f"{tmp_path}/served").read(spark)
    )
    assert_same_rows(
        serving_df.toArrow(),
        run_reference_sql("latest_forecast_upsert", awkward_tables),
    )


def test_serving_since_date_leaves_earlier_days_unchanged(spark, tmp_path):
    for speed, since in ((40, None), (50, NOW.date())):
        rows = [
            forecast_row(NOW - timedelta(days=days_ago), speed) for days_ago in (0, 1)
        ]
        serve_forecasts(
            spark,
            write_table(tmp_path / f"{speed}.parquet", FORECAST_SCHEMA, rows),
            f"{tmp_path}/out",
            since,
        )
    serving_df = layouts.latest_forecasts(f"{tmp_path}/out").read(spark)
    assert collect_sorted_rows(serving_df, "dt", "pred_speed") == [
        ("2026-04-16", 40),
        ("2026-04-17", 50),
    ]

"""Tests for the forecast model inputs derived from gap-filled series."""

from datetime import timedelta

import numpy as np

from lanecast.operators.baseline import with_future_lags, with_residuals
from lanecast.operators.forecast import build_model_inputs, insufficient_data_reason
from lanecast.operators.series import fill_gaps, observed_series, with_speed_stddev
from lanecast.settings import DEFAULT_SETTINGS
from lanecast.sources.inputs import HISTORY_SCHEMA
from tests.builders import T0, create_dataframe, history_row, collect_sorted_rows


def test_lags_and_residuals_match_array_expressions_without_higher_order_functions(
    spark, capsys
):
    rng = np.random.default_rng(7)
    quarter_hour = timedelta(minutes=15)
    rows = [
        history_row(
            f"{num_bins}-{trailing_gap}",
            T0 - (trailing_gap + lag) * quarter_hour,
            None if lag % 9 == 4 else rng.uniform(5, 90),
        )
        for num_bins in (1, 92, 96, 97, 668, 672, 673, 800)
        for trailing_gap in (0, 91, 200)
        for lag in range(num_bins)
    ]
    series_df = observed_series(
        create_dataframe(spark, HISTORY_SCHEMA, rows), [T0], DEFAULT_SETTINGS
    )
    has_sufficient_data = insufficient_data_reason(DEFAULT_SETTINGS).isNull()
    expected_df = with_residuals(
        with_future_lags(with_speed_stddev(fill_gaps(series_df))),
        DEFAULT_SETTINGS,
        has_sufficient_data,
    )
    inputs_df = build_model_inputs(series_df, DEFAULT_SETTINGS)
    columns = (
        "road_id",
        "granularity",
        "median_speed",
        "p90_speed",
        "std_speed",
        "lags",
        "residuals",
    )
    assert collect_sorted_rows(inputs_df, *columns) == collect_sorted_rows(
        expected_df, *columns
    )
    inputs_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("MapInArrow") == 2 and "lambdafunction" not in plan

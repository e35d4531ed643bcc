"""Tests for selecting the observed speeds (actuals) used in a backtest."""

from datetime import timedelta

from lanecast.operators import evaluation
from lanecast.settings import DEFAULT_SETTINGS, QUARTER_HOUR
from lanecast.sources.inputs import HISTORY_SCHEMA
from tests.builders import T0, create_dataframe, history_row, collect_sorted_rows

QUARTER = timedelta(minutes=15)


def test_actuals_exclude_gap_between_forecast_horizons(spark):
    history = create_dataframe(
        spark,
        HISTORY_SCHEMA,
        [history_row("r1", T0 + n * QUARTER, n) for n in range(120)],
    )
    actuals = evaluation._actuals_for_runs(
        history, [T0, T0 + 96 * QUARTER], DEFAULT_SETTINGS.only(QUARTER_HOUR)
    )
    expected = [(T0 + n * QUARTER, n) for n in (*range(10), *range(96, 106))]
    assert collect_sorted_rows(actuals, "predict_ts", "actual_speed") == expected

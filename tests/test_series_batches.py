"""Tests that series are binned and gap-filled in bounded batches, with results independent of batch boundaries."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from lanecast.models import grids
from lanecast.operators import series
from lanecast.operators.baseline import with_residuals
from lanecast.session import temporary_defaults
from lanecast.settings import DEFAULT_SETTINGS, QUARTER_HOUR
from lanecast.sources.inputs import HISTORY_SCHEMA
from tests.builders import T0, create_dataframe, history_row

QUARTER_HOUR_SETTINGS = DEFAULT_SETTINGS.only(QUARTER_HOUR)
QUARTER = timedelta(minutes=15)


@pytest.mark.parametrize("size", [1, 2, 3, 5, 20])
def test_rebatching_splits_only_at_road_boundaries(size):
    roads = list("aaabccccccde")
    batches = pa.table({"road_id": roads}).to_batches(size)
    rebatched = [
        batch["road_id"].to_pylist()
        for batch in grids.rebatch_by_road([batches[0][:0], *batches])
    ]
    assert sum(rebatched, []) == roads
    assert sum(len(set(batch)) for batch in rebatched) == len(set(roads))


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_baselines_match_pandas_at_day_and_week_boundaries(
    spark, monkeypatch, batch_rows
):
    monkeypatch.setattr(series, "_BINS_PER_BATCH", 100)
    rng = np.random.default_rng(5)
    speeds_by_road = {
        str(num_bins): pd.Series(rng.uniform(5, 90, num_bins))
        for num_bins in (1, 95, 96, 97, 672, 673, 800)
    }
    rows = [
        history_row(road, T0 - lag * QUARTER, speed)
        for road, speeds in speeds_by_road.items()
        for lag, speed in enumerate(speeds[::-1])
    ]
    filled_df = series.fill_gaps(
        series.observed_series(
            create_dataframe(spark, HISTORY_SCHEMA, rows), [T0], QUARTER_HOUR_SETTINGS
        )
    )
    with temporary_defaults(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        bins_pdf = series.explode_bins(
            with_residuals(filled_df, QUARTER_HOUR_SETTINGS), residual="residuals"
        ).toPandas()
    for road, speeds in speeds_by_road.items():
        road_pdf = bins_pdf[bins_pdf.road_id == road].sort_values("ts")
        daily_lag = speeds.shift(96)
        baseline = (
            (0.6 * daily_lag + 0.4 * speeds.shift(672))
            .fillna(daily_lag)
            .fillna(speeds.median())
        )
        assert (
            road_pdf.ts.tolist()
            == pd.date_range(end=T0, periods=len(speeds), freq=QUARTER).tolist()
        )
        np.testing.assert_allclose(road_pdf.residual, speeds - baseline, atol=1e-9)


@pytest.mark.parametrize("runs", [1, 6])
@pytest.mark.parametrize(
    "fill",
    [series.filled_bins, lambda df: series.with_speed_stddev(series.fill_gaps(df))],
)
def test_any_run_count_uses_two_arrow_steps_and_no_higher_order_functions(
    spark, capsys, fill, runs
):
    history_df = create_dataframe(spark, HISTORY_SCHEMA, [history_row("r1", T0, 40)])
    fill(
        series.observed_series(
            history_df, [T0 + run * QUARTER for run in range(runs)], DEFAULT_SETTINGS
        )
    ).explain()
    plan = capsys.readouterr().out
    assert (plan.count("MapInArrow"), plan.count("Exchange")) == (2, 2)
    assert "lambdafunction" not in plan and "collect_list" not in plan

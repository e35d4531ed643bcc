"""Tests that only hot-key roads are pre-aggregated by minute in a separate shuffle, without changing the series."""

from dataclasses import replace

import pytest

from lanecast.operators import series
from lanecast.plans.history.queries import speed_bins
from lanecast.settings import DEFAULT_SETTINGS
from lanecast.sources.inputs import HISTORY_SCHEMA, read_history
from tests.builders import (
    T0,
    at,
    create_dataframe,
    history_row,
    collect_sorted_rows,
    write_table,
)

ONE_DAY_SETTINGS = replace(DEFAULT_SETTINGS, history_days=1)

NORMAL_ROWS = [
    history_row(f"r{road}", at(-60 * lag), road + lag)
    for road in range(3)
    for lag in range(40)
]
# Synthetic edge cases: a duplicate, a running aggregate, and rows with a missing or invalid road ID, minute or speed.
EDGE_CASE_ROWS = [
    NORMAL_ROWS[0],
    history_row("r0", T0, 999, road_name="Renamed", free_flow_speed="50"),
    history_row(None, T0, 30),
    history_row("", T0, -5),
    history_row("r1", T0, 30, minute_bucket=None),
    history_row("r1", at(-30), 30),
    history_row("silent", at(-900), None),
    history_row("silent", T0, "n/a"),
]
HOT_KEY_ROWS = [
    history_row(
        road,
        at(-60 * (n % 30)),
        n % 170 if n % 30 else None,
        road_name=f"Ring {n}",
        free_flow_speed=str(n),
    )
    for road in ("inner", "outer")
    for n in range(3000)
]


@pytest.fixture
def stored(spark, tmp_path):
    return lambda rows: read_history(
        spark, write_table(tmp_path / "history.parquet", HISTORY_SCHEMA, rows)
    )


@pytest.fixture
def scans_and_shuffles(capsys):
    def count_scans_and_shuffles(df) -> tuple[int, int]:
        df.explain()
        plan = capsys.readouterr().out
        return plan.count("FileScan"), plan.count("Exchange")

    return count_scans_and_shuffles


def test_speed_bins_without_hot_keys_use_one_shuffle_and_one_sort(
    spark, tables, capsys
):
    speed_bins(spark, tables).explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)


@pytest.mark.parametrize(
    ("rows", "shape"),
    [
        pytest.param(NORMAL_ROWS + EDGE_CASE_ROWS, (1, 1), id="no busy road"),
        pytest.param(
            NORMAL_ROWS + EDGE_CASE_ROWS + HOT_KEY_ROWS, (2, 2), id="some busy roads"
        ),
        pytest.param(HOT_KEY_ROWS, (1, 2), id="only busy roads"),
        pytest.param(NORMAL_ROWS * 5 + EDGE_CASE_ROWS, (1, 2), id="repeats everywhere"),
        pytest.param([], (1, 2), id="no rows"),
    ],
)
def test_all_shuffle_strategies_match_single_scan_result(
    stored, scans_and_shuffles, rows, shape
):
    history_df = stored(rows)
    series_df = series.observed_series(history_df, [T0], ONE_DAY_SETTINGS)
    assert scans_and_shuffles(series_df) == shape
    assert collect_sorted_rows(series_df) == collect_sorted_rows(
        series.observed_series(history_df, [T0], ONE_DAY_SETTINGS, one_scan=True)
    )


def test_partition_count_scales_with_rows_and_hot_key_list_is_bounded(
    stored, monkeypatch
):
    history_df = stored(NORMAL_ROWS + HOT_KEY_ROWS)
    window = ONE_DAY_SETTINGS.window([T0])
    monkeypatch.setattr(series, "MAX_TASK_ROWS", 10)
    assert series._plan_direct_shuffle(history_df, *window) == (["inner", "outer"], 12)
    monkeypatch.setattr(series, "_MAX_BUSY_ROADS", 1)
    assert series._plan_direct_shuffle(history_df, *window) is None


def test_csv_history_is_scanned_once(spark, tmp_path, scans_and_shuffles):
    create_dataframe(spark, HISTORY_SCHEMA, NORMAL_ROWS + HOT_KEY_ROWS).write.csv(
        f"{tmp_path}/history", header=True
    )
    history_df = read_history(spark, f"{tmp_path}/history")
    assert scans_and_shuffles(
        series.observed_series(history_df, [T0], ONE_DAY_SETTINGS)
    ) == (1, 2)

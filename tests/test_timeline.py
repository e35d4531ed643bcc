"""Tests that operators partitioned by month or time block match a sequential scan of each road's full time series."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from lanecast.operators.timeline import (
    assign_time_blocks,
    find_speed_runs,
    with_cumulative_means,
    with_previous_value,
)
from tests.builders import at, create_dataframe, collect_sorted_rows

DAY_SECONDS = 86_400


@pytest.fixture(scope="module")
def timelines() -> dict[str, list[tuple]]:
    """Return a 200-day speed series per road: volatile, stable for weeks, constant, missing whole months, and single-point."""
    rng, points_by_road = random.Random(1), {}
    for road_id, (count, change_probability) in {
        "a": (900, 0.5),
        "b": (900, 0.01),
        "c": (90, 0),
        "d": (4, 0.5),
        "e": (1, 0),
    }.items():
        speed, points_by_road[road_id] = 10.0, []
        for second in sorted(rng.sample(range(0, 200 * DAY_SECONDS, 3600), count)):
            speed = (
                rng.choice([10.0, 20.0, 30.0])
                if rng.random() < change_probability
                else speed
            )
            points_by_road[road_id].append((at(second), speed))
    return points_by_road


@pytest.fixture(scope="module")
def minutes(spark, timelines):
    rows = [
        (road_id, *point) for road_id, points in timelines.items() for point in points
    ]
    return create_dataframe(
        spark, "road_id string, ts timestamp_ntz, speed double", rows
    )


@pytest.mark.parametrize(("direction", "step"), [(F.asc, 1), (F.desc, -1)])
def test_finds_previous_value_across_month_boundaries(
    minutes, timelines, direction, step
):
    expected = []
    for road_id, points in timelines.items():
        timestamps = [ts for ts, _ in points[::step]]
        expected += [
            (road_id, ts, previous_ts)
            for ts, previous_ts in zip(timestamps, [None, *timestamps])
        ]
    result_df = with_previous_value(
        minutes, "road_id", "ts", [direction("ts")], F.col("ts")
    )
    assert collect_sorted_rows(result_df, "road_id", "ts", "previous") == sorted(
        expected
    )


@pytest.mark.parametrize("least", [1, 4])
def test_merges_runs_across_day_and_month_boundaries(minutes, timelines, least):
    expected = [
        (road_id, run[0][0], run[-1][0], len(run))
        for road_id, points in timelines.items()
        for run in (list(group) for _, group in groupby(points, lambda point: point[1]))
        if len(run) >= least
    ]
    runs_df = find_speed_runs(
        minutes,
        F.col("speed"),
        lambda a, b: a["state"] == b["state"],
        F.col("observations") >= least,
    )
    assert (
        collect_sorted_rows(runs_df, "road_id", "first_ts", "last_ts", "observations")
        == expected
    )


def test_cumulative_means_are_correct_across_blocks_and_for_replicated_rows(
    minutes, timelines
):
    expected = {
        (road_id, ts): sum(speed for _, speed in points[:count]) / count
        for road_id, points in timelines.items()
        for count, (ts, _) in enumerate(points, 1)
    }
    rows = with_cumulative_means(
        assign_time_blocks(minutes, "ts", 2000, 9000),
        "road_id",
        "ts",
        mean=F.col("speed"),
    ).collect()
    assert len(rows) > sum(not row.is_copy for row in rows) == len(expected)
    assert [row.mean for row in rows] == pytest.approx(
        [expected[row.road_id, row.ts] for row in rows]
    )

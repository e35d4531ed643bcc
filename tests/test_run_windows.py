"""Tests that overlapping runs share one input but each bins only the rows in its own window."""

import pyarrow as pa

from lanecast.models import grids


def test_bins_and_road_attributes_are_computed_per_window():
    minutes = pa.record_batch(
        {
            "road_id": list("aaaabcc"),
            "ts": pa.array(
                [minute * 60_000_000 for minute in (0, 14, 15, 31, 14, 0, 31)],
                pa.timestamp("us"),
            ),
            "speed": [10.0, 20.0, None, 40.0, None, 50.0, 60.0],
            "road_name": ["Old", None, "New", None, None, None, "Late"],
            "free_flow_speed": [60.0, None, None, 70.0, None, 80.0, None],
        }
    )
    windows = [(0, 0, 15.5, 15), (1, 0.5, 31, 15), (2, 2, 13, 1), (3, 15, 15, 1)]
    rows = [
        row for batch in grids.bin_speeds(minutes, windows) for row in batch.to_pylist()
    ]
    columns = "run", "road_id", "first_bin", "samples", "road_name", "free_flow_speed"
    assert [
        (
            *map(row.get, columns),
            [tuple(observed_bin.values()) for observed_bin in row["observed"]],
        )
        for row in rows
    ] == [
        (0, "a", 0, 2, "Old", 60, [(0, 15, 2)]),
        (0, "b", 0, 1, None, None, []),
        (0, "c", 0, 1, None, 80, [(0, 50, 1)]),
        (1, "a", 0, 3, "New", 70, [(0, 20, 1), (2, 40, 1)]),
        (1, "b", 0, 1, None, None, []),
        (1, "c", 2, 1, "Late", None, [(0, 60, 1)]),
        (3, "a", 15, 1, "New", None, []),
    ]

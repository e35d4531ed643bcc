"""Tests for partitioning during history compaction."""

from itertools import pairwise

import pyarrow.parquet as pq

from lanecast.jobs.minute_table import compact_history
from lanecast.operators import relational
from lanecast.sources import layouts
from lanecast.sources.inputs import HISTORY_SCHEMA
from tests.builders import at, history_row, collect_sorted_rows, write_table


def test_skewed_road_keeps_compaction_range_partitions_on_write(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(relational, "MAX_TASK_ROWS", 100)
    rows = [
        history_row("r1", at(60 * n), 10 * count, record_count=count)
        for count in (2, 1)
        for n in range(300)
    ]
    history_path = write_table(tmp_path / "history.parquet", HISTORY_SCHEMA, rows)
    compact_history(spark, history_path, f"{tmp_path}/minutes", f"{tmp_path}/rejected")

    minutes_per_file = sorted(
        pq.read_table(file)["minute_bucket"].to_pylist()
        for file in tmp_path.glob("minutes/*/*.parquet")
    )
    assert len(minutes_per_file) == 6 and max(map(len, minutes_per_file)) <= 100
    assert all(
        max(earlier) < min(later) for earlier, later in pairwise(minutes_per_file)
    )
    compacted_df = layouts.stored_minutes(f"{tmp_path}/minutes").read(spark)
    assert collect_sorted_rows(compacted_df, "avg_speed", "versions") == [(20, 2)] * 300

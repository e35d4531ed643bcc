"""Tests for merging full date partitions of the minute table."""

from lanecast.operators import relational
from lanecast.operators.minutes import merge_minutes
from lanecast.sources import layouts
from lanecast.sources.inputs import HISTORY_SCHEMA
from lanecast.sources.tables import conform_to_schema
from tests.builders import at, create_dataframe, history_row, collect_sorted_rows


def test_partition_count_scales_with_rows_beyond_session_default(spark):
    partition_counts = [
        relational.estimate_partition_count(spark.range(num_rows))
        for num_rows in (0, 30_000, 2_000_000, 9_000_001)
    ]
    assert partition_counts == [1, 2, 4, 10]


def test_range_partitioned_merge_uses_one_shuffle(spark, monkeypatch, capsys):
    def make_minutes(offsets, speed):
        history_df = create_dataframe(
            spark,
            HISTORY_SCHEMA,
            [history_row("r1", at(60 * offset), speed) for offset in offsets],
        )
        return conform_to_schema(history_df, layouts.stored_minutes("").schema)

    monkeypatch.setattr(relational, "MAX_TASK_ROWS", 20)
    merged_df = merge_minutes(
        make_minutes(range(40), 10), make_minutes(range(30, 50), 30), arranged=True
    )
    merged_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange"),
        plan.count("rangepartitioning"),
        plan.count("Join"),
    ) == (1, 1, 0)
    expected = [(10, "kept")] * 30 + [(20, "combined")] * 10 + [(30, "inserted")] * 10
    assert [
        row[1:]
        for row in collect_sorted_rows(
            merged_df, "minute_bucket", "avg_speed", "outcome"
        )
    ] == expected

"""Tests for the partitioning of training examples for the pooled models."""

import pytest
from pyspark.sql import functions as F

from lanecast.operators import learning
from lanecast.operators.history import quarter_speeds, road_minutes
from lanecast.session import temporary_defaults
from lanecast.sources.inputs import CALENDAR_SCHEMA, HISTORY_SCHEMA
from tests.builders import at, create_dataframe, history_row, collect_sorted_rows


@pytest.fixture(autouse=True)
def too_large_to_broadcast(spark):
    with temporary_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def history(spark):
    rows = [
        history_row(f"r{road_index}", at(300 * n), 40 + n, city="Elm")
        for road_index in range(80)
        for n in range(18)
    ]
    return create_dataframe(spark, HISTORY_SCHEMA, rows + rows[::5])


def test_quarter_hour_aggregation_uses_one_shuffle(spark, history, capsys):
    quarter_hour_df = quarter_speeds(road_minutes(history, tasks=7))
    quarter_hour_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert collect_sorted_rows(quarter_hour_df) == collect_sorted_rows(
        quarter_speeds(road_minutes(history))
    )


def test_speed_examples_use_requested_partition_count(spark, history):
    weather_df = create_dataframe(
        spark, "city string, observed_ts timestamp_ntz, precipitation_1h double", []
    )
    examples_df = learning.build_speed_examples(
        quarter_speeds(road_minutes(history)),
        weather_df,
        create_dataframe(spark, CALENDAR_SCHEMA, []),
        tasks=7,
    )
    rows = collect_sorted_rows(
        examples_df.withColumn("task", F.spark_partition_id()),
        "last_speed",
        "actual_speed",
        "level",
        "task",
    )
    assert [row[:3] for row in rows] == [(41, 53, 41)] * 80 + [(44, 56, 42.5)] * 80
    assert len({row[3] for row in rows}) == 7


def test_onset_examples_use_requested_partition_count(spark, history):
    free_flow_columns = {"free_flow_speed": F.lit(60.0), "congested": F.lit(False)}
    labeled_df = quarter_speeds(road_minutes(history)).withColumns(free_flow_columns)
    calendar_df = create_dataframe(spark, CALENDAR_SCHEMA, [])
    rows = collect_sorted_rows(
        learning.build_onset_examples(labeled_df, calendar_df, tasks=7).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert [row[:-1] for row in rows] == collect_sorted_rows(
        learning.build_onset_examples(labeled_df, calendar_df)
    )
    assert (len(rows), len({row[-1] for row in rows})) == (320, 7)

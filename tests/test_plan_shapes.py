"""Tests for the physical plan properties that queries need in order to scale."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from lanecast.operators.forecast import build_outlooks
from lanecast.operators.minutes import superseded_bias
from lanecast.operators.relational import join_lookup
from lanecast.operators.series import observed_series
from lanecast.plans import inputs, named_queries
from lanecast.session import temporary_defaults
from lanecast.settings import AR1_SETTINGS, DEFAULT_SETTINGS
from lanecast.sources.inputs import HISTORY_SCHEMA, read_history
from tests.builders import T0, create_dataframe, history_row, collect_sorted_rows


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df) -> str:
        with temporary_defaults(
            df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
        ):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    ("settings", "python_steps"), [(AR1_SETTINGS, 0), (DEFAULT_SETTINGS, 1)]
)
def test_forecast_uses_one_filtered_scan_and_two_shuffles(
    spark, tables, plan_of, settings, python_steps
):
    plan = plan_of(
        build_outlooks(inputs.history(spark, tables), [inputs.RUN_TIME], settings)
    )
    assert (
        plan.count("FileScan"),
        plan.count("Exchange"),
        plan.count("EvalPython"),
    ) == (1, 2, python_steps)
    assert "GreaterThanOrEqual(minute_bucket,2025-10-01 08:30:00)" in plan
    assert "district" not in plan and "partial_avg" in plan


def test_date_partitions_outside_window_are_pruned(spark, tmp_path):
    create_dataframe(spark, HISTORY_SCHEMA, [history_row("r1", T0, 40)]).write.parquet(
        f"{tmp_path}/history", partitionBy="dt"
    )
    # Deliberately corrupt Parquet file: any scan that reads it will fail.
    (tmp_path / "history/dt=2025-10-22").mkdir()
    (tmp_path / "history/dt=2025-10-22/part.parquet").write_text("not parquet")
    settings = replace(DEFAULT_SETTINGS, dt_slack_days=1)
    series_df = observed_series(
        read_history(spark, f"{tmp_path}/history"), [T0], settings
    )
    assert collect_sorted_rows(series_df, "granularity", "samples") == [
        ("15m", 1),
        ("1m", 1),
    ]


@pytest.mark.parametrize(
    "name", ["speed_readings", "bottleneck_sections", "weather_observations"]
)
def test_payload_is_parsed_once_with_pruned_schema(spark, tables, plan_of, name):
    plan = plan_of(named_queries()[name](spark, tables))
    assert plan.count("from_json") == 1
    assert "raw_json" not in plan


@pytest.mark.parametrize("name", ["most_congested_roads", "bottleneck_sections"])
def test_top_n_limit_is_applied_before_shuffle(spark, tables, plan_of, name):
    assert "row_number(), 10, Partial" in plan_of(named_queries()[name](spark, tables))


@pytest.mark.parametrize(
    "name",
    [
        "road_neighbours",
        "speed_with_weather",
        "forecast_vs_actual",
        "calendar_baseline_forecast",
        "road_map_snapshot",
    ],
)
def test_queries_use_equi_joins_without_requiring_broadcast(
    spark, tables, plan_of, name
):
    with temporary_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(named_queries()[name](spark, tables))
    assert "Broadcast" not in plan and "Cartesian" not in plan


def test_skewed_partition_is_split_when_lookup_is_too_large_to_broadcast(
    spark, plan_of
):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    skewed_df = spark.range(0, 50_000, numPartitions=8).select(
        "id", F.expr("if(id % 10 = 0, id, -1)").alias("key")
    )
    lookup_df = (
        spark.range(-1, 50_000).groupBy(F.expr("id % 50000").alias("key")).count()
    )
    with temporary_defaults(spark, skew_join_conf):
        joined_df = join_lookup(skewed_df, lookup_df, "key")
        assert len(joined_df.collect()) == 50_000
        assert "skew=true" in plan_of(joined_df)


def test_superseded_bias_shuffles_by_minute_only_once(spark, plan_of, monkeypatch):
    monkeypatch.setattr("lanecast.operators.relational.MAX_TASK_ROWS", 1)
    rows = [
        history_row("r1", T0, speed, record_count=count)
        for count, speed in enumerate((10, 20, 60), start=1)
    ]
    bias_df = superseded_bias(create_dataframe(spark, HISTORY_SCHEMA, rows))
    exchanges = [line for line in plan_of(bias_df).splitlines() if "Exchange" in line]
    assert ["minute_bucket" in line for line in exchanges] == [False, True]
    assert collect_sorted_rows(bias_df) == [("r1", 1, 1, -30, 30, 30)]

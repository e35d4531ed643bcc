"""Tests for joining forecasts with observed speeds."""

import re
from collections import Counter
from math import inf

from pyspark.sql import functions as F

from lanecast.operators import relational
from lanecast.operators.evaluation import join_with_actuals
from lanecast.session import temporary_defaults
from lanecast.settings import AR1, DEFAULT_SETTINGS, Granularity
from lanecast.sources.inputs import FORECAST_SCHEMA, HISTORY_SCHEMA
from tests.builders import (
    at,
    forecast_row,
    create_dataframe,
    history_row,
    collect_sorted_rows,
)


def test_join_partition_count_scales_with_history_size(spark, monkeypatch):
    monkeypatch.setattr(relational, "MAX_TASK_ROWS", 100)
    history_rows = [
        history_row("r1", at(900 * n + 60 * minute), 40 + minute)
        for n in range(300)
        for minute in (0, 2)
    ]
    forecasts_df = create_dataframe(
        spark, FORECAST_SCHEMA, [forecast_row(at(900 * n), 44.0) for n in range(300)]
    )
    with temporary_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pairs_df = join_with_actuals(
            forecasts_df,
            create_dataframe(spark, HISTORY_SCHEMA, history_rows),
            DEFAULT_SETTINGS,
        )
        rows = pairs_df.select("error", F.spark_partition_id().alias("task")).collect()
    partition_sizes = Counter(row.task for row in rows)
    assert len(partition_sizes) == 9 and max(partition_sizes.values()) < 60
    assert [row.error for row in rows] == [3] * 300


def test_forecasts_are_deduplicated_without_extra_shuffle(spark, monkeypatch, capsys):
    monkeypatch.setattr(relational, "MAX_TASK_ROWS", 1)
    forecasts_df = create_dataframe(
        spark,
        FORECAST_SCHEMA,
        [forecast_row(at(0), speed) for speed in (44.0, 44.0, 45.0, inf, -inf, inf)],
    )
    with temporary_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pairs_df = join_with_actuals(
            forecasts_df,
            create_dataframe(spark, HISTORY_SCHEMA, [history_row("r1", at(60), 40)]),
            DEFAULT_SETTINGS,
        )
        pairs_df.explain()
        assert re.findall(
            r"Exchange hashpartitioning\(.*, (\d+)\),", capsys.readouterr().out
        ) == ["7", "7"]
        assert collect_sorted_rows(pairs_df, "error") == [(None,), (None,), (4,), (5,)]


def test_bins_may_span_quarter_hours_but_must_align_to_granularity(spark):
    history_df = create_dataframe(
        spark,
        HISTORY_SCHEMA,
        [history_row("r1", at(60 * minute), minute) for minute in range(60)],
    )
    forecasts_df = create_dataframe(
        spark,
        FORECAST_SCHEMA,
        [forecast_row(at(60 * n), 44.0, granularity="20m") for n in (0, 5, 20, 40, 60)],
    )
    pairs_df = join_with_actuals(
        forecasts_df, history_df, DEFAULT_SETTINGS.only(Granularity(20, 3, AR1))
    )
    assert [
        speed
        for _, speed in collect_sorted_rows(pairs_df, "predict_ts", "actual_speed")
    ] == [9.5, None, 29.5, 49.5, None]

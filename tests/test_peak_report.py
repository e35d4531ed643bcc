"""Tests for the peak report, which ranks each road's minute records in a single pass."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lanecast.operators.congestion import compare_peak_to_off_peak
from lanecast.operators.history import road_minutes, with_congestion
from lanecast.operators.quantiles import summarise_with_quantiles
from lanecast.plans.reports.queries import peak_speed_report
from lanecast.session import temporary_defaults
from lanecast.sources.inputs import HISTORY_SCHEMA, ROAD_LIST_SCHEMA
from tests.builders import at, create_dataframe, history_row, collect_sorted_rows


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_report_scans_history_once_and_shuffles_once_after_join(
    spark, tables, capsys, broadcast_limit
):
    with temporary_defaults(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        peak_speed_report(spark, tables).explain()
    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("Join")) == (2, 1)
    after_join = plan.partition("Join")[0]
    assert (after_join.count("Exchange"), after_join.count("Sort [")) == (1, 1)
    assert "percentile" not in plan and "collect_list" not in plan


def test_quantiles_match_with_and_without_group_splitting(spark):
    rng = np.random.default_rng(5)
    groups = {
        "one": [None, 7.0],
        "none": [None, None],
        "tied": [1.0, 2.0, None] * 50,
        "wide": (rng.normal(size=501) * 10.0 ** rng.integers(-9, 200, 501)).tolist(),
        None: [-0.0, 0.0, -3.0, 3.0],
    }
    df = create_dataframe(
        spark,
        "key string, x double",
        [(key, value) for key, values in groups.items() for value in values],
    )
    count_exprs = [F.count("*").alias("n"), F.count("x").alias("known")]
    quantiles = {"low": 0, "p95": 0.95, "high": 1}
    unsplit_rows, split_rows = (
        collect_sorted_rows(
            summarise_with_quantiles(
                df,
                ["key"],
                count_exprs,
                -F.col("x"),
                split_groups=split_groups,
                **quantiles
            )
        )
        for split_groups in (False, True)
    )
    assert unsplit_rows == split_rows and len(unsplit_rows) == len(groups)


def test_report_handles_duplicates_unlisted_roads_and_invalid_rows(spark):
    def run_report(rows):
        roads_df = create_dataframe(
            spark,
            ROAD_LIST_SCHEMA,
            [{"line_no": n, "road_id": "r1", "free_flow_speed": "60"} for n in (1, 2)],
        )
        return collect_sorted_rows(
            compare_peak_to_off_peak(
                with_congestion(
                    road_minutes(create_dataframe(spark, HISTORY_SCHEMA, rows)),
                    roads_df,
                )
            )
        )

    readings = [
        ("r1", 0, 30),
        ("r1", 0, 30),
        ("r1", 1, 60),
        ("r1", 2, None),
        ("r1", 61, 0),
        ("", 0, 20),
        (None, 0, 9),
    ]
    assert run_report(
        [history_row(road, at(60 * minute), speed) for road, minute, speed in readings]
    ) == [
        ("", True, 1, 20, None, None, None),
        ("r1", False, 1, 0, 1, 60, 60),
        ("r1", True, 2, 45, 0.5, 1.5, 1.95),
    ]
    assert run_report([]) == []

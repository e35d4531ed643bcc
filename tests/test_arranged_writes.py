"""Check that rows already partitioned by day are written without an extra shuffle or sort."""

from datetime import timedelta

import pytest

from lanecast.sources import layouts
from lanecast.sources.inputs import HISTORY_SCHEMA
from lanecast.sources.tables import conform_to_schema
from tests.builders import T0, create_dataframe, history_row, collect_sorted_rows


def write_in_one_task(spark, path, rows):
    table = layouts.stored_minutes(str(path)).for_arranged_rows()
    table.apply(
        conform_to_schema(
            create_dataframe(spark, HISTORY_SCHEMA, rows), table.schema
        ).coalesce(1),
        "change",
        staged=True,
    )
    return table


def get_latest_plan(spark) -> str:
    """Return the most recently executed physical plan, since `explain` cannot show the plan of a write."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )


def test_prepartitioned_write_skips_sort_and_shuffle(spark, tmp_path):
    write_in_one_task(
        spark,
        tmp_path,
        [history_row(f"r{n}", T0 + timedelta(days=n % 3), n) for n in range(9)],
    )
    plan = get_latest_plan(spark)
    assert "partitionOverwriteMode=dynamic" in plan
    assert "Sort" not in plan and "Exchange" not in plan
    assert len(list(tmp_path.glob("dt=*/*.parquet"))) == 3
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


@pytest.mark.parametrize("day_count", [2, 50])
def test_preserves_malformed_dates_and_duplicates_regardless_of_partitions_per_task(
    spark, tmp_path, day_count
):
    # Synthetic bad data: dt values that are invalid as partition directory names or need escaping.
    days = [
        None,
        "",
        "_other",
        "a/b",
        "星期一",
        *(str(T0.date() + timedelta(days=n)) for n in range(day_count)),
    ]
    rows = [
        history_row(road, T0, 40, dt=day) for road in ("r1", None, "r1") for day in days
    ]
    table = write_in_one_task(spark, tmp_path, rows)
    assert collect_sorted_rows(
        table.read(spark), "dt", "road_id"
    ) == collect_sorted_rows(
        create_dataframe(spark, HISTORY_SCHEMA, rows), "dt", "road_id"
    )
    assert len(list(tmp_path.glob("dt=*/*.parquet"))) == day_count + 3


def test_empty_input_writes_empty_table(spark, tmp_path):
    assert collect_sorted_rows(write_in_one_task(spark, tmp_path, []).read(spark)) == []

"""Tests for how the exogenous model (rain and non-working days) partitions roads across tasks."""

from pyspark.sql import functions as F

from lanecast.operators.exogenous import forecast_with_exogenous
from lanecast.session import shuffle_partitions, temporary_defaults
from lanecast.settings import DEFAULT_SETTINGS, QUARTER_HOUR
from lanecast.sources.inputs import CALENDAR_SCHEMA, HISTORY_SCHEMA
from tests.builders import T0, create_dataframe, history_row


def test_single_city_roads_are_fitted_across_all_shuffle_partitions(spark):
    history_df = create_dataframe(
        spark,
        HISTORY_SCHEMA,
        [history_row(f"r{i}", T0, 40, city="Elm") for i in range(60)],
    )
    weather_df = create_dataframe(
        spark,
        "city string, observed_ts timestamp_ntz, precipitation_1h double",
        [("Elm", T0, 1.0)],
    )
    settings = DEFAULT_SETTINGS.only(QUARTER_HOUR)
    with temporary_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        forecasts_df = forecast_with_exogenous(
            history_df,
            weather_df,
            create_dataframe(spark, CALENDAR_SCHEMA, []),
            T0,
            settings,
        )
        rows = forecasts_df.select(
            "model", F.spark_partition_id().alias("task")
        ).collect()
    assert (len(rows), len({row.task for row in rows})) == (
        60,
        shuffle_partitions(spark),
    )

"""Queries that each run a streaming job to completion over the saved topics and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.jobs.forecast import serve_forecasts
from lanecast.jobs.stack import history_tables, run_stack
from lanecast.operators.feed_health import summarise_by_city_day
from lanecast.plans import inputs
from lanecast.plans.inputs import traffic_topic, weather_topic
from lanecast.sources import layouts
from lanecast.sources.files import new_workspace
from lanecast.sources.inputs import QUARTER_HOUR_PARTITION
from lanecast.sources.tables import StoredTable
from lanecast.sources.topics import Topic
from lanecast.streaming import (
    alerts,
    dedup,
    detail,
    forecasts,
    monitors,
    speeds,
    thinning,
    weather_join,
)
from lanecast.streaming.revisions import RevisedTable
from lanecast.streaming.runner import StreamRun


def _run_stream_and_read(
    spark: SparkSession,
    job: Callable,
    layout: Callable[[str], StoredTable | RevisedTable],
    *sources: Topic | str,
) -> DataFrame:
    root = new_workspace(spark, job.__name__)
    job(spark, *sources, f"{root}/output", StreamRun(f"{root}/checkpoint", close=True))
    return layout(f"{root}/output").read(spark)


def traffic_detail_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the traffic topic into the day-partitioned detail table."""
    return _run_stream_and_read(
        spark, detail.land_traffic, layouts.traffic_detail, traffic_topic(tables)
    )


def weather_detail_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the weather topic into day-partitioned, headerless CSV files."""
    return _run_stream_and_read(
        spark, detail.land_weather, layouts.weather_detail, weather_topic(tables)
    )


def minute_speed_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Incrementally update the average speed per road and minute from the traffic topic."""
    return _run_stream_and_read(
        spark, speeds.track_minute_speeds, layouts.live_minutes, traffic_topic(tables)
    ).drop(QUARTER_HOUR_PARTITION)


def minute_speed_watermark_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Emit each minute average once, dropping late readings with a ten-minute watermark."""
    return _run_stream_and_read(
        spark, speeds.emit_minute_speeds, layouts.closed_minutes, traffic_topic(tables)
    )


def sliding_speed_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the average speed per district over a 15-minute window that slides every five minutes."""
    return _run_stream_and_read(
        spark,
        speeds.emit_district_speeds,
        layouts.district_speeds,
        traffic_topic(tables),
    ).drop("dt")


def traffic_dedup_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate traffic messages and return each with its payload size."""
    unique_messages = _run_stream_and_read(
        spark, dedup.drop_resends, layouts.unique_messages, traffic_topic(tables)
    )
    return unique_messages.select(
        "message_id",
        "arrived_at",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
    )


def weather_thinning_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Downsample the weather topic to at most one event per city every ten minutes."""
    return _run_stream_and_read(
        spark, thinning.thin_weather, layouts.downsampled_weather, weather_topic(tables)
    ).drop("dt", "batch")


def live_road_state_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Track the current speed and congestion index of every road."""
    sources = traffic_topic(tables), inputs.path(spark, tables, "road_list")
    return _run_stream_and_read(
        spark, monitors.track_road_states, monitors.road_states, *sources
    )


def congestion_alert_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Detect episodes of sustained congestion on each road."""
    return _run_stream_and_read(
        spark,
        alerts.report_congestion,
        layouts.congestion_episodes,
        traffic_topic(tables),
    ).drop("dt")


def silent_road_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Detect when each road stopped and resumed reporting."""
    return alerts.silence_intervals(
        _run_stream_and_read(
            spark, alerts.report_silence, layouts.road_activity, traffic_topic(tables)
        )
    )


def traffic_weather_join_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Join the traffic and weather streams to enrich each on-time speed reading with its city's latest weather."""
    topics = traffic_topic(tables), weather_topic(tables)
    return _run_stream_and_read(
        spark, weather_join.join_weather, layouts.readings_with_weather, *topics
    ).drop("dt")


def forecast_monitor_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Compare live quarter-hour speeds with issued forecasts and flag roads outside their prediction interval."""
    serving_path = new_workspace(spark, "latest-forecasts")
    serve_forecasts(spark, inputs.path(spark, tables, "issued_forecasts"), serving_path)
    checks = _run_stream_and_read(
        spark,
        monitors.check_forecasts,
        layouts.forecast_checks,
        traffic_topic(tables),
        serving_path,
    )
    return checks.select(
        "road_id", "ts", "readings", "live_speed", "pred_speed", "error", "verdict"
    )


def responses_to_history(spark: SparkSession, tables: str) -> DataFrame:
    """Run both collectors and the three history streams together, then summarise their output by city and day."""
    root = new_workspace(spark, "stack")
    table_names = ("traffic_responses", "weather_responses", "road_list")
    run_stack(spark, *(inputs.path(spark, tables, name) for name in table_names), root)
    return summarise_by_city_day(
        *(table.read(spark) for table in history_tables(root).values())
    )


def continuous_forecast_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Refresh each reporting road's latest 1-minute forecast on every micro-batch, refitting the model hourly."""
    sources = traffic_topic(tables), *(
        inputs.path(spark, tables, name) for name in ("speed_history", "road_list")
    )
    return _run_stream_and_read(
        spark, forecasts.refresh_forecasts, forecasts.live_forecasts, *sources
    )

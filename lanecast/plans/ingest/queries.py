"""Queries that parse the road list, raw API responses and topic messages into typed rows."""

from pyspark.sql import DataFrame, SparkSession

from lanecast.jobs.archive import archive_responses, quarantine_messages
from lanecast.operators import events, responses, roads
from lanecast.plans import inputs
from lanecast.sources import layouts
from lanecast.sources.files import new_workspace
from lanecast.sources.schemas import (
    TRAFFIC_EVENT_SCHEMA,
    WEATHER_EVENT_SCHEMA,
    flat_fields,
)
from lanecast.sources.topics import MessageFolder
from lanecast.streaming.collect import collect_traffic, collect_weather
from lanecast.streaming.runner import StreamRun


def active_roads(spark: SparkSession, tables: str) -> DataFrame:
    """Return the cleaned road list rows that are enabled for polling."""
    return roads.active_road_rows(inputs.road_list(spark, tables))


def free_flow_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Return one valid free-flow speed per listed road, used to compute congestion indexes."""
    return roads.free_flow_speeds(inputs.road_list(spark, tables))


def traffic_response_flatten(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten nested traffic responses to one row per road section, keeping the raw JSON."""
    return responses.flatten_traffic(
        inputs.read_table(spark, tables, "traffic_responses")
    )


def weather_response_flatten(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten each nested weather response to one typed row."""
    return responses.flatten_weather(
        inputs.read_table(spark, tables, "weather_responses")
    ).drop("raw_json")


def collect_traffic_events(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the traffic responses as events with road metadata, and read the messages back."""
    root = new_workspace(spark, "collect-traffic")
    topic = MessageFolder(f"{root}/events")
    run_config = StreamRun(f"{root}/checkpoint")
    responses_path = inputs.path(spark, tables, "traffic_responses")
    road_list_path = inputs.path(spark, tables, "road_list")
    collect_traffic(
        spark, responses_path, road_list_path, topic, f"{root}/unreadable", run_config
    )
    fields = flat_fields(TRAFFIC_EVENT_SCHEMA)
    return events.parse_events(
        topic.retained(spark), TRAFFIC_EVENT_SCHEMA, fields
    ).select(*fields)


def collect_weather_events(spark: SparkSession, tables: str) -> DataFrame:
    """Publish one weather response per site and ten-minute window, and return the published events."""
    root = new_workspace(spark, "collect-weather")
    topic = MessageFolder(f"{root}/events")
    run_config = StreamRun(f"{root}/checkpoint")
    responses_path = inputs.path(spark, tables, "weather_responses")
    collect_weather(
        spark, responses_path, f"{root}/kept", topic, f"{root}/unreadable", run_config
    )
    return (
        layouts.sampled_weather_events(f"{root}/kept")
        .read(spark)
        .drop("raw_json", "batch")
    )


def raw_response_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every response body under a sanitised name, and list the archive contents."""
    output_path = new_workspace(spark, "archive")
    source_paths = (
        inputs.path(spark, tables, name)
        for name in ("traffic_responses", "weather_responses", "road_list")
    )
    archive_responses(spark, *source_paths, output_path)
    return responses.archive_listing(layouts.response_archive(output_path).read(spark))


def traffic_event_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the traffic topic into typed events with all fields."""
    return events.parse_events(
        inputs.traffic_topic(tables).retained(spark), TRAFFIC_EVENT_SCHEMA
    )


def weather_event_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the weather topic into typed events with all fields."""
    return events.parse_events(
        inputs.weather_topic(tables).retained(spark), WEATHER_EVENT_SCHEMA
    )


def speed_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Return a measured or estimated speed for each valid traffic event, labelled with its source."""
    return events.readings(inputs.traffic_topic(tables).retained(spark)).drop("tier")


def traffic_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine traffic messages that yield no speed reading, with the rejection reason."""
    output_path = new_workspace(spark, "quarantine")
    quarantine_messages(spark, inputs.traffic_topic(tables), output_path)
    return layouts.quarantine(output_path).read(spark).drop("dt")

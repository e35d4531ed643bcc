"""Data quality audits for missing, late, stuck or estimated data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lanecast.jobs.audit import audit_sinks
from lanecast.operators import feed_health
from lanecast.operators.events import readings
from lanecast.operators.history import parse_history_between
from lanecast.operators.minutes import superseded_bias
from lanecast.operators.responses import polling_report
from lanecast.operators.roads import audit_road_list
from lanecast.plans import inputs
from lanecast.plans.inputs import RUN_TIME
from lanecast.settings import DEFAULT_SETTINGS
from lanecast.sources.files import new_workspace
from lanecast.streaming.detail import land_traffic, land_weather
from lanecast.streaming.runner import StreamRun
from lanecast.streaming.speeds import track_minute_speeds


def sink_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Run the three main streams, then report file count, row count and latest timestamp per sink and day."""
    root = new_workspace(spark, "sinks")
    sinks = {
        "traffic_detail": (land_traffic, inputs.traffic_topic(tables)),
        "weather_detail": (land_weather, inputs.weather_topic(tables)),
        "avg_speed": (track_minute_speeds, inputs.traffic_topic(tables)),
    }
    for name, (job, topic) in sinks.items():
        job(spark, topic, f"{root}/{name}", StreamRun(f"{root}/checkpoints/{name}"))
    return audit_sinks(spark, **{name: f"{root}/{name}" for name in sinks})


def collection_round_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count the API calls that failed, returned no data or produced records in each polling round."""
    return polling_report(inputs.read_table(spark, tables, "traffic_responses"))


def road_list_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report row-level validation issues in the manually maintained road list."""
    return audit_road_list(inputs.road_list(spark, tables))


def road_coverage_audit(
    spark: SparkSession, tables: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Find active roads without fresh data, and roads that have data but are missing from the road list."""
    recent_history = parse_history_between(
        inputs.history(spark, tables),
        DEFAULT_SETTINGS.history_start(run_time),
        run_time,
    )
    return feed_health.coverage(
        inputs.road_list(spark, tables), recent_history, run_time
    )


def history_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find outages longer than an hour in each road's history."""
    return feed_health.find_outages(inputs.minutes(spark, tables))


def stuck_speed_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Find periods in which a road repeatedly reports the same speed."""
    return feed_health.find_stuck_speed_runs(inputs.minutes(spark, tables))


def running_value_bias(spark: SparkSession, tables: str) -> DataFrame:
    """Measure each road's speed bias from superseded rows in the append-only history, which compaction would remove."""
    return superseded_bias(inputs.history(spark, tables))


def topic_lag_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report hourly volume and arrival lag for both topics, to monitor the feed and choose a late-data threshold."""
    topics = {
        "traffic": inputs.traffic_topic(tables),
        "weather": inputs.weather_topic(tables),
    }
    return feed_health.summarise_arrival_lag(
        {name: topic.retained(spark) for name, topic in topics.items()}
    )


def speed_source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Report the share of speeds that are measured versus estimated from status, per road and day."""
    return feed_health.summarise_speed_sources(
        readings(inputs.traffic_topic(tables).retained(spark))
    )


def severity_factor_calibration(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the fixed status factors with measured speeds and propose calibrated factors for each city."""
    return feed_health.calibrate_factors(
        readings(inputs.traffic_topic(tables).retained(spark))
    )

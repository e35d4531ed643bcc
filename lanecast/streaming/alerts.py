"""Alerts on the live traffic topic for sustained congestion and for roads that stop reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.functions.clock import format_date, seconds_between
from lanecast.functions.traffic import is_congested
from lanecast.operators.events import readings
from lanecast.operators.timeline import with_previous_value
from lanecast.sources import layouts
from lanecast.sources.topics import Topic
from lanecast.streaming.event_time import (
    MAX_DELAY_SECONDS,
    append_closed_windows,
    filter_on_time_events,
    detect_gap_boundaries,
)
from lanecast.streaming.replay import read_topic_streams
from lanecast.streaming.runner import BatchReport, StreamRun

SILENCE_SECONDS = 600
FELL_SILENT = "fell_silent"
BEGAN_REPORTING = "began_reporting"


def report_congestion(
    spark: SparkSession,
    topic: Topic,
    output: str,
    run: StreamRun,
    max_gap_seconds: int = 300,
    min_duration_seconds: int = 300,
    max_delay_seconds: int = MAX_DELAY_SECONDS,
) -> list[BatchReport]:
    """Append each episode of sustained congestion on a road once its session window closes."""
    on_time_df = filter_on_time_events(
        readings(*read_topic_streams(spark, run, topic)), max_delay_seconds, run
    )
    congested_df = on_time_df.filter(
        (F.col("free_flow_speed") > 0) & is_congested("final_speed", "free_flow_speed")
    )
    episodes_df = congested_df.groupBy(
        "road_id", F.session_window("event_time", f"{max_gap_seconds} seconds")
    ).agg(
        F.min("collect_ts").alias("first_ts"),
        F.max("collect_ts").alias("last_ts"),
        F.count("*").alias("readings"),
        F.min("final_speed").alias("min_speed"),
        F.avg("final_speed").alias("mean_speed"),
    )
    sustained_df = episodes_df.filter(
        seconds_between("first_ts", "last_ts") >= min_duration_seconds
    )
    output_df = sustained_df.withColumn("dt", format_date("first_ts"))
    return append_closed_windows(
        output_df, layouts.congestion_episodes(output), run, topic
    )


def report_silence(
    spark: SparkSession,
    topic: Topic,
    output: str,
    run: StreamRun,
    silence_seconds: int = SILENCE_SECONDS,
    max_delay_seconds: int = MAX_DELAY_SECONDS,
) -> list[BatchReport]:
    """Append a `fell_silent` event when a road stops reporting, without waiting for it to resume.

    Also append a `began_reporting` event when a road first reports or resumes after a gap.
    """
    on_time_df = filter_on_time_events(
        readings(*read_topic_streams(spark, run, topic)), max_delay_seconds, run
    )
    boundaries_df = detect_gap_boundaries(
        on_time_df, "road_id", "collect_ts", silence_seconds
    )
    ts_by_event = F.create_map(
        F.lit(FELL_SILENT), "before", F.lit(BEGAN_REPORTING), "after"
    )
    events_df = boundaries_df.select(
        "road_id", F.explode(ts_by_event).alias("event", "ts")
    ).filter(F.isnotnull("ts"))
    return append_closed_windows(
        events_df.withColumn("dt", format_date("ts")),
        layouts.road_activity(output),
        run,
        topic,
    )


def silence_intervals(
    activity_df: DataFrame, silence_seconds: int = SILENCE_SECONDS
) -> DataFrame:
    """Pair `report_silence` events into intervals. Ongoing gaps are measured up to the latest event of any road."""
    is_gap_start = F.col("event") == FELL_SILENT
    with_next_ts_df = with_previous_value(
        activity_df, "road_id", "ts", [F.desc("ts"), is_gap_start.desc()], F.col("ts")
    )
    paired_df = with_next_ts_df.withColumnRenamed("previous", "resumed_at").filter(
        is_gap_start
    )
    duration = seconds_between(
        "ts", F.coalesce("resumed_at", activity_df.agg(F.max("ts")).scalar())
    ).cast("long")
    intervals_df = paired_df.select(
        "road_id",
        F.col("ts").alias("last_seen"),
        "resumed_at",
        duration.alias("silent_seconds"),
    )
    return intervals_df.filter(F.col("silent_seconds") > silence_seconds)

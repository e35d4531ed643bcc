"""Average speeds from the traffic topic, per road and minute or per district."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.functions.clock import format_date, from_event_time
from lanecast.functions.traffic import MEASURED_SOURCE
from lanecast.operators.events import readings
from lanecast.operators.minutes import merge_minutes, minute_averages
from lanecast.sources import layouts
from lanecast.sources.inputs import QUARTER_HOUR_PARTITION, quarter_hour_partition
from lanecast.sources.topics import Topic
from lanecast.streaming.event_time import (
    MAX_DELAY_SECONDS,
    append_closed_windows,
    filter_on_time_events,
)
from lanecast.streaming.replay import read_topic_streams
from lanecast.streaming.runner import BatchReport, StreamRun, run_streams, upsert_writer


def live_minute_changes(batch: DataFrame) -> DataFrame:
    """Aggregate a batch of readings into rows for the live minute table."""
    return _with_partition_column(minute_averages(batch))


def merge_live_minutes(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge the output of `live_minute_changes` into existing rows of the live minute table."""
    return _with_partition_column(
        merge_minutes(
            stored.withColumn("free_flow_speed", F.lit(None).cast("double")), fresh
        )
    )


def _with_partition_column(minute_speeds: DataFrame) -> DataFrame:
    return minute_speeds.withColumn(
        QUARTER_HOUR_PARTITION, quarter_hour_partition("minute_bucket")
    )


def track_minute_speeds(
    spark: SparkSession, topic: Topic, output: str, run: StreamRun
) -> list[BatchReport]:
    """Upsert the average speed per road and minute into a CSV table. Late readings always update their minute."""
    stream = readings(topic.stream(spark))
    return run_streams(
        spark,
        run,
        minutes=upsert_writer(
            stream,
            layouts.live_minutes(output),
            live_minute_changes,
            merge_live_minutes,
        ),
    )


def emit_minute_speeds(
    spark: SparkSession,
    topic: Topic,
    output: str,
    run: StreamRun,
    max_delay_seconds: int = MAX_DELAY_SECONDS,
) -> list[BatchReport]:
    """Append each road's minute average once its window closes. Late and early readings are counted and dropped."""
    on_time_readings = filter_on_time_events(
        readings(*read_topic_streams(spark, run, topic)), max_delay_seconds, run
    )
    minute_speeds = minute_averages(
        on_time_readings, F.window("event_time", "1 minute")
    )
    return append_closed_windows(
        minute_speeds, layouts.closed_minutes(output), run, topic
    )


def emit_district_speeds(
    spark: SparkSession,
    topic: Topic,
    output: str,
    run: StreamRun,
    window_minutes: int = 15,
    slide_minutes: int = 5,
    max_delay_seconds: int = MAX_DELAY_SECONDS,
) -> list[BatchReport]:
    """Append a moving average speed for each district."""
    on_time_readings = filter_on_time_events(
        readings(*read_topic_streams(spark, run, topic)), max_delay_seconds, run
    )
    window = F.window(
        "event_time", f"{window_minutes} minutes", f"{slide_minutes} minutes"
    )
    speeds = on_time_readings.groupBy("city", "district", window).agg(
        F.count("*").alias("readings"),
        F.count_if(F.col("speed_source") != MEASURED_SOURCE).alias("estimated_count"),
        F.avg("final_speed").alias("avg_speed"),
        F.min("final_speed").alias("min_speed"),
    )
    start = from_event_time("window.start")
    end = from_event_time("window.end")
    rows = speeds.withColumns(
        {"window_start": start, "window_end": end, "dt": format_date(start)}
    )
    return append_closed_windows(rows, layouts.district_speeds(output), run, topic)

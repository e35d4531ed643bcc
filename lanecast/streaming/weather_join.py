"""Stream-stream join that enriches each speed reading with the latest weather for its city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.functions.clock import format_date, add_minutes
from lanecast.operators.events import readings, timed_events
from lanecast.operators.weather import MAX_OBSERVATION_AGE_MINUTES, measured
from lanecast.sources import layouts
from lanecast.sources.schemas import WEATHER_EVENT_SCHEMA
from lanecast.sources.topics import Topic
from lanecast.streaming.event_time import (
    MAX_DELAY_SECONDS,
    append_closed_windows,
    filter_on_time_events,
)
from lanecast.streaming.replay import read_topic_streams
from lanecast.streaming.runner import BatchReport, StreamRun

_SLOT_MINUTES = 10
_MEASUREMENT_COLUMNS = ("temperature", "precipitation_1h")


def join_weather(
    spark: SparkSession,
    traffic: Topic,
    weather: Topic,
    output: str,
    run: StreamRun,
    valid_minutes: int = MAX_OBSERVATION_AGE_MINUTES,
    max_delay_seconds: int = MAX_DELAY_SECONDS,
    salts: int = 8,
) -> list[BatchReport]:
    """Append each on-time reading with the weather valid as of its event time, even if the weather arrives later.

    Weather is first aggregated into one timeline per city and ten-minute slot, so each reading joins to a single row
    rather than to every observation in its lookback window. The join key is salted to spread each city and slot over
    `salts` tasks. This value must not change for the lifetime of the checkpoint.
    """
    traffic_messages, weather_messages = read_topic_streams(
        spark, run, traffic, weather
    )
    events = timed_events(
        weather_messages,
        WEATHER_EVENT_SCHEMA,
        ["city", "weather_text", *_MEASUREMENT_COLUMNS],
    )
    observations = filter_on_time_events(
        events.filter(F.isnotnull("city")), max_delay_seconds, run, "weather_"
    )
    timelines = _collect_observations_by_slot(observations, valid_minutes).withColumn(
        "salt", F.explode(F.lit(list(range(salts))))
    )

    speeds = filter_on_time_events(
        readings(traffic_messages), max_delay_seconds, run, "traffic_"
    )
    speeds = speeds.select(
        "message_id", "road_id", "city", "collect_ts", "final_speed", "event_time"
    )
    slot_index = {
        name: F.floor(F.unix_seconds(name) / (_SLOT_MINUTES * 60))
        for name in ("event_time", "slot_end")
    }
    join_conditions = [
        F.col("city") == F.col("weather_city"),
        F.pmod(F.xxhash64("message_id"), F.lit(salts)) == F.col("salt"),
        slot_index["event_time"] == slot_index["slot_end"],
        # Implied by the condition above, but Spark needs a time range condition to evict join state.
        F.expr(
            f"slot_end BETWEEN event_time AND event_time + INTERVAL {_SLOT_MINUTES} MINUTES"
        ),
    ]
    lookback_start = add_minutes("collect_ts", -valid_minutes)
    latest_weather = F.array_max(
        F.filter(
            "timeline",
            lambda obs: obs["weather_ts"].between(lookback_start, F.col("collect_ts")),
        )
    )
    joined = speeds.join(timelines, join_conditions, "left").withColumn(
        "latest", latest_weather
    )
    rows = joined.select(
        *speeds.columns, "latest.*", format_date("collect_ts").alias("dt")
    )
    return append_closed_windows(
        rows, layouts.readings_with_weather(output), run, traffic, weather
    )


def _collect_observations_by_slot(
    observations: DataFrame, valid_minutes: int
) -> DataFrame:
    """Collect the observations that may be valid for each city and slot, deduplicated to at most one per second."""
    observation = F.struct(
        F.col("collect_ts").alias("weather_ts"),
        "weather_text",
        *(measured(name).alias(name) for name in _MEASUREMENT_COLUMNS),
    )
    per_second = observations.groupBy("city", F.window("event_time", "1 second"))
    per_second = per_second.agg(
        F.max_by(observation, "message_id").alias("observation")
    )
    # Each window starts `valid_minutes` before its slot starts and ends when the slot ends.
    window_minutes = valid_minutes + _SLOT_MINUTES
    offset_minutes = -valid_minutes % _SLOT_MINUTES
    lookback_window = F.window(
        "window",
        f"{window_minutes} minutes",
        f"{_SLOT_MINUTES} minutes",
        f"{offset_minutes} minutes",
    )
    timelines = per_second.groupBy("city", lookback_window).agg(
        F.collect_list("observation").alias("timeline")
    )
    return timelines.select(
        F.col("city").alias("weather_city"),
        F.window_time("window").alias("slot_end"),
        "timeline",
    )

"""Parse topic messages into typed events and valid speed readings. Supports batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanecast.functions.clock import format_minute, parse_time
from lanecast.functions.documents import parse_json_lossless, unescape_surrogate_pairs
from lanecast.functions.traffic import (
    MEASURED_SOURCE,
    valid_speed_or_null,
    status_tier,
    tier_factor,
)
from lanecast.operators.relational import with_columns_evaluated_once
from lanecast.sources.schemas import TRAFFIC_EVENT_SCHEMA, nested_fields

_READING_KEYS = ("road_id", "road_name", "collect_time", "dt")
_READING_FIELDS = (
    *_READING_KEYS,
    "city",
    "district",
    "free_flow_speed",
    "speed",
    "overall_status",
    "overall_status_desc",
    "section_status",
)


def _with_event(
    messages: DataFrame, schema: StructType, fields: Sequence[str] | None
) -> DataFrame:
    pruned_schema = StructType([schema[name] for name in fields or schema.names])
    return with_columns_evaluated_once(
        messages, event=parse_json_lossless("payload", pruned_schema)
    )


def parse_events(
    messages: DataFrame, schema: StructType, fields: Sequence[str] | None = None
) -> DataFrame:
    """Parse each message that is a complete JSON object into a typed event. Pass `fields` to parse only a subset."""
    parsed = _with_event(messages, schema, fields)
    events = parsed.filter(F.col("event").isNotNull()).select(
        "message_id", "arrived_at", "event.*"
    )
    return events.withColumns(
        {name: unescape_surrogate_pairs(name) for name in nested_fields(events.schema)}
    )


def timed_events(
    messages: DataFrame, schema: StructType, fields: Sequence[str]
) -> DataFrame:
    """Return the events with a valid `collect_time`, replacing it with the parsed `collect_ts`."""
    events = parse_events(messages, schema, ["collect_time", *fields])
    timestamped = with_columns_evaluated_once(
        events, collect_ts=parse_time("collect_time")
    )
    return timestamped.filter(F.col("collect_ts").isNotNull()).drop("collect_time")


def assess(messages: DataFrame) -> DataFrame:
    """Validate each traffic message, adding its speed or a rejection `reason`.

    A valid measured speed is used as is. Otherwise the congestion status is mapped to a `tier`, and the speed is
    estimated as the tier's factor times the road's free-flow speed.
    """
    events = _with_event(messages, TRAFFIC_EVENT_SCHEMA, _READING_FIELDS).select(
        *messages.columns, F.col("event").isNotNull().alias("readable"), "event.*"
    )
    events = with_columns_evaluated_once(
        events,
        collect_ts=parse_time("collect_time"),
        measured=valid_speed_or_null("speed"),
        tier=status_tier(
            F.coalesce("section_status", "overall_status"), F.col("overall_status_desc")
        ),
    )
    is_measured = F.col("measured").isNotNull()
    final_speed = F.coalesce(
        "measured", valid_speed_or_null(F.col("free_flow_speed") * tier_factor("tier"))
    )
    reject_reason = (
        F.when(~F.col("readable"), "unreadable")
        .when(F.greatest(*map(F.isnull, _READING_KEYS)), "missing_key")
        .when(F.isnull("collect_ts"), "bad_time")
        .when(final_speed.isNotNull(), None)
        .when(F.isnull("free_flow_speed"), "no_free_flow")
        .when(F.isnull("tier"), "unknown_status")
        .otherwise("out_of_range")
    )
    source = F.when(is_measured, MEASURED_SOURCE).otherwise(F.col("tier"))
    return events.withColumns(
        {"final_speed": final_speed, "speed_source": source, "reason": reject_reason}
    )


def readings(messages: DataFrame) -> DataFrame:
    """Return one speed reading per valid traffic message. `tier` comes from the status, even for measured speeds."""
    return (
        assess(messages)
        .filter(F.isnull("reason"))
        .select(
            "message_id",
            "arrived_at",
            "dt",
            "collect_ts",
            format_minute("collect_time").alias("minute_bucket"),
            "city",
            "district",
            "road_id",
            "road_name",
            "free_flow_speed",
            "final_speed",
            "speed_source",
            "tier",
        )
    )


def rejects(messages: DataFrame) -> DataFrame:
    """Return the rejected traffic messages with their original payload and rejection reason."""
    return (
        assess(messages)
        .filter(F.isnotnull("reason"))
        .select("message_id", "arrived_at", "reason", "payload")
    )

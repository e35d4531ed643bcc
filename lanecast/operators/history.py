"""Typed, deduplicated views of the append-only minute history."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanecast.functions.clock import (
    PEAK_WINDOWS,
    bin_start,
    is_peak,
    parse_minute,
    wall_clock,
)
from lanecast.functions.numeric import clip
from lanecast.functions.text import parse_decimal
from lanecast.functions.traffic import (
    SPEED_MAX,
    SPEED_MIN,
    congestion_index,
    is_congested,
)
from lanecast.operators.relational import with_columns_evaluated_once, join_lookup
from lanecast.operators.roads import free_flow_speeds


def parse_history(history: DataFrame) -> DataFrame:
    """Parse `ts` and speeds, dropping rows without a road ID or a valid minute. Invalid speeds become null."""
    parsed = with_columns_evaluated_once(
        history.filter(F.isnotnull("road_id")),
        ts=parse_minute("minute_bucket"),
        avg_speed=parse_decimal("avg_speed"),
    )
    return parsed.filter(F.isnotnull("ts")).withColumn(
        "free_flow_speed", parse_decimal("free_flow_speed")
    )


def bucket_between(start: datetime, end: datetime) -> Column:
    """Return whether the unparsed `minute_bucket` is between `start` and `end`, inclusive."""
    return F.col("minute_bucket").between(
        *(bound.isoformat(" ", "seconds") for bound in (start, end))
    )


def filter_time_range(history: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Filter history to a time range before parsing.

    Valid minute strings sort chronologically, so the predicate can be pushed down to skip whole row groups.
    """
    return history.filter(bucket_between(start, end))


def prune_date_partitions(
    df: DataFrame, start: datetime, end: datetime, slack_days: int | None
) -> DataFrame:
    """Prune date partitions outside the range, allowing `dt` to be off by `slack_days`. None disables pruning."""
    if slack_days is None:
        return df
    min_date = F.date_sub(wall_clock(start), slack_days)
    max_date = F.date_add(wall_clock(end), slack_days)
    return df.filter(F.col("dt").try_cast("date").between(min_date, max_date))


def prune_partitions_before(df: DataFrame, since: date | None) -> DataFrame:
    """Prune date partitions before `since`, if given."""
    return df if since is None else df.filter(F.col("dt") >= since.isoformat())


def parse_history_between(
    history: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Parse history from `start` to `end`, inclusive. Duplicates and running aggregates are retained."""
    parsed = parse_history(filter_time_range(history, start, end)).filter(
        F.col("ts").between(wall_clock(start), wall_clock(end))
    )
    return parsed.select("road_id", "road_name", "ts", "avg_speed", "free_flow_speed")


def road_minutes(
    history: DataFrame, peak_windows: str = PEAK_WINDOWS, tasks: int | None = None
) -> DataFrame:
    """Compute the mean clipped `speed` per road and observed minute, with city, district and peak flag.

    Aggregating to one row per minute stops busy roads from being hot keys downstream.
    If `tasks` is set, rows are spread evenly over that many partitions instead of pre-aggregating each input split in
    memory. They are partitioned by road and an added `quarter_ts` column, so `quarter_speeds` needs no further shuffle.
    """
    valid_rows = parse_history(history).filter(F.isnotnull("avg_speed"))
    group_keys = ["road_id"]
    if tasks:
        group_keys.append("quarter_ts")
        valid_rows = valid_rows.withColumn(
            "quarter_ts", bin_start("ts", 15)
        ).repartition(tasks, *group_keys)
    return (
        valid_rows.groupBy(*group_keys, "ts")
        .agg(
            F.min("city").alias("city"),
            F.min("district").alias("district"),
            F.avg(clip("avg_speed", SPEED_MIN, SPEED_MAX)).alias("speed"),
        )
        .withColumn("is_peak", is_peak("ts", peak_windows))
    )


def quarter_speeds(minutes: DataFrame) -> DataFrame:
    """Average each road's minute speeds per non-empty, clock-aligned 15-minute bin. `ts` is the bin start."""
    start = (
        F.col("quarter_ts") if "quarter_ts" in minutes.columns else bin_start("ts", 15)
    )
    grouped = minutes.groupBy("road_id", start.alias("ts"))
    return grouped.agg(F.min("city").alias("city"), F.avg("speed").alias("speed"))


def with_congestion(speeds: DataFrame, road_list: DataFrame) -> DataFrame:
    """Add free-flow speed, congestion index and congestion flag. All are null without a listed free-flow speed."""
    return join_lookup(
        speeds, free_flow_speeds(road_list).drop("line_no"), "road_id"
    ).withColumns(
        {
            "congestion_index": congestion_index("speed", "free_flow_speed"),
            "congested": is_congested("speed", "free_flow_speed"),
        }
    )

"""Select the latest forecasts and build the feeds for maps and charts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.functions.clock import parse_time
from lanecast.functions.numeric import is_finite
from lanecast.operators.history import (
    quarter_speeds,
    filter_time_range,
    road_minutes,
    with_congestion,
)
from lanecast.operators.relational import max_row_per_key
from lanecast.operators.roads import road_locations
from lanecast.settings import QUARTER_HOUR

_QUARTER = timedelta(minutes=QUARTER_HOUR.minutes)


def _floor_to_quarter_hour(ts: datetime) -> datetime:
    return ts - (ts - datetime.min) % _QUARTER


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest valid forecast for each road and bin, i.e. the one with the shortest horizon.

    Ties prefer model forecasts over fallbacks, then greater values, so the result is independent of run order.
    """
    valid_forecasts = forecasts.filter(
        is_finite("pred_speed") & parse_time("predict_time").isNotNull()
    )
    tie_breakers = (
        "model_version",
        "pred_speed",
        "lower_ci",
        "upper_ci",
        "pred_congestion_index",
        "road_name",
        "dt",
    )
    order_by = [
        -F.col("horizon_minute").cast("long"),
        ~F.col("fallback_used"),
        *tie_breakers,
    ]
    return max_row_per_key(
        valid_forecasts, ["road_id", "granularity", "predict_time"], order_by
    ).select(*forecasts.columns)


def quarter_hour_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest forecast for each road and clock-aligned 15-minute bin, with the bin start as `ts`."""
    is_quarter_hour = (F.col("granularity") == QUARTER_HOUR.name) & F.col(
        "predict_time"
    ).rlike(r":(00|15|30|45):00\z")
    return latest_forecasts(forecasts.filter(is_quarter_hour)).select(
        "road_id",
        parse_time("predict_time").alias("ts"),
        "pred_speed",
        "lower_ci",
        "upper_ci",
        "fallback_used",
    )


def forecasts_between(
    forecasts: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the `quarter_hour_forecasts` from `start` to `end`, inclusive."""
    return quarter_hour_forecasts(
        forecasts.filter(F.col("predict_time").between(str(start), str(end)))
    )


def map_snapshot(
    road_list: DataFrame,
    history: DataFrame,
    forecasts: DataFrame,
    now: datetime,
    max_age: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Return each active road's location, latest speed within `max_age`, and forecast for the next quarter-hour."""
    recent = road_minutes(filter_time_range(history, now - max_age, now))
    latest = recent.groupBy("road_id").agg(
        F.max("ts").alias("observed_ts"), F.max_by("speed", "ts").alias("speed")
    )
    current = with_congestion(latest, road_list).select(
        *latest.columns, "congestion_index"
    )
    next_bin_start = _floor_to_quarter_hour(now) + _QUARTER
    next_forecasts = forecasts_between(forecasts, next_bin_start, next_bin_start).drop(
        "ts", "fallback_used"
    )
    return (
        road_locations(road_list)
        .join(current, "road_id", "left")
        .join(next_forecasts, "road_id", "left")
    )


def trend_feed(
    history: DataFrame,
    forecasts: DataFrame,
    now: datetime,
    lookback: timedelta = timedelta(days=1),
) -> DataFrame:
    """Full-join observed and forecast speeds per road and quarter-hour, from `lookback` ago to the forecast horizon."""
    start = _floor_to_quarter_hour(now - lookback)
    end = _floor_to_quarter_hour(now) + QUARTER_HOUR.steps * _QUARTER
    observed = quarter_speeds(road_minutes(filter_time_range(history, start, now)))
    observed = observed.select("road_id", "ts", F.col("speed").alias("observed_speed"))
    return observed.join(
        forecasts_between(forecasts, start, end), ["road_id", "ts"], "full"
    )

"""Data quality checks for the input feeds: completeness, freshness and measured versus estimated speeds."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanecast.functions.clock import (
    bin_start,
    epoch_minute,
    minutes_between,
    parse_time,
    seconds_between,
    wall_clock,
)
from lanecast.functions.documents import parse_json_object
from lanecast.functions.numeric import EPSILON, share
from lanecast.functions.traffic import MEASURED_SOURCE, CONGESTION_TIERS, tier_factor
from lanecast.operators.quantiles import summarise_with_quantiles
from lanecast.operators.relational import with_columns_evaluated_once, join_lookup
from lanecast.operators.roads import listed_road_ids
from lanecast.operators.timeline import find_speed_runs, with_previous_value
from lanecast.sources.files import checkpoint_to_shared_folder
from lanecast.sources.schemas import TEXT, struct_type


def coverage(
    road_list: DataFrame,
    recent_history: DataFrame,
    now: datetime,
    stale_after_minutes: int = 60,
) -> DataFrame:
    """Reconcile the road list with parsed history, flagging roads that are unlisted, inactive, without data or stale."""
    observed_ts = F.when(F.isnotnull("avg_speed"), F.col("ts"))
    minutes = recent_history.select("road_id", observed_ts.alias("ts")).distinct()
    road_stats = minutes.groupBy("road_id").agg(
        F.count("ts").alias("observed_minutes"), F.max("ts").alias("last_ts")
    )
    roads = road_stats.join(listed_road_ids(road_list), "road_id", "full").fillna(
        {"observed_minutes": 0}
    )
    status = (
        F.when(F.isnull("active"), "unlisted")
        .when(~F.col("active"), "inactive")
        .when(F.col("observed_minutes") == 0, "no_data")
        .when(F.col("lag_minutes") > stale_after_minutes, "stale")
        .otherwise("ok")
    )
    roads_with_lag = roads.withColumn(
        "lag_minutes", minutes_between("last_ts", wall_clock(now))
    )
    return roads_with_lag.withColumn("status", status).drop("active")


def find_outages(minutes: DataFrame, max_gap_minutes: int = 60) -> DataFrame:
    """Find consecutive observations of a road that are more than `max_gap_minutes` apart.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last minute are sorted.
    """
    buckets = minutes.groupBy(
        "road_id", F.floor(epoch_minute("ts") / max_gap_minutes)
    ).agg(
        F.min("ts").alias("first_after"),
        F.min_by("speed", "ts").alias("speed_after"),
        F.max("ts").alias("last_ts"),
        F.max_by("speed", "ts").alias("last_speed"),
    )
    gaps = with_previous_value(
        buckets,
        "road_id",
        "first_after",
        ["first_after"],
        F.struct("last_ts", "last_speed"),
    ).select(
        "road_id",
        F.col("previous.last_ts").alias("last_before"),
        "first_after",
        (minutes_between("previous.last_ts", "first_after") - 1).alias(
            "missing_minutes"
        ),
        F.col("previous.last_speed").alias("speed_before"),
        "speed_after",
    )
    return gaps.filter(F.col("missing_minutes") >= max_gap_minutes)


def find_stuck_speed_runs(
    minutes: DataFrame, min_observations: int = 12, max_gap_minutes: int = 60
) -> DataFrame:
    """Find runs in which a road reports a constant speed, which suggests a frozen or purely estimated feed."""

    def is_same_run(previous: Column, current: Column) -> Column:
        within_max_gap = (
            minutes_between(previous["ts"], current["ts"]) <= max_gap_minutes
        )
        return (F.abs(current["state"] - previous["state"]) <= EPSILON) & within_max_gap

    runs = find_speed_runs(
        minutes,
        F.col("speed"),
        is_same_run,
        keep=F.col("observations") >= min_observations,
    )
    return runs.select(
        "road_id",
        "first_ts",
        "last_ts",
        "observations",
        F.col("first_state").alias("speed"),
    )


def summarise_arrival_lag(
    topics: dict[str, DataFrame], late_after_seconds: int = 600
) -> DataFrame:
    """Summarise message volume and collection-to-arrival lag per topic and arrival hour."""
    messages = reduce(
        DataFrame.unionByName,
        (df.withColumn("topic", F.lit(name)) for name, df in topics.items()),
    )
    parsed = with_columns_evaluated_once(
        messages, event=parse_json_object("payload", struct_type(collect_time=TEXT))
    )
    delays = parsed.select(
        "topic",
        bin_start("arrived_at", 60).alias("hour_ts"),
        F.isnull("event").alias("unreadable"),
        seconds_between(parse_time("event.collect_time"), "arrived_at").alias("lag"),
    )
    lag = F.col("lag")
    aggregates = [
        F.count("*").alias("messages"),
        F.count_if("unreadable").alias("unreadable"),
        F.count(lag).alias("timed"),
        F.count_if(lag > late_after_seconds).alias("late"),
        F.count_if(lag < 0).alias("early"),
        F.max(lag).alias("max_lag"),
    ]
    report = summarise_with_quantiles(
        checkpoint_to_shared_folder(delays),
        ["topic", "hour_ts"],
        aggregates,
        lag,
        median_lag=0.5,
        p99_lag=0.99,
    )
    return report.select(*report.drop("max_lag").columns, "max_lag")


def summarise_speed_sources(readings: DataFrame) -> DataFrame:
    """Summarise measured and estimated readings per road and day, with a count for each status tier."""
    source = F.col("speed_source")
    speed = F.col("final_speed")
    is_measured = source == MEASURED_SOURCE
    return readings.groupBy("road_id", "dt").agg(
        F.count("*").alias("readings"),
        F.count_if(is_measured).alias("api_count"),
        *(
            F.count_if(source == tier.source).alias(
                tier.source.removeprefix("estimated_") + "_count"
            )
            for tier in CONGESTION_TIERS
        ),
        share(~is_measured).alias("estimated_share"),
        F.avg(F.when(is_measured, speed)).alias("api_speed"),
        F.avg(F.when(~is_measured, speed)).alias("estimated_speed"),
    )


def calibrate_factors(readings: DataFrame) -> DataFrame:
    """Fit a speed factor per city and status tier from measured speeds, and compare its MAE with the default's."""
    speed = F.col("final_speed")
    free_flow = F.col("free_flow_speed")
    eligible = readings.filter(
        (F.col("speed_source") == MEASURED_SOURCE)
        & (free_flow > 0)
        & F.isnotnull("tier")
    )
    measured = checkpoint_to_shared_folder(
        eligible.select(F.struct("city", "tier").alias("key"), speed, free_flow)
    )
    fitted = summarise_with_quantiles(
        measured,
        ["key"],
        [F.count("*").alias("readings")],
        speed / free_flow,
        fitted_factor=0.5,
    )
    factors = fitted.select(
        "key",
        "readings",
        tier_factor("key.tier").alias("default_factor"),
        "fitted_factor",
    )
    errors = (
        F.avg(F.abs(speed - F.col(f"{name}_factor") * free_flow)).alias(f"{name}_mae")
        for name in ("default", "fitted")
    )
    scored = (
        join_lookup(measured, factors, "key", "inner")
        .groupBy(*factors.columns)
        .agg(*errors)
    )
    return scored.select("key.*", *scored.columns[1:])


def summarise_by_city_day(
    traffic_detail: DataFrame, weather_detail: DataFrame, minutes: DataFrame
) -> DataFrame:
    """Summarise the three history tables per day and city. Counts are 0 where a table has no matching rows."""
    grouped = [
        df.groupBy("dt", "city") for df in (traffic_detail, weather_detail, minutes)
    ]
    traffic = grouped[0].agg(
        F.count("*").alias("detail_rows"), F.count_distinct("road_id").alias("roads")
    )
    weather = grouped[1].agg(
        F.count("*").alias("weather_rows"),
        F.max("collect_time").alias("last_weather_time"),
    )
    speeds = grouped[2].agg(
        F.count("*").alias("minute_rows"),
        F.sum("record_count").alias("readings"),
        (
            F.sum(F.col("avg_speed") * F.col("record_count")) / F.sum("record_count")
        ).alias("mean_speed"),
    )
    unioned = traffic.unionByName(weather, allowMissingColumns=True).unionByName(
        speeds, allowMissingColumns=True
    )
    report = unioned.groupBy("dt", "city").agg(
        *(F.max(name).alias(name) for name in unioned.columns[2:])
    )
    return report.fillna(
        0, ["detail_rows", "roads", "weather_rows", "minute_rows", "readings"]
    )

"""Weather observations and their effect on road speeds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanecast.functions.columns import ColumnOrName
from lanecast.operators.events import timed_events
from lanecast.operators.regression import least_squares_by_group
from lanecast.operators.relational import max_row_per_key
from lanecast.operators.timeline import forward_fill_by_minute
from lanecast.operators.workdays import REST_DAY_TYPES
from lanecast.sources.schemas import WEATHER_EVENT_SCHEMA

# Value the weather service reports for a missing measurement.
MISSING_VALUE_SENTINEL = 999999

# How long an observation remains valid for its city.
MAX_OBSERVATION_AGE_MINUTES = 30

# Inclusive upper bound for light rain, in mm per hour.
LIGHT_RAIN_MM = 2.5

_MEASUREMENT_COLUMNS = (
    "temperature",
    "humidity",
    "precipitation_1h",
    "visibility",
    "aqi",
)


def measured(value: ColumnOrName) -> Column:
    """Replace the weather service's missing-value sentinel with null."""
    return F.nullif(value, F.lit(MISSING_VALUE_SENTINEL))


def observations(messages: DataFrame) -> DataFrame:
    """Clean observations and deduplicate by city and collection time (`observed_ts`), keeping the latest arrival."""
    events = timed_events(
        messages,
        WEATHER_EVENT_SCHEMA,
        ["city", "dt", "weather_text", *_MEASUREMENT_COLUMNS],
    )
    cleaned = events.dropna(subset=["city", "dt"]).select(
        "city",
        F.col("collect_ts").alias("observed_ts"),
        F.nullif(F.trim("weather_text"), F.lit("")).alias("weather_text"),
        *(measured(name).alias(name) for name in _MEASUREMENT_COLUMNS),
        "arrived_at",
        "message_id",
    )
    return max_row_per_key(
        cleaned, ["city", "observed_ts"], ["arrived_at", "message_id"]
    ).drop("arrived_at", "message_id")


def daily_summary(weather: DataFrame) -> DataFrame:
    """Aggregate temperature, rainfall, visibility and air quality per city and day.

    Observations report rainfall over the trailing hour and so overlap; daily rainfall is the sum of hourly means.
    Each city-day partition is bounded by one observation per second.
    """
    group_keys = ["city", "cal_date"]
    dated = weather.withColumn(
        "cal_date", F.col("observed_ts").cast("date")
    ).repartition(*group_keys)
    rain = F.col("precipitation_1h")
    hourly_count = F.count(rain).over(
        Window.partitionBy(*group_keys, F.hour("observed_ts"))
    )
    weighted = dated.withColumn(
        "hour_share", F.when(rain.isNotNull(), 1 / hourly_count)
    )
    return weighted.groupBy(*group_keys).agg(
        F.count("*").alias("observations"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("mean_temperature"),
        F.min("visibility").alias("min_visibility"),
        F.avg("aqi").alias("mean_aqi"),
        F.sum(rain * F.col("hour_share")).alias("rain_mm"),
        F.coalesce(F.round(F.sum("hour_share")).cast("int"), F.lit(0)).alias(
            "rain_hours_covered"
        ),
        F.mode("weather_text", deterministic=True).alias("main_weather"),
    )


def with_weather(
    minutes: DataFrame,
    weather: DataFrame,
    max_age_minutes: int = MAX_OBSERVATION_AGE_MINUTES,
) -> DataFrame:
    """As-of join each row to the latest unexpired observation for its `city`. `ts` must be minute-aligned."""
    weather_subset = weather.select(
        "city",
        F.col("observed_ts").alias("weather_ts"),
        "weather_text",
        "temperature",
        "precipitation_1h",
        "visibility",
    )
    joined = minutes.join(
        forward_fill_by_minute(weather_subset, "city", "weather_ts", max_age_minutes),
        ["city", "ts"],
        "left",
    )
    return joined.select(*minutes.columns, *weather_subset.columns[1:])


def rain_impact(minutes_with_weather: DataFrame) -> DataFrame:
    """Summarise speeds by city, peak flag and rain class, relative to each road's dry speed at the same hour."""
    rain = F.col("precipitation_1h")
    rain_class = (
        F.when(rain == 0, "dry").when(rain <= LIGHT_RAIN_MM, "light").otherwise("heavy")
    )
    hourly_totals = (
        minutes_with_weather.filter(rain >= 0)
        .groupBy(
            "road_id",
            F.hour("ts").alias("hour"),
            "city",
            "is_peak",
            rain_class.alias("rain_class"),
        )
        .agg(F.count("*").alias("minutes"), F.sum("speed").alias("speed_sum"))
    )

    def sum_if_dry(name: str) -> Column:
        return F.sum(F.when(F.col("rain_class") == "dry", F.col(name))).over(
            Window.partitionBy("road_id", "hour")
        )

    with_dry_speed = hourly_totals.withColumn(
        "dry_speed", sum_if_dry("speed_sum") / sum_if_dry("minutes")
    ).filter(F.col("dry_speed") > 0)
    return with_dry_speed.groupBy("city", "is_peak", "rain_class").agg(
        F.sum("minutes").alias("road_minutes"),
        F.count_distinct("road_id").alias("roads"),
        (F.sum("speed_sum") / F.sum("minutes")).alias("mean_speed"),
        (F.sum(F.col("speed_sum") / F.col("dry_speed")) / F.sum("minutes")).alias(
            "mean_ratio"
        ),
    )


def speed_effects(enriched_minutes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Regress the ratio of speed to `free_flow_speed` on rainfall, peak hours and rest days for each city."""
    rain = F.col("precipitation_1h")
    free_flow = F.col("free_flow_speed")
    valid_minutes = enriched_minutes.filter((rain >= 0) & free_flow.isNotNull())
    return least_squares_by_group(
        valid_minutes.join(calendar, F.col("ts").cast("date") == F.col("cal_date")),
        ["city"],
        F.col("speed") / free_flow,
        rain_effect=rain,
        peak_effect=F.col("is_peak"),
        rest_effect=F.col("day_type").isin(*REST_DAY_TYPES),
    )

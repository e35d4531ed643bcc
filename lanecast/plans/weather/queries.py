"""Queries on weather observations and their relationship to road speeds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.operators import exogenous, weather
from lanecast.operators.forecast import predict_steps
from lanecast.plans import inputs
from lanecast.plans.inputs import QUARTER_HOUR_SETTINGS, RUN_TIME


def weather_observations(spark: SparkSession, tables: str) -> DataFrame:
    """Clean and deduplicate the weather topic to one observation per city and collection time."""
    return weather.observations(inputs.weather_topic(tables).retained(spark))


def weather_daily_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise temperature, rain, visibility and air quality per city and day."""
    return weather.daily_summary(weather_observations(spark, tables))


def speed_with_weather(spark: SparkSession, tables: str) -> DataFrame:
    """As-of join each road minute to the latest weather observation for its city."""
    return weather.with_weather(
        inputs.minutes(spark, tables).drop("district"),
        weather_observations(spark, tables),
    )


def rain_speed_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how much rain slows each city's roads relative to their dry-weather speed at the same hour."""
    return weather.rain_impact(speed_with_weather(spark, tables))


def weather_speed_regression(spark: SparkSession, tables: str) -> DataFrame:
    """Regress speed relative to free flow on rain, peak hours and non-working days for each city."""
    minute_speeds = weather.with_weather(
        inputs.minutes_with_congestion(spark, tables),
        weather_observations(spark, tables),
    )
    return weather.speed_effects(minute_speeds, inputs.calendar(spark, tables))


def exogenous_seasonal_forecast(
    spark: SparkSession, tables: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each road's 15-minute seasonal forecast with the effects of its rain and non-working-day regressors."""
    history = inputs.read_recent_history(spark, tables, run_time)
    sources = (
        history,
        weather_observations(spark, tables),
        inputs.calendar(spark, tables),
    )
    settings = QUARTER_HOUR_SETTINGS.with_order(exogenous.RECOMMENDED_ORDER)
    return predict_steps(
        exogenous.forecast_with_exogenous(*sources, run_time, settings), settings
    ).select(
        "road_id",
        "city",
        "granularity",
        "step",
        "predict_ts",
        "baseline",
        "pred_speed",
        "lower_ci",
        "upper_ci",
        "fallback_used",
        *(
            F.get("model.effects", index).alias(name)
            for index, name in enumerate(exogenous.EFFECTS)
        ),
    )

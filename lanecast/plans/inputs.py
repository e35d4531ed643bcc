"""Input tables of the named queries, each stored as a file or directory under the `tables` directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lanecast.operators.history import road_minutes, with_congestion
from lanecast.operators.series import observed_series
from lanecast.settings import DEFAULT_SETTINGS, MINUTE, QUARTER_HOUR, ForecastSettings
from lanecast.sources import files
from lanecast.sources.inputs import (
    read_calendar,
    read_forecasts,
    read_history,
    read_road_list,
)
from lanecast.sources.topics import MessageTable

# Default as-of time for the named queries.
RUN_TIME = datetime(2025, 10, 22, 8, 30)

QUARTER_HOUR_SETTINGS = DEFAULT_SETTINGS.only(QUARTER_HOUR)
MINUTE_SETTINGS = DEFAULT_SETTINGS.only(MINUTE)


def path(spark: SparkSession, tables: str, name: str) -> str:
    """Resolve a table's path to the first of `NAME.parquet`, `NAME.csv` and `NAME` that exists."""
    candidates = [
        f"{tables}/{name}{extension}" for extension in (".parquet", ".csv", "")
    ]
    return next(
        (candidate for candidate in candidates if files.exists(spark, candidate)),
        candidates[0],
    )


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(path(spark, tables, name))


def road_list(spark: SparkSession, tables: str) -> DataFrame:
    return read_road_list(spark, path(spark, tables, "road_list"))


def history(spark: SparkSession, tables: str) -> DataFrame:
    return read_history(spark, path(spark, tables, "speed_history"))


def read_recent_history(
    spark: SparkSession,
    tables: str,
    run_time: datetime,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Read the speed history, pruning partitions outside the run's lookback window."""
    return read_history(
        spark, path(spark, tables, "speed_history"), settings.window([run_time])
    )


def issued_forecasts(spark: SparkSession, tables: str) -> DataFrame:
    return read_forecasts(spark, path(spark, tables, "issued_forecasts"))


def calendar(spark: SparkSession, tables: str) -> DataFrame:
    return read_calendar(spark, path(spark, tables, "calendar_days"))


def traffic_topic(tables: str) -> MessageTable:
    return MessageTable(f"{tables}/traffic_messages.parquet")


def weather_topic(tables: str) -> MessageTable:
    return MessageTable(f"{tables}/weather_messages.parquet")


def minutes(spark: SparkSession, tables: str) -> DataFrame:
    """Return one speed per road and minute over the full history."""
    return road_minutes(history(spark, tables))


def minutes_with_congestion(spark: SparkSession, tables: str) -> DataFrame:
    """Return `minutes` enriched with free-flow speed and congestion columns."""
    return with_congestion(minutes(spark, tables), road_list(spark, tables))


def series(
    spark: SparkSession,
    tables: str,
    run_time: datetime,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the observed time series for a run, before gap filling."""
    return observed_series(
        read_recent_history(spark, tables, run_time, settings), [run_time], settings
    )

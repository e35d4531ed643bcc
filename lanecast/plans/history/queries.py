"""Queries that maintain the minute table and resample it into regular time series."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lanecast.jobs.minute_table import backfill_minutes, compact_history, merge_backlog
from lanecast.operators.history import parse_history_between
from lanecast.operators.minutes import MEASURES, MINUTE_KEY
from lanecast.operators.series import (
    BIN_ARRAYS,
    fill_gaps,
    filled_bins,
    observed_bins,
    with_speed_stddev,
)
from lanecast.plans import inputs
from lanecast.plans.inputs import RUN_TIME
from lanecast.settings import DEFAULT_SETTINGS
from lanecast.sources import layouts
from lanecast.sources.files import new_workspace


def minute_speed_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild the minute table in one batch from the retained traffic messages."""
    output_path = new_workspace(spark, "backfill")
    backfill_minutes(spark, inputs.traffic_topic(tables), output_path)
    return (
        layouts.stored_minutes(output_path)
        .read(spark)
        .select(*MINUTE_KEY, *MEASURES, "free_flow_speed")
    )


def _write_compacted_history(spark: SparkSession, tables: str) -> str:
    root = new_workspace(spark, "compaction")
    compact_history(
        spark,
        inputs.path(spark, tables, "speed_history"),
        f"{root}/minutes",
        f"{root}/rejected",
    )
    return f"{root}/minutes"


def history_compaction(spark: SparkSession, tables: str) -> DataFrame:
    """Compact the append-only history to the final value per road and minute."""
    return (
        layouts.stored_minutes(_write_compacted_history(spark, tables))
        .read(spark)
        .select(*MINUTE_KEY, *MEASURES, "versions")
    )


def history_merge_backlog(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the unconsumed traffic messages into the compacted history, weighting averages by their counts."""
    compacted_path = _write_compacted_history(spark, tables)
    merge_backlog(spark, inputs.traffic_topic(tables), compacted_path)
    merged = (
        layouts.stored_minutes(compacted_path).read(spark).fillna({"outcome": "kept"})
    )
    return merged.select(*MINUTE_KEY, *MEASURES, "outcome")


def history_window(
    spark: SparkSession, tables: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the validated, typed history rows used by a forecast run."""
    return parse_history_between(
        inputs.read_recent_history(spark, tables, run_time),
        *DEFAULT_SETTINGS.window([run_time]),
    )


def road_minute_speeds(spark: SparkSession, tables: str) -> DataFrame:
    """Return the cleaned speed, congestion index and peak flag per road and minute over the full history."""
    minutes = inputs.minutes_with_congestion(spark, tables)
    return minutes.select(*minutes.drop("is_peak").columns, "is_peak")


def speed_bins(
    spark: SparkSession, tables: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Resample each road's speeds to regular 15-minute and 1-minute bins, leaving gaps unfilled."""
    return observed_bins(inputs.series(spark, tables, run_time)).drop("run_time")


def prepared_series(
    spark: SparkSession, tables: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each road's resampled series with all gaps imputed from yesterday, last week or neighbouring bins."""
    return filled_bins(inputs.series(spark, tables, run_time)).drop("run_time")


def series_profile(
    spark: SparkSession, tables: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Profile each gap-filled series: road name, time range, missing rate, median, p90 and standard deviation."""
    return with_speed_stddev(
        fill_gaps(inputs.series(spark, tables, run_time), drop=BIN_ARRAYS)
    ).select(
        "road_id",
        "granularity",
        "road_name",
        "first_ts",
        "last_ts",
        "samples",
        "missing_rate",
        "median_speed",
        "p90_speed",
        "std_speed",
    )

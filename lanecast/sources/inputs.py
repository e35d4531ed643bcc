"""Readers for externally maintained inputs in CSV or Parquet."""

import csv
import logging
import re
from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from lanecast.functions.clock import (
    bin_start,
    format_compact_timestamp,
    parse_minute,
    wall_clock,
)
from lanecast.sources import files, spans
from lanecast.sources.formats import EXTERNAL_CSV, PARQUET, detect_format
from lanecast.sources.schemas import TEXT, struct_type
from lanecast.sources.tables import conform_to_schema

log = logging.getLogger(__name__)

ROAD_LIST_SCHEMA = """line_no bigint, road_id string, road_name string, city string, district string, center_lng string,
    center_lat string, display_order string, remark string, free_flow_speed string, is_active string"""

HISTORY_SCHEMA = """road_id string, road_name string, city string, district string, dt string, minute_bucket string,
    avg_speed string, record_count bigint, api_count bigint, estimated_count bigint, free_flow_speed string"""
HISTORY_REQUIRED_COLUMNS = ("minute_bucket", "road_id", "avg_speed")
# History partition column that, unlike `dt`, always matches the event time of its rows.
QUARTER_HOUR_PARTITION = "quarter_start"

CALENDAR_SCHEMA = "cal_date date, day_type string"

FORECAST_SCHEMA = """road_id string, road_name string, predict_time string, horizon_minute int, granularity string,
    pred_speed double, pred_congestion_index double, lower_ci double, upper_ci double, model_version string,
    fallback_used boolean, dt string"""


def quarter_hour_partition(minute_bucket: str) -> Column:
    """Truncate a minute bucket to its quarter-hour, formatted as yyyyMMddHHmm."""
    start_minute = F.floor(F.substring(minute_bucket, 15, 2).cast("int") / 15) * 15
    return F.concat(
        format_compact_timestamp(minute_bucket).substr(1, 10),
        F.lpad(start_minute.cast("string"), 2, "0"),
    )


def prune_partitions(
    df: DataFrame, window: tuple[datetime, datetime], dt_slack_days: int | None = None
) -> DataFrame:
    """Prune partitions outside the window by quarter-hour, and by `dt` if a `dt_slack_days` tolerance is given."""
    if QUARTER_HOUR_PARTITION in df.columns:
        time_bounds = format_compact_timestamp(
            bin_start(wall_clock(window[0]), 15)
        ), format_compact_timestamp(wall_clock(window[1]))
        df = df.filter(
            F.col(QUARTER_HOUR_PARTITION)
            .cast("long")
            .between(*(bound.substr(1, 12).cast("long") for bound in time_bounds))
        )
    if dt_slack_days is not None and "dt" in df.columns:
        date_bounds = F.date_sub(wall_clock(window[0]), dt_slack_days), F.date_add(
            wall_clock(window[1]), dt_slack_days
        )
        df = df.filter(F.col("dt").try_cast("date").between(*date_bounds))
    return df


def _read_parts(
    spark: SparkSession,
    path: str,
    prune: Callable[[DataFrame], DataFrame] = lambda df: df,
    only: list[str] | None = None,
) -> list[DataFrame]:
    """Read a Parquet table as one DataFrame, or CSV files as one string-typed DataFrame per distinct header.

    Spark would apply one file's header to all files by position, so the files are grouped by header first.

    Args:
        prune: Optional function that filters on partition columns.
        only: URIs of the files to read. Defaults to all files.
    """

    def load(reader: DataFrameReader, uris: list[str] | None = only) -> DataFrame:
        return prune(
            reader.load([*map(files.path_of, uris)], basePath=path)
            if uris
            else reader.load(path)
        )

    file_format = detect_format(spark, path)
    if file_format is None:
        raise FileNotFoundError(f"No data files at {path}")
    if only == []:
        return []
    if file_format is PARQUET or files.is_file(spark, path):
        return [load(file_format.reader(spark))]
    lines = load(spark.read.format("text")).filter(
        (F.col("_metadata.file_block_start") == 0) & (F.trim("value") != "")
    )
    numbered_lines = lines.select(
        "_metadata.file_path", "value", F.monotonically_increasing_id().alias("line")
    )
    headers = numbered_lines.groupBy("file_path").agg(
        F.min_by("value", "line").alias("header")
    )
    # Safe to collect: Spark's file index already holds these paths on the driver.
    files_by_header = (
        headers.groupBy("header").agg(F.collect_list("file_path")).collect()
    )
    if len(files_by_header) == 1:
        return [load(_csv_reader(spark, files_by_header[0]["header"]))]
    return [load(_csv_reader(spark, header), uris) for header, uris in files_by_header]


def _csv_reader(spark: SparkSession, header: str) -> DataFrameReader:
    """Build a reader for CSV files with the given header. Duplicate column names resolve to the first occurrence."""
    names = next(csv.reader([header.lower()]))
    unique_names = (
        name if name and name not in names[:index] else f"_c{index}"
        for index, name in enumerate(names)
    )
    return EXTERNAL_CSV.reader(spark).schema(
        struct_type(**dict.fromkeys(unique_names, TEXT))
    )


def _union_parts(spark: SparkSession, dfs: list[DataFrame], schema: str) -> DataFrame:
    return reduce(
        DataFrame.union,
        (conform_to_schema(df, schema) for df in dfs or [spark.range(0)]),
    )


def list_road_list_versions(spark: SparkSession, path: str) -> dict[str, str]:
    """Map effective timestamps to paths, oldest first, if `path` is a directory of versions named yyyyMMddHHmmss."""
    names = () if files.is_file(spark, path) else sorted(files.list_names(spark, path))
    return {
        name[:14]: f"{path}/{name}"
        for name in names
        if re.fullmatch(r"\d{14}(\.csv|\.parquet)?", name)
    }


def read_road_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the road list as raw strings, with each row's position in the file as `line_no`.

    Missing columns are null, and a missing list yields an empty DataFrame. Blank CSV fields become empty strings.
    A list split across several files must include its own `line_no`, since files have no defined order.
    """
    file_format = detect_format(spark, path)
    if file_format is None:
        log.warning("No road list at %s", path)
        return conform_to_schema(spark.range(0), ROAD_LIST_SCHEMA)
    df = file_format.reader(spark).load(path)
    if file_format is not PARQUET:
        df = df.fillna("")
    if "line_no" not in df.columns:
        if file_format is PARQUET or len(df.inputFiles()) > 1:
            raise ValueError(
                f"The road list at {path} is not a single CSV file, so it needs a line_no column"
            )
        df = df.withColumn("line_no", F.monotonically_increasing_id() + 1)
    return conform_to_schema(df, ROAD_LIST_SCHEMA)


def read_history(
    spark: SparkSession,
    path: str,
    window: tuple[datetime, datetime] | None = None,
    dt_slack_days: int | None = None,
) -> DataFrame:
    """Read the minute history from day-partitioned CSV or a Parquet table, leaving speeds and times as strings.

    Columns are resolved by name in each file, and missing optional columns are null. A missing directory, or files
    that lack a required column, log a warning and contribute no rows.

    Args:
        window: Time range used to prune quarter-hour partitions and skip out-of-range files indexed by
            `index_history`. The result may still contain rows outside this range.
        dt_slack_days: Known maximum difference between `dt` and the event date. If set, day partitions outside the
            window are also pruned.
    """

    def has_required_columns(df: DataFrame) -> bool:
        if missing_columns := [
            name for name in HISTORY_REQUIRED_COLUMNS if name not in df.columns
        ]:
            log.warning(
                "Files of the history at %s lack the required columns %s",
                path,
                missing_columns,
            )
        return not missing_columns

    def prune(df: DataFrame) -> DataFrame:
        return prune_partitions(df, window, dt_slack_days) if window else df

    try:
        dfs = _read_parts(
            spark,
            path,
            prune,
            spans.files_within(spark, path, window) if window else None,
        )
    except FileNotFoundError:
        log.warning("No history at %s", path)
        dfs = []
    return _union_parts(spark, list(filter(has_required_columns, dfs)), HISTORY_SCHEMA)


def index_history(spark: SparkSession, history: str) -> None:
    """Index the min and max timestamp of each new or modified history file to enable data skipping.

    Intended for directories written by external systems, where `dt` may be wrong. Only new or modified files are
    read, and the index is stored in the `_index` subdirectory.
    """
    if files.is_file(spark, history):
        raise ValueError(
            f"The history at {history} is a single file, and needs no index"
        )
    unindexed_files = spans.find_unindexed_files(spark, history)
    timestamp_dfs = [
        df.select(
            "_metadata.file_path",
            parse_minute(F.col("minute_bucket").cast("string")).alias("ts"),
        )
        for df in _read_parts(
            spark, history, only=spans.collect_file_uris(unindexed_files)
        )
        if "minute_bucket" in df.columns
    ]
    if timestamp_dfs:
        spans.index_files(
            history, unindexed_files, reduce(DataFrame.union, timestamp_dfs)
        )


def read_forecasts(spark: SparkSession, path: str) -> DataFrame:
    """Read issued forecasts from the CSV directory that forecast runs append to, or from a Parquet table."""
    return _union_parts(spark, _read_parts(spark, path), FORECAST_SCHEMA)


def read_calendar(spark: SparkSession, path: str) -> DataFrame:
    """Read the working-day calendar, one row per date, from CSV or Parquet."""
    return _union_parts(spark, _read_parts(spark, path), CALENDAR_SCHEMA)


def read_documents(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively read each `.json` file as one row with its `path`, `file_name` and full contents as `body`."""
    documents = spark.read.text(
        directory, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    path = F.col("_metadata.file_path")
    # The file name is URI-encoded, so `+` is literal. Escape it, or `url_decode` would turn it into a space.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return documents.select(
        path.alias("path"), file_name.alias("file_name"), F.col("value").alias("body")
    )

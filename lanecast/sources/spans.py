"""A data-skipping index of the min and max timestamp of each file in a folder.

An entry is valid only while the file's size and modification time match. New or modified files are always read until
they are reindexed, so a stale index slows reads but never drops rows.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.functions.clock import wall_clock
from lanecast.sources import files

_FILE_KEY = ["file_path", "file_size", "file_modification_time"]
_SPAN_INDEX_SCHEMA = """file_path string, file_size bigint, file_modification_time timestamp, first_ts timestamp_ntz,
    last_ts timestamp_ntz"""


def find_unindexed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files that are missing from the index or have changed since they were indexed."""
    files_df = _list_files(spark, folder)
    return (
        files_df.join(_read_index(spark, folder), _FILE_KEY, "left_anti")
        if files.exists(spark, _index_path(folder))
        else files_df
    )


def index_files(folder: str, files_df: DataFrame, timestamps_df: DataFrame) -> None:
    """Append index entries for files from `find_unindexed_files`, using the min and max `ts` per `file_path`."""
    spans_df = timestamps_df.groupBy("file_path").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    files_df.join(spans_df, "file_path", "left").hint("rebalance").write.parquet(
        _index_path(folder), mode="append"
    )


def files_within(
    spark: SparkSession, folder: str, time_range: tuple[datetime, datetime]
) -> list[str] | None:
    """Return the files that may overlap the inclusive time range, or None if there is no index."""
    if files.is_file(spark, folder) or not files.exists(spark, _index_path(folder)):
        return None
    start, end = map(wall_clock, time_range)
    can_skip = (
        F.isnull("first_ts") | (F.col("last_ts") < start) | (F.col("first_ts") > end)
    )
    return collect_file_uris(
        _list_files(spark, folder).join(
            _read_index(spark, folder).filter(can_skip), _FILE_KEY, "left_anti"
        )
    )


def collect_file_uris(files_df: DataFrame) -> list[str]:
    """Collect the file URIs to the driver. This is safe because Spark already holds its file listing there."""
    return [uri for (uri,) in files_df.select("file_path").collect()]


def _index_path(folder: str) -> str:
    return f"{folder}/_index/spans"


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SPAN_INDEX_SCHEMA).parquet(_index_path(folder))


def _list_files(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .load(folder)
        .select(*(f"_metadata.{name}" for name in _FILE_KEY))
    )

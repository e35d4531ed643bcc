"""Check that the streaming sink directories exist and contain data."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.functions.clock import parse_time
from lanecast.sources import layouts
from lanecast.sources.tables import StoredTable

PASSED, FAILED, WARNED = 0, 1, 2


def audit_sinks(
    spark: SparkSession, traffic_detail: str, weather_detail: str, avg_speed: str
) -> DataFrame:
    """Return file count, row count and latest timestamp per sink and date. An empty sink gets one `empty` row."""
    sinks = {
        "traffic_detail": (layouts.traffic_detail(traffic_detail), "collect_time"),
        "weather_detail": (layouts.weather_detail(weather_detail), "collect_time"),
        "avg_speed": (layouts.live_minutes(avg_speed), "minute_bucket"),
    }
    metadata_df = reduce(
        DataFrame.unionByName,
        (_read_sink_metadata(spark, name, *sink) for name, sink in sinks.items()),
    )
    daily_stats_df = metadata_df.groupBy("sink", "dt").agg(
        F.lit("ok").alias("status"),
        F.count_distinct("file").alias("file_count"),
        F.count("*").alias("row_count"),
        F.max("time").alias("last_time"),
    )
    sinks_df = spark.range(1).select(F.explode(F.lit(list(sinks))).alias("sink"))
    return sinks_df.join(daily_stats_df, "sink", "left").fillna(
        {"status": "empty", "file_count": 0, "row_count": 0}
    )


def _read_sink_metadata(
    spark: SparkSession, name: str, table: StoredTable, time_col: str
) -> DataFrame:
    return table.read(spark).select(
        F.lit(name).alias("sink"),
        "dt",
        F.input_file_name().alias("file"),
        parse_time(time_col).alias("time"),
    )


def exit_code(statuses: Collection[str], strict: bool = True) -> int:
    """Return 0 if every audited sink contains data, otherwise 1 (2 when not strict)."""
    if "empty" not in statuses:
        return PASSED
    return FAILED if strict else WARNED

"""Ingest a topic's events into a date-partitioned detail table. These jobs are stateless and need no shuffle."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanecast.operators.events import parse_events
from lanecast.sources import layouts
from lanecast.sources.schemas import TRAFFIC_EVENT_SCHEMA, WEATHER_EVENT_SCHEMA
from lanecast.sources.tables import StoredTable
from lanecast.sources.topics import Topic
from lanecast.streaming.runner import BatchReport, StreamRun, run_streams


def land_traffic(
    spark: SparkSession, topic: Topic, output: str, run: StreamRun
) -> list[BatchReport]:
    """Append traffic events with non-null `road_name`, `collect_time` and `dt` to a Parquet table."""
    return _run_detail_stream(
        spark,
        topic,
        TRAFFIC_EVENT_SCHEMA,
        "road_name",
        layouts.traffic_detail(output),
        run,
    )


def land_weather(
    spark: SparkSession, topic: Topic, output: str, run: StreamRun
) -> list[BatchReport]:
    """Append weather events with non-null `city`, `collect_time` and `dt` to headerless CSV files."""
    return _run_detail_stream(
        spark, topic, WEATHER_EVENT_SCHEMA, "city", layouts.weather_detail(output), run
    )


def _run_detail_stream(
    spark: SparkSession,
    topic: Topic,
    schema: StructType,
    required_col: str,
    table: StoredTable,
    run: StreamRun,
) -> list[BatchReport]:
    events_df = parse_events(topic.stream(spark), schema, table.columns).dropna(
        subset=[required_col, "collect_time", "dt"]
    )
    return run_streams(
        spark,
        run,
        detail=table.stream_writer(
            events_df.observe("landing", F.count("*").alias("landed"))
        ),
    )

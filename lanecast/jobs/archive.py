"""Archive raw responses and quarantine rejected messages for inspection and replay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.functions.clock import format_date
from lanecast.operators.events import rejects
from lanecast.operators.responses import (
    build_archive_entries,
    documents_to_archive_entries,
)
from lanecast.sources import layouts
from lanecast.sources.inputs import read_documents, read_road_list
from lanecast.sources.schemas import LANDED_TRAFFIC_SCHEMA, LANDED_WEATHER_SCHEMA
from lanecast.sources.tables import MergeFunction
from lanecast.sources.topics import Topic


def _insert_only_merge(*key_cols: str) -> MergeFunction:
    return lambda target_df, source_df: target_df.unionByName(
        source_df.join(target_df, list(key_cols), "left_anti")
    )


def archive_responses(
    spark: SparkSession,
    traffic: str,
    weather: str,
    road_list: str,
    output: str,
    enabled: bool = True,
) -> None:
    """Insert landed responses into the archive, skipping those already archived.

    Response bodies are stored as table rows with a filename column rather than as separate files, because filenames
    can collide and one file per API call would create too many small files.
    """
    if enabled:
        entries_df = build_archive_entries(
            spark.read.schema(LANDED_TRAFFIC_SCHEMA).parquet(traffic),
            spark.read.schema(LANDED_WEATHER_SCHEMA).parquet(weather),
            read_road_list(spark, road_list),
        )
        layouts.response_archive(output).upsert(
            entries_df, _insert_only_merge("kind", "response_id")
        )


def archive_files(
    spark: SparkSession, folder: str, road_list: str, output: str
) -> None:
    """Import responses saved as one JSON file per API call into the archive for replay."""
    entries_df = documents_to_archive_entries(
        read_documents(spark, folder), read_road_list(spark, road_list)
    )
    layouts.response_archive(output).upsert(
        entries_df, _insert_only_merge("kind", "response_id")
    )


def archived_responses(spark: SparkSession, archive: str, kind: str) -> DataFrame:
    """Read archived `traffic` or `weather` responses in their original landing schema."""
    landing_schema = {
        "traffic": LANDED_TRAFFIC_SCHEMA,
        "weather": LANDED_WEATHER_SCHEMA,
    }[kind]
    entries_df = (
        layouts.response_archive(archive).read(spark).filter(F.col("kind") == kind)
    )
    return entries_df.select("response_id", "asked_for", "collected_at", "body").toDF(
        *landing_schema.names
    )


def quarantine_messages(spark: SparkSession, topic: Topic, output: str) -> None:
    """Idempotently quarantine retained traffic messages that yield no speed reading, with the rejection reason."""
    rejected_df = rejects(topic.retained(spark)).withColumn(
        "dt", format_date("arrived_at")
    )
    layouts.quarantine(output).upsert(rejected_df, _insert_only_merge("message_id"))

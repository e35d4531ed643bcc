"""Maintenance jobs for the stored minute table: backfill, history compaction and backlog merge."""

from datetime import date

from pyspark.sql import SparkSession

from lanecast.operators.events import readings
from lanecast.operators.history import prune_partitions_before, road_minutes
from lanecast.operators.minutes import (
    deduplicate_minutes,
    has_minute_key,
    merge_minutes,
    minute_averages,
    filter_unmerged_readings,
)
from lanecast.operators.sketches import daily_speed_sketches
from lanecast.sources import layouts
from lanecast.sources.files import cached, checkpoint_to_shared_folder
from lanecast.sources.inputs import read_history
from lanecast.sources.tables import conform_to_schema
from lanecast.sources.topics import Topic


def backfill_minutes(spark: SparkSession, topic: Topic, output: str) -> None:
    """Rebuild the date partitions covered by a topic's retained messages, leaving other partitions unchanged."""
    table = layouts.stored_minutes(output)
    table.replace_partitions(
        conform_to_schema(
            minute_averages(readings(topic.retained(spark)), traced=True), table.schema
        )
    )


def compact_history(
    spark: SparkSession,
    history: str,
    output: str,
    rejected: str,
    since: date | None = None,
) -> None:
    """Write the final value for each road and minute, and quarantine rows without a road or a valid minute.

    If `since` is set, earlier date partitions are neither read nor overwritten.
    """
    history_df = prune_partitions_before(read_history(spark, history), since)
    table = layouts.stored_minutes(output)
    layouts.rejected_history(rejected).replace_partitions(
        history_df.filter(~has_minute_key())
    )
    table.for_arranged_rows().replace_partitions(
        conform_to_schema(deduplicate_minutes(history_df), table.schema)
    )


def merge_backlog(spark: SparkSession, topic: Topic, output: str) -> None:
    """Merge unprocessed messages into their date partitions.

    Each stored minute tracks the messages merged or backfilled into it, so each is counted exactly once even if
    backlogs overlap or a merge is interrupted. Compacting or backfilling a day afterwards overwrites the merged data.
    """
    table = layouts.stored_minutes(output).for_arranged_rows()
    table.recover(spark)
    with cached(readings(topic.retained(spark))) as backlog_df:
        updates_df = checkpoint_to_shared_folder(
            minute_averages(
                filter_unmerged_readings(backlog_df, table.read_beside(backlog_df)),
                traced=True,
            )
        )
    table.upsert(
        updates_df,
        lambda existing_df, new_df: conform_to_schema(
            merge_minutes(existing_df, new_df, arranged=True), table.schema
        ),
    )


def sketch_speeds(
    spark: SparkSession, history: str, output: str, since: date | None = None
) -> None:
    """Write a quantile sketch of each road's speeds for every day in the history.

    If `since` is set, earlier date partitions are not read and their sketches are left unchanged.
    """
    minutes_df = road_minutes(
        prune_partitions_before(read_history(spark, history), since)
    )
    # Prune again so that a minute stored in a later partition cannot overwrite the sketch for its event date.
    layouts.speed_sketches(output).replace_partitions(
        prune_partitions_before(daily_speed_sketches(minutes_df), since)
    )

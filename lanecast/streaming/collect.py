"""Flatten landed API responses and publish them as events.

The landing folder is read as a stream, so the checkpoint tracks which files have been published. The topic's
`batch_limit` caps the number of landed files per micro-batch.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lanecast.functions.clock import format_date, format_compact_timestamp
from lanecast.operators.responses import (
    to_json_payloads,
    is_json_object,
    traffic_events,
    weather_events,
)
from lanecast.sources import layouts
from lanecast.sources.inputs import read_road_list, list_road_list_versions
from lanecast.sources.schemas import (
    LANDED_TRAFFIC_SCHEMA,
    LANDED_WEATHER_SCHEMA,
    TRACED_TRAFFIC_EVENT_SCHEMA,
    TRAFFIC_EVENT_SCHEMA,
    WEATHER_EVENT_SCHEMA,
)
from lanecast.sources.topics import Topic
from lanecast.streaming.replay import replay_tables
from lanecast.streaming.runner import (
    BatchReport,
    StreamRun,
    foreach_batch_writer,
    stateful_append_writer,
    run_streams,
)
from lanecast.streaming.thinning import WEATHER_INTERVAL_SECONDS, thin_batch

_POLLING_ORDER = ["collected_at", "response_id"]


def collect_traffic(
    spark: SparkSession,
    responses: str,
    road_list: str,
    topic: Topic,
    unreadable: str,
    run: StreamRun,
    traced: bool = False,
) -> list[BatchReport]:
    """Publish one message per road section of each traffic response, and quarantine malformed responses.

    The road list is reloaded for every micro-batch. It may also be a folder of versions, each named for its effective
    time (yyyyMMddHHmmss). A response then uses the version in effect when it was collected, however late it is read.
    With `traced`, messages also include the response ID, their position in the response, and the road list version.
    """

    def publish_batch(batch_df: DataFrame, change_id: str) -> None:
        event_dfs = [
            traffic_events(
                responses_df, read_road_list(batch_df.sparkSession, path)
            ).withColumn("edition", F.lit(version))
            for version, path, responses_df in _split_by_road_list_version(
                batch_df, road_list
            )
        ]
        if event_dfs:
            events_df = reduce(DataFrame.unionByName, event_dfs)
            topic.publish(
                to_json_payloads(
                    events_df,
                    TRACED_TRAFFIC_EVENT_SCHEMA if traced else TRAFFIC_EVENT_SCHEMA,
                ),
                change_id,
            )

    (landed_df,) = replay_tables(
        spark,
        run,
        [responses],
        LANDED_TRAFFIC_SCHEMA,
        _POLLING_ORDER,
        topic.batch_limit,
    )
    return run_streams(
        spark,
        run,
        publish=foreach_batch_writer(landed_df, publish_batch),
        unreadable=_quarantine_writer(landed_df, unreadable),
    )


def _split_by_road_list_version(
    responses_df: DataFrame, road_list: str
) -> list[tuple[int, str, DataFrame]]:
    """Return (version number, path, matching responses) for each road list version that the responses use."""
    versions = list_road_list_versions(responses_df.sparkSession, road_list)
    if not versions:
        return [(1, road_list, responses_df)]
    effective_version = F.size(
        F.filter(
            F.lit(list(versions)),
            lambda valid_from: valid_from <= format_compact_timestamp("collected_at"),
        )
    )
    used_versions = {
        version
        for (version,) in responses_df.select(effective_version).distinct().collect()
    }
    numbered_paths = enumerate(versions.values(), start=1)
    return [
        (version, path, responses_df.filter(effective_version == version))
        for version, path in numbered_paths
        if version in used_versions
    ]


def collect_weather(
    spark: SparkSession,
    responses: str,
    kept: str,
    topic: Topic,
    unreadable: str,
    run: StreamRun,
    interval_seconds: int = WEATHER_INTERVAL_SECONDS,
) -> list[BatchReport]:
    """Publish at most one weather response per site and interval, and quarantine malformed responses.

    The table at `kept` records the source response of each published message.
    """

    def downsample_batch(
        batch_df: DataFrame, state_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        sampled_df, state_df = thin_batch(
            batch_df, state_df, "site", "collected_at", _POLLING_ORDER, interval_seconds
        )
        return weather_events(sampled_df), state_df

    def publish_batch(events_df: DataFrame, change_id: str) -> None:
        topic.publish(to_json_payloads(events_df, WEATHER_EVENT_SCHEMA), change_id)

    (landed_df,) = replay_tables(
        spark,
        run,
        [responses],
        LANDED_WEATHER_SCHEMA,
        _POLLING_ORDER,
        topic.batch_limit,
    )
    tables = layouts.sampled_weather_events(kept), layouts.last_kept(
        f"{run.checkpoint}/last_kept"
    )
    writer = stateful_append_writer(
        landed_df.filter(is_json_object("body")),
        *tables,
        downsample_batch,
        publish_batch,
    )
    return run_streams(
        spark, run, publish=writer, unreadable=_quarantine_writer(landed_df, unreadable)
    )


def _quarantine_writer(landed_df: DataFrame, path: str) -> DataStreamWriter:
    malformed_df = landed_df.filter(~is_json_object("body")).withColumn(
        "dt", format_date("collected_at")
    )
    return layouts.unreadable_responses(path).stream_writer(
        malformed_df.observe("faults", F.count("*").alias("unreadable"))
    )

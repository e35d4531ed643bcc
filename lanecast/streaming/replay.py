"""Replay stored rows as a stream in their original arrival order, regardless of file layout."""

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanecast.sources import files
from lanecast.sources.schemas import INT, MESSAGE_SCHEMA
from lanecast.sources.topics import MessageTable, Topic, stream_parquet
from lanecast.streaming.runner import StreamRun


def read_topic_streams(
    spark: SparkSession, run: StreamRun, *topics: Topic
) -> list[DataFrame]:
    """Return one stream per topic. Stored topics with a batch limit are replayed in sync by `replay_tables`."""
    if not all(isinstance(topic, MessageTable) for topic in topics):
        return [topic.stream(spark) for topic in topics]
    batch_limit = min(
        filter(None, (topic.batch_limit for topic in topics)), default=None
    )
    return replay_tables(
        spark,
        run,
        [topic.location for topic in topics],
        MESSAGE_SCHEMA,
        ["arrived_at", "message_id"],
        batch_limit,
    )


def replay_tables(
    spark: SparkSession,
    run: StreamRun,
    paths: Sequence[str],
    schema: StructType,
    order_cols: list[str],
    batch_limit: int | None,
) -> list[DataFrame]:
    """Stream Parquet tables in batches of `batch_limit` files, with rows ordered across batches by `order_cols`.

    Files added since the last run are first range-partitioned into a copy in the checkpoint directory. This is
    unnecessary without a batch limit and impossible for a long-running stream, so in those cases the source files
    are read directly. The first run of a checkpoint determines which mode it uses.
    """
    replay_dir = f"{run.checkpoint}/replay"
    if not files.exists(spark, replay_dir):
        if (
            not batch_limit
            or run.every_seconds is not None
            or any(files.list_names(spark, run.checkpoint))
        ):
            return [stream_parquet(spark, path, schema, batch_limit) for path in paths]
        files.make_folder(spark, replay_dir)
    if run.every_seconds is not None:
        raise ValueError(
            f"The stream at {run.checkpoint} replays a sorted copy, and can only catch up"
        )
    _sort_new_files(spark, paths, schema, order_cols, replay_dir)
    tagged_schema = StructType([*schema]).add("input", INT)
    streams = (
        stream_parquet(
            spark, replay_dir, tagged_schema, batch_limit, recursiveFileLookup="true"
        )
        for _ in paths
    )
    return [
        stream.filter(F.col("input") == index).drop("input")
        for index, stream in enumerate(streams)
    ]


def _sort_new_files(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    order_cols: list[str],
    replay_dir: str,
) -> None:
    """Range-partition unprocessed input files into a new subdirectory of `replay_dir`.

    The subdirectory is named after the cumulative output file count and contains a manifest of its source files.
    """
    existing_dirs = [
        name for name in files.list_names(spark, replay_dir) if name.isdigit()
    ]
    processed_files = {
        file
        for name in existing_dirs
        for file in json.loads(
            files.read_marker(spark, f"{replay_dir}/{name}/_covered")
        )
    }
    new_files = [
        sorted(
            set(spark.read.schema(schema).parquet(path).inputFiles()) - processed_files
        )
        for path in paths
    ]
    inputs = [
        spark.read.schema(schema)
        .parquet(*map(files.path_of, table_files))
        .withColumn("input", F.lit(index))
        for index, table_files in enumerate(new_files)
        if table_files
    ]
    if not inputs:
        return
    staging = files.StagingFolder(spark, replay_dir, "_sorting")
    file_count = max(map(int, existing_dirs), default=0)
    reduce(DataFrame.unionByName, inputs).repartitionByRange(
        max(map(len, new_files)), *order_cols
    ).write.parquet(staging.path)
    # Spark's file source processes files in order of modification time.
    for name in sorted(
        name
        for name in files.list_names(spark, staging.path)
        if name.startswith("part-")
    ):
        file_count += 1
        files.set_modification_time(spark, f"{staging.path}/{name}", file_count)
    files.write_marker(
        spark,
        f"{staging.path}/_covered",
        json.dumps([file for table_files in new_files for file in table_files]),
    )
    staging.publish(f"{replay_dir}/{file_count}")

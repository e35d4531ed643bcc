"""Deduplicate messages that a producer sent more than once."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanecast.functions.clock import MICROS_PER_SECOND, epoch_micros, format_date
from lanecast.sources import layouts
from lanecast.sources.topics import Topic
from lanecast.streaming.replay import read_topic_streams
from lanecast.streaming.runner import (
    BatchReport,
    StreamRun,
    stateful_append_writer,
    run_streams,
)


def drop_resends(
    spark: SparkSession,
    topic: Topic,
    output: str,
    run: StreamRun,
    interval_seconds: int = 600,
    disorder_seconds: int = 60,
) -> list[BatchReport]:
    """Copy a topic to a message table, dropping payloads already seen within `interval_seconds`.

    Every occurrence resets the interval, even if it is dropped. Messages are emitted in the micro-batch they arrive
    in. State holds only each payload's hash and last arrival time, and expires after the interval plus
    `disorder_seconds`, the allowed time skew between the topic's partitions.
    """
    interval_micros = interval_seconds * MICROS_PER_SECOND
    disorder_micros = disorder_seconds * MICROS_PER_SECOND

    def deduplicate_batch(
        batch_df: DataFrame, state_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        hashed_df = batch_df.withColumns(
            {
                "digest": F.unhex(F.sha2("payload", 256)),
                "last": epoch_micros("arrived_at"),
            }
        )
        # Only the first occurrence in each interval-sized bucket can be kept, so pre-aggregate to shrink hot keys early.
        buckets_df = hashed_df.groupBy(
            "digest", F.floor(F.col("last") / max(interval_micros, 1))
        ).agg(
            F.min(F.struct("arrived_at", "message_id", "payload")).alias("first"),
            F.max("last").alias("last"),
        )
        preceding_window = (
            Window.partitionBy("digest")
            .orderBy("first.arrived_at")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_micros = epoch_micros("first.arrived_at") - F.max("last").over(
            preceding_window
        )
        gaps_df = buckets_df.unionByName(state_df, allowMissingColumns=True).withColumn(
            "pause", gap_micros
        )
        deduped_df = gaps_df.filter(
            F.isnotnull("first")
            & (F.isnull("pause") | (F.col("pause") > interval_micros))
        ).select("first.*")

        last_seen_df = (
            hashed_df.select(*state_df.columns)
            .union(state_df)
            .groupBy("digest")
            .agg(F.max("last").alias("last"))
        )
        expiry_cutoff = batch_df.agg(
            F.max(epoch_micros("arrived_at")) - interval_micros - disorder_micros
        ).scalar()
        return deduped_df.withColumn(
            "dt", format_date("arrived_at")
        ), last_seen_df.filter(F.col("last") >= expiry_cutoff)

    (messages_df,) = read_topic_streams(spark, run, topic)
    tables = layouts.unique_messages(output), layouts.seen_payloads(
        f"{run.checkpoint}/seen"
    )
    return run_streams(
        spark,
        run,
        dedup=stateful_append_writer(
            messages_df.filter(F.isnotnull("payload")), *tables, deduplicate_batch
        ),
    )

"""Late data, watermark and end-of-input handling for windowed streaming jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.functions.clock import seconds_between, to_event_time
from lanecast.operators.relational import with_columns_evaluated_once
from lanecast.sources import files
from lanecast.sources.tables import StoredTable
from lanecast.sources.topics import Topic
from lanecast.streaming.runner import BatchReport, StreamRun, run_streams

MAX_DELAY_SECONDS = 600

# 9999-01-01 in Unix epoch seconds.
_END_OF_INPUT_EPOCH_SECONDS = 253_370_764_800


def filter_on_time_events(
    events_df: DataFrame,
    max_delay_seconds: int,
    run: StreamRun,
    metric_prefix: str = "",
) -> DataFrame:
    """Keep events that arrived within the allowed delay and add a watermark. Count the rest as `late` or `early`.

    Checking each event against its own arrival time makes results independent of batch boundaries, and prevents a
    future-dated event from advancing the watermark past valid ones.
    """
    delay = seconds_between("collect_ts", "arrived_at")
    metrics = F.count_if(delay > max_delay_seconds).alias(
        f"{metric_prefix}late"
    ), F.count_if(delay < 0).alias(f"{metric_prefix}early")
    on_time_df = events_df.observe(f"{metric_prefix}timeliness", *metrics).filter(
        delay.between(0, max_delay_seconds)
    )
    return with_watermark(on_time_df, "collect_ts", max_delay_seconds, run)


def with_watermark(
    df: DataFrame, time_col: str, max_delay_seconds: int, run: StreamRun
) -> DataFrame:
    """Add `event_time` with a watermark that keeps all rows within the delay and flushes windows when the run closes.

    Spark has no end-of-input signal. Closing a run writes a marker file under the checkpoint path, which is read here
    as a sentinel row with a far-future timestamp. The sentinel advances the watermark and is then filtered out.
    """
    spark = df.sparkSession
    sentinel_ts = F.timestamp_seconds(F.lit(_END_OF_INPUT_EPOCH_SECONDS))
    files.make_folder(spark, _marker_folder(run))
    sentinel_df = spark.readStream.text(_marker_folder(run)).select(
        sentinel_ts.alias("event_time")
    )
    combined_df = df.withColumn("event_time", to_event_time(time_col)).unionByName(
        sentinel_df, allowMissingColumns=True
    )
    watermarked_df = combined_df.withWatermark(
        "event_time", f"{max_delay_seconds + 1} seconds"
    ).filter(F.col("event_time") < sentinel_ts)
    # Prevent downstream filters, explicit or inferred from a join, from being pushed below the watermark. They would
    # drop the sentinel and other rows needed to advance it.
    return with_columns_evaluated_once(
        watermarked_df, **{name: F.col(name) for name in df.columns}
    )


def append_closed_windows(
    df: DataFrame, table: StoredTable, run: StreamRun, *topics: Topic
) -> list[BatchReport]:
    """Append the closed windows of a stream over `topics` to a table, exactly once. Requires `with_watermark`."""
    spark = df.sparkSession
    marker_path = f"{_marker_folder(run)}/closed"
    writer, reports = table.stream_writer(df), []
    if files.exists(spark, marker_path):
        if not run.close:
            raise ValueError(
                f"The stream at {run.checkpoint} was closed and would drop all new messages as late"
            )
    elif run.close:
        # Drain rate-limited topics first: the marker may share a batch with the last messages but must not precede them.
        if any(topic.batch_limit for topic in topics):
            reports = run_streams(spark, run, windows=writer)
        files.write_marker(spark, marker_path, "closed")
    return reports + run_streams(spark, run, windows=writer)


def detect_gap_boundaries(
    df: DataFrame, key_col: str, time_col: str, gap_threshold_seconds: int
) -> DataFrame:
    """Return the last timestamp `before` and the first `after` each gap longer than the threshold, per key.

    The input must come from `with_watermark`. The two boundaries of a long gap are emitted in separate rows, each with
    the other column null, so the gap is reported while it is still ongoing.

    A gap cannot fit inside a bucket the size of the threshold, so it is enough to compare each bucket's first row with
    the previous bucket's last. A standard sliding-window aggregation can do this, with partial aggregation before the
    shuffle and state that is evicted when the window closes.
    """
    bucket_seconds = gap_threshold_seconds
    windowed_df = df.select(
        "*",
        F.window(
            "event_time", f"{2 * bucket_seconds} seconds", f"{bucket_seconds} seconds"
        ),
    )
    in_second_bucket = (
        F.unix_seconds("event_time") >= F.unix_seconds("window.start") + bucket_seconds
    )
    boundaries_df = windowed_df.groupBy(key_col, "window").agg(
        F.max(F.when(~in_second_bucket, F.col(time_col))).alias("before"),
        F.min(F.when(in_second_bucket, F.col(time_col))).alias("after"),
    )
    return boundaries_df.filter(
        F.coalesce(seconds_between("before", "after") > bucket_seconds, F.lit(True))
    ).drop("window")


def _marker_folder(run: StreamRun) -> str:
    return f"{run.checkpoint}/end_of_input"

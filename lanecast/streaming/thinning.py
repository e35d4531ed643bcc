"""Downsample a stream to at most one event per key and interval."""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanecast.functions.clock import MICROS_PER_SECOND, epoch_micros, format_date
from lanecast.operators.events import timed_events
from lanecast.operators.relational import join_lookup
from lanecast.session import shuffle_partitions
from lanecast.sources import layouts
from lanecast.sources.files import checkpoint_to_shared_folder
from lanecast.sources.schemas import TIME, WEATHER_EVENT_SCHEMA
from lanecast.sources.topics import Topic
from lanecast.streaming.replay import read_topic_streams
from lanecast.streaming.runner import (
    BatchReport,
    StreamRun,
    stateful_append_writer,
    run_streams,
)

WEATHER_INTERVAL_SECONDS = 600

# Each bucket is loaded fully into memory, so limit it to a fraction of a shuffle partition.
_BUCKETS_PER_TASK = 8
_INTERVALS_PER_BLOCK = 72


def _make_running_max_filter(
    key_col: str, time_col: str, order_cols: Sequence[str]
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Return a function that sorts by `order_cols` and keeps rows that set a new maximum `time_col` for their key."""

    def filter_running_max(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(list(order_cols), ignore_index=True)
        return pdf[
            pdf[time_col] == pdf.groupby(key_col)[time_col].cummax()
        ].drop_duplicates([key_col, time_col])

    return filter_running_max


def select_candidates(
    df: DataFrame, key_col: str, time_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Return a batch's downsampling candidates, with at most one row per key and timestamp even for hot keys.

    A row qualifies only if its timestamp exceeds those of all earlier rows for its key, so any subset can be filtered
    independently. The filter runs map-side, then again in hash buckets that spread a key's timestamps over all tasks.
    """
    filter_running_max = _make_running_max_filter(key_col, time_col, order_cols)
    num_buckets = _BUCKETS_PER_TASK * shuffle_partitions(df.sparkSession)
    prefiltered = df.mapInPandas(
        lambda chunks: map(filter_running_max, chunks), df.schema
    )
    return prefiltered.groupBy(
        F.pmod(F.xxhash64(key_col, time_col), F.lit(num_buckets))
    ).applyInPandas(filter_running_max, df.schema)


def _drop_overtaken_rows(
    df: DataFrame, key_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Drop out-of-order rows that sort after a row with the same key in a later time `block`."""
    sort_key = F.struct(*order_cols)
    latest_first = Window.partitionBy(key_col).orderBy(F.desc("block"))
    blocks = df.groupBy(key_col, "block").agg(F.min(sort_key).alias("first"))
    blocks = blocks.withColumn(
        "first",
        F.min("first").over(latest_first.rowsBetween(Window.unboundedPreceding, -1)),
    )
    return (
        df.join(blocks, [key_col, "block"])
        .where(F.isnull("first") | (sort_key <= F.col("first")))
        .drop("first")
    )


def _select_spaced_ranges(
    starts: np.ndarray, ends: np.ndarray, interval: int
) -> list[int]:
    """Greedily select sorted ranges separated by at least `interval`, starting with the first. Return their indices."""
    index, selected_indices = 0, []
    while index < len(starts):
        selected_indices.append(index)
        index = starts.searchsorted(ends[index] + interval)
    return selected_indices


def _select_spaced_rows(
    df: DataFrame, key_col: str, time_col: str, order_cols: Sequence[str], interval: int
) -> DataFrame:
    """Select candidates at least `interval` apart, parallelising the sequential selection over time blocks.

    A block's first selected row (its `entry`) must be in its first interval or be the next row after it. Each block
    computes its last selected row (its `exit`) for every possible entry. A sequential pass over these pairs finds the
    actual entries, and each block then selects its rows starting from its entry.
    """
    filter_running_max = _make_running_max_filter(key_col, time_col, order_cols)

    def compute_block_ranges(block: pd.DataFrame) -> pd.DataFrame:
        block = filter_running_max(block)
        times = block[time_col].to_numpy()
        next_indices = times.searchsorted(times + interval)
        exit_indices = np.arange(min(next_indices[0] + 1, len(times)))
        while (has_next := next_indices[exit_indices] < len(times)).any():
            exit_indices[has_next] = next_indices[exit_indices[has_next]]
        return (
            block[[key_col, "block"]]
            .head(len(exit_indices))
            .assign(entry=times[: len(exit_indices)], exit=times[exit_indices])
        )

    def select_block_ranges(ranges: pd.DataFrame) -> pd.DataFrame:
        ranges = ranges.sort_values("entry")
        return ranges.iloc[
            _select_spaced_ranges(
                ranges["entry"].to_numpy(), ranges["exit"].to_numpy(), interval
            )
        ]

    def downsample_block(block: pd.DataFrame) -> pd.DataFrame:
        block = filter_running_max(block)
        return block.iloc[
            _select_spaced_ranges(
                block[time_col].to_numpy(), block[time_col].to_numpy(), interval
            )
        ]

    df = checkpoint_to_shared_folder(
        df.withColumn(
            "block", F.floor(F.col(time_col) / (_INTERVALS_PER_BLOCK * interval))
        )
    )
    df = _drop_overtaken_rows(df, key_col, order_cols)
    range_schema = df.select(
        key_col, "block", F.col(time_col).alias("entry"), F.col(time_col).alias("exit")
    ).schema
    candidate_ranges = df.groupBy(key_col, "block").applyInPandas(
        compute_block_ranges, range_schema
    )
    selected_ranges = candidate_ranges.groupBy(key_col).applyInPandas(
        select_block_ranges, range_schema
    )
    eligible = (
        df.join(selected_ranges, [key_col, "block"])
        .where(F.col(time_col) >= F.col("entry"))
        .select(df.columns)
    )
    return eligible.groupBy(key_col, "block").applyInPandas(downsample_block, df.schema)


def thin_batch(
    batch: DataFrame,
    state: DataFrame,
    key_col: str,
    time_col: str,
    order_cols: Sequence[str],
    interval_seconds: int,
) -> tuple[DataFrame, DataFrame]:
    """Downsample a batch, keeping each key's first row and every row at least one interval after the last kept one.

    Rows are processed in `order_cols` order. Selection uses only timestamps and IDs, and the full rows are then
    retrieved from the batch with a semi-join.

    Returns:
        The selected rows and the updated state (the `last_kept` timestamp in microseconds for each `key`).
    """
    # Pass timestamps to pandas as integers, since pandas timestamps cover only the years 1677 to 2262.
    timestamp_cols = {field.name for field in batch.schema if field.dataType == TIME}
    projection = {
        name: epoch_micros(name) if name in timestamp_cols else F.col(name)
        for name in (key_col, time_col, *order_cols)
    }
    selected = batch.select(*(expr.alias(name) for name, expr in projection.items()))
    if (interval := interval_seconds * MICROS_PER_SECOND) > 0:
        candidates = join_lookup(
            select_candidates(selected, key_col, time_col, order_cols),
            state.withColumnRenamed("key", key_col),
            key_col,
        )
        eligible = candidates.where(
            F.isnull("last_kept") | (F.col(time_col) >= F.col("last_kept") + interval)
        ).select(*projection)
        selected = checkpoint_to_shared_folder(
            _select_spaced_rows(eligible, key_col, time_col, order_cols, interval)
        )
        selected_keys = selected.select(
            *(F.col(name).alias(f"kept_{name}") for name in projection)
        )
        batch = batch.join(
            selected_keys,
            [expr == F.col(f"kept_{name}") for name, expr in projection.items()],
            "left_semi",
        )
        batch = batch.dropDuplicates(list(projection))
    return batch, state.union(selected.select(key_col, time_col)).groupBy("key").agg(
        F.max("last_kept").alias("last_kept")
    )


def thin_weather(
    spark: SparkSession,
    topic: Topic,
    output: str,
    run: StreamRun,
    interval_seconds: int = WEATHER_INTERVAL_SECONDS,
) -> list[BatchReport]:
    """Append at most one weather event per city and interval, ignoring events timestamped after their arrival."""

    def downsample(batch: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
        order_cols = ["arrived_at", "message_id"]
        downsampled, state = thin_batch(
            batch, state, "city", "collect_ts", order_cols, interval_seconds
        )
        return downsampled.withColumn("dt", format_date("collect_ts")), state

    (messages,) = read_topic_streams(spark, run, topic)
    events = timed_events(
        messages,
        WEATHER_EVENT_SCHEMA,
        ["city", "weather_text", "temperature", "precipitation_1h"],
    )
    valid_events = events.where(
        F.isnotnull("city") & (F.col("collect_ts") <= F.col("arrived_at"))
    )
    tables = layouts.downsampled_weather(output), layouts.last_kept(
        f"{run.checkpoint}/last_kept"
    )
    return run_streams(
        spark, run, thinning=stateful_append_writer(valid_events, *tables, downsample)
    )

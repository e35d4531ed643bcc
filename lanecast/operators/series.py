"""Resample speed history into regular, gap-filled time series.

A *series DataFrame* has one row per road, run time and granularity, with the bins in array columns. History is first
aggregated to one row per road and minute, so a series holds at most `history_days` x 1,440 + 1 values (240 kB for 21
days) regardless of the road's row count. After one shuffle by road, lags are array lookups, and gap filling,
baselines, models and forecasts need no further shuffle or self-join. Binning and gap filling process every bin of
every road, so they run on Arrow batches: Spark interprets array expressions element by element.

Columns of a series DataFrame:

    road_id, run_time, granularity   series key
    bin_minutes, day_bins, steps     bin width, bins per day, and forecast horizon in bins
    first_ts, last_ts, samples       start times of the first and last bins, and the bin count including gaps
    run_offset                       offset of the run time's bin from the first bin
    observed                         offset, speed and minute count of each bin that has a speed
    missing_rate                     fraction of bins without a speed
    road_name, history_free_flow     the road's earliest name and latest free-flow speed in the history
"""

from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timedelta
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lanecast.functions.clock import (
    MINUTES_PER_DAY,
    epoch_minute,
    from_epoch_minute,
    add_minutes,
    wall_clock,
)
from lanecast.functions.columns import ColumnOrName, as_column, lookup
from lanecast.functions.numeric import clip
from lanecast.models import grids
from lanecast.operators.history import (
    filter_time_range,
    prune_date_partitions,
    parse_history_between,
)
from lanecast.operators.relational import MAX_TASK_ROWS
from lanecast.session import shuffle_partitions
from lanecast.settings import ForecastSettings

SERIES_KEY = ("road_id", "run_time", "granularity")

# Array columns of a gap-filled series whose size grows with the series length.
BIN_ARRAYS = ("observed", "speeds")

# Fallback standard deviation for when there are too few values to compute one.
DEFAULT_SPEED_STDDEV = 5.0

# Gap filling can expand two observations into weeks of bins, so output batches are split at about this many bins.
_BINS_PER_BATCH = 500_000

# Pre-aggregation adds a second shuffle, so up to this many rows per minute are cheaper to shuffle directly by road.
_DIRECT_ROWS_PER_MINUTE = 2
# Busy roads (hot keys) are listed in an `isin` filter. Above this limit, all roads are pre-aggregated instead.
_MAX_BUSY_ROADS = 1000

_PACKED_SERIES_SCHEMA = """road_id string, first_bin bigint, samples bigint,
    observed array<struct<offset: int, speed: double, minutes: int>>, road_name string, free_flow_speed double,
    run int, bin_minutes int"""


def bins_in_days(days: int) -> Column:
    """Return the number of bins in `days` days at the series' granularity."""
    return F.col("day_bins") if days == 1 else F.col("day_bins") * days


def bin_time(offset: Column) -> Column:
    """Return the start time of the bin at `offset` in a series."""
    return add_minutes("first_ts", offset * F.col("bin_minutes"))


def aggregate_to_minutes(rows: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Aggregate parsed history by road and minute. `speed` is the mean clipped speed, or null if there is none."""
    return rows.groupBy("road_id", "ts").agg(
        F.avg(clip("avg_speed", settings.speed_min, settings.speed_max)).alias("speed"),
        F.min("road_name").alias("road_name"),
        F.max("free_flow_speed").alias("free_flow_speed"),
    )


class _ShufflePlan(NamedTuple):
    """The hot-key roads to pre-aggregate by minute, and the partition count for the shuffle by road."""

    busy_roads: list[str]
    tasks: int


def _plan_direct_shuffle(
    history: DataFrame, start: datetime, end: datetime
) -> _ShufflePlan | None:
    """Plan a direct shuffle from per-road row counts in a time range, or return None if it is not worthwhile.

    It only helps when few minutes have multiple rows, and only for Parquet, which can be counted without decoding
    whole rows.
    """
    if {path.rpartition(".")[2] for path in history.inputFiles()} != {"parquet"}:
        return None
    by_road = (
        filter_time_range(history, start, end)
        .where(F.isnotnull("road_id"))
        .groupBy("road_id")
    )
    road_counts = by_road.agg(
        F.count("*").alias("rows"),
        F.approx_count_distinct("minute_bucket", 0.2).alias("minutes"),
    )
    is_hot_key = F.col("rows") > _DIRECT_ROWS_PER_MINUTE * (end - start) / timedelta(
        minutes=1
    )
    totals = road_counts.groupBy(
        F.when(is_hot_key, F.col("road_id")).alias("busy_road")
    ).sum("rows", "minutes")
    # Roads that are not hot keys are summed under a null key, which sorts first.
    counts_by_road = {
        road_id: counts
        for road_id, *counts in totals.orderBy("busy_road").take(_MAX_BUSY_ROADS + 2)
    }
    num_rows, num_minutes = counts_by_road.pop(None, (0, 0))
    if (
        len(counts_by_road) > _MAX_BUSY_ROADS
        or num_rows >= _DIRECT_ROWS_PER_MINUTE * num_minutes
    ):
        return None
    # Scale up the partition count so that each task sorts no more rows than it would after pre-aggregation.
    num_partitions = _DIRECT_ROWS_PER_MINUTE * shuffle_partitions(history.sparkSession)
    return _ShufflePlan(
        list(counts_by_road), max(num_partitions, ceil(num_rows / MAX_TASK_ROWS))
    )


def observed_series(
    history: DataFrame,
    run_times: Sequence[datetime],
    settings: ForecastSettings,
    one_scan: bool = False,
) -> DataFrame:
    """Build the series DataFrame as of each run time. All runs and granularities share the same input rows.

    Pre-aggregating by minute costs an extra shuffle, which only hot-key roads need. Unless `one_scan` is set, these
    are identified by a row count and scanned separately. Other roads are aggregated in the task that bins them.
    """
    window = settings.window(run_times)
    pruned = prune_date_partitions(history, *window, settings.dt_slack_days)
    parsed = parse_history_between(pruned, *window)
    shuffle_plan = None if one_scan else _plan_direct_shuffle(pruned, *window)
    if shuffle_plan is None:
        return pack_series(aggregate_to_minutes(parsed, settings), run_times, settings)
    is_hot_key = F.col("road_id").isin(shuffle_plan.busy_roads)
    pre_aggregated = aggregate_to_minutes(
        parsed.where(is_hot_key), settings
    ).withColumnRenamed("speed", "avg_speed")
    by_road = (
        parsed.where(~is_hot_key)
        .unionByName(pre_aggregated)
        .repartition(shuffle_plan.tasks, "road_id")
    )
    return pack_series(
        aggregate_to_minutes(by_road, settings), run_times, settings, shuffle_plan.tasks
    )


def pack_series(
    minutes: DataFrame,
    run_times: Sequence[datetime],
    settings: ForecastSettings,
    tasks: int | None = None,
) -> DataFrame:
    """Pack `aggregate_to_minutes` output into a series DataFrame, sorting once for all runs and granularities.

    A series spans the bins from the road's first row to its last, even if those rows have a null speed.
    Input that is already partitioned by road into `tasks` partitions is not shuffled again.
    """
    unique_run_times = sorted({run_time.replace(tzinfo=None) for run_time in run_times})

    def to_epoch_minutes(ts: datetime) -> float:
        return (ts - datetime(1970, 1, 1)) / timedelta(minutes=1)

    bin_specs = [
        (
            run_index,
            to_epoch_minutes(settings.history_start(run_time)),
            to_epoch_minutes(run_time),
            granularity.minutes,
        )
        for run_index, run_time in enumerate(unique_run_times)
        for granularity in settings.granularities_at(run_time)
    ]

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for road_batch in grids.rebatch_by_road(batches):
            yield from grids.bin_speeds(road_batch, bin_specs)

    # Rows are small but expensive to process, so set an explicit partition count to stop AQE coalescing by size.
    by_road = minutes.repartition(
        tasks or shuffle_partitions(minutes.sparkSession), "road_id"
    )
    sorted_minutes = by_road.sortWithinPartitions("road_id", "ts")
    run_time_array = F.array(*map(wall_clock, unique_run_times))
    packed = sorted_minutes.mapInArrow(pack_batches, _PACKED_SERIES_SCHEMA).withColumn(
        "run_time", F.get(run_time_array, F.col("run"))
    )
    run_bin = F.floor(epoch_minute("run_time") / F.col("bin_minutes"))
    return packed.select(
        "road_id",
        "run_time",
        "bin_minutes",
        lookup(
            "bin_minutes", {g.minutes: g.name for g in settings.granularities}
        ).alias("granularity"),
        lookup(
            "bin_minutes", {g.minutes: g.steps for g in settings.granularities}
        ).alias("steps"),
        (MINUTES_PER_DAY / F.col("bin_minutes")).cast("int").alias("day_bins"),
        from_epoch_minute(F.col("first_bin") * F.col("bin_minutes")).alias("first_ts"),
        from_epoch_minute(
            (F.col("first_bin") + F.col("samples") - 1) * F.col("bin_minutes")
        ).alias("last_ts"),
        "samples",
        (run_bin - F.col("first_bin")).cast("int").alias("run_offset"),
        "observed",
        ((F.col("samples") - F.size("observed")) / F.col("samples")).alias(
            "missing_rate"
        ),
        F.coalesce("road_name", "road_id").alias("road_name"),
        F.col("free_flow_speed").alias("history_free_flow"),
    )


def _map_segments(
    boundaries_col: str, part: Callable[[Column, Column], Column]
) -> Column:
    """Split a series into segments at the given bins and apply `part(left, right)` to each segment's boundaries.

    `left` is null for the first segment, which may be empty, and `right` is null for the last.
    """
    return F.zip_with(
        F.concat(F.array(F.lit(None)), F.col(boundaries_col)), boundaries_col, part
    )


def _segment_extent(left: Column, right: Column) -> tuple[Column, Column]:
    """Return the `offset` and `length` of the segment between two boundary bins."""
    start = F.coalesce(left["offset"], F.lit(0))
    return start.alias("offset"), (
        F.coalesce(right["offset"], F.col("samples").cast("int")) - start
    ).alias("length")


def _explode_segments(series: DataFrame, parts: Column) -> DataFrame:
    """Explode segments into one row per bin, with its timestamp and its `position` within the segment."""
    exploded = series.select(
        *SERIES_KEY, "first_ts", "bin_minutes", F.inline(parts)
    ).where(F.col("length") > 0)
    exploded = exploded.select(
        "*", F.explode(F.sequence(F.lit(0), F.col("length") - 1)).alias("position")
    )
    return exploded.withColumn("ts", bin_time(F.col("offset") + F.col("position")))


def observed_bins(series: DataFrame) -> DataFrame:
    """Return one row per bin, with a null speed for unobserved bins."""
    segments = _map_segments(
        "observed",
        lambda left, right: F.struct(
            *_segment_extent(left, right), left.alias("first")
        ),
    )
    observation = F.when(F.col("position") == 0, F.col("first"))
    return _explode_segments(series, segments).select(
        *SERIES_KEY,
        "ts",
        observation["speed"].alias("speed"),
        F.coalesce(observation["minutes"], F.lit(0)).alias("observed_minutes"),
    )


def _last_observed_index() -> Column:
    """Return an array with the offset of the latest observed bin at or before each bin."""
    return F.flatten(
        _map_segments(
            "observed",
            lambda left, right: F.array_repeat(
                left["offset"], _segment_extent(left, right)[1]
            ),
        )
    )


def mask_unobserved(values: str) -> Column:
    """Return the per-bin array column `values` with unobserved bins set to null."""
    return F.transform(
        _last_observed_index(),
        lambda last_observed, offset: F.when(
            last_observed == offset, F.get(values, offset)
        ),
    )


class DerivedColumns(NamedTuple):
    """Extra `columns` (as DDL) for a gap-filled series, produced by `compute(speeds, median_speed, *arguments)`."""

    columns: str
    compute: Callable[..., tuple]
    arguments: Sequence[ColumnOrName] = ()


def _with_derived_columns(
    series: DataFrame,
    columns: str,
    derive: Callable[..., tuple],
    arguments: Sequence[ColumnOrName] = (),
    drop: Sequence[str] = (),
) -> DataFrame:
    """Fill the gaps in each series and add the `columns` returned by `derive(speeds, sources, *arguments)`."""
    derived_schema = StructType.fromDDL(columns)
    bins_per_batch = _BINS_PER_BATCH
    passthrough_schema = series.drop(*derived_schema.names, *drop).schema
    arrow_types = {
        i: to_arrow_type(field.dataType)
        for i, field in enumerate(derived_schema)
        if field.name not in drop
    }
    output_schema = StructType(
        [*passthrough_schema, *(derived_schema[i] for i in arrow_types)]
    )
    scalar_cols = {
        f"_argument{i}": as_column(arg)
        for i, arg in enumerate(("samples", "day_bins", *arguments))
    }
    output_names = output_schema.names
    passthrough_names = passthrough_schema.names
    scalar_names = list(scalar_cols)

    def fill_series(
        observed: pa.ListScalar, samples: int, day_bins: int, *values
    ) -> tuple:
        return derive(*grids.filled(observed.values, samples, day_bins), *values)

    def fill_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            split_indices = (
                np.flatnonzero(
                    np.diff(batch["samples"].to_numpy().cumsum() // bins_per_batch)
                )
                + 1
            )
            for start, end in pairwise([0, *split_indices, len(batch)]):
                chunk = batch[start:end]
                results = list(
                    map(
                        fill_series,
                        chunk["observed"],
                        *(chunk[name].to_pylist() for name in scalar_names),
                    )
                )
                derived_arrays = (
                    pa.array([result[i] for result in results], arrow_type)
                    for i, arrow_type in arrow_types.items()
                )
                yield pa.record_batch(
                    [*(chunk[name] for name in passthrough_names), *derived_arrays],
                    output_names,
                )

    return (
        series.drop(*derived_schema.names)
        .withColumns(scalar_cols)
        .mapInArrow(fill_batches, output_schema)
    )


def filled_bins(series: DataFrame) -> DataFrame:
    """Return one row per bin with its gap-filled `speed` and the fill method as `fill_source`."""
    filled = _with_derived_columns(
        series,
        "speeds array<double>, sources array<tinyint>",
        lambda *args: args,
        drop=["observed"],
    )
    source_name = F.get(
        F.lit(list(grids.FILL_SOURCES)), F.col("fill_source").cast("int")
    )
    return explode_bins(filled, speed="speeds", fill_source="sources").withColumn(
        "fill_source", source_name
    )


def fill_gaps(
    series: DataFrame, extra: DerivedColumns | None = None, drop: Sequence[str] = ()
) -> DataFrame:
    """Add the `speeds` array, filled as in `filled_bins`, plus `median_speed`, `p90_speed` and `squared_deviation`.

    Args:
        extra: Additional columns to compute from the filled speeds in the same pass.
        drop: Columns to omit from the result, such as `BIN_ARRAYS`. Spark cannot prune them from `mapInArrow`.
    """
    columns = "speeds array<double>, median_speed double, p90_speed double, squared_deviation double"
    compute_extra, arguments = (
        (extra.compute, extra.arguments) if extra else (lambda *_: (), ())
    )

    def compute_statistics(speeds: np.ndarray, _: np.ndarray, *values) -> tuple:
        median, p90 = grids.quantiles(speeds, 0.5, 0.9)
        return (
            speeds,
            median,
            p90,
            grids.squared_deviation(speeds),
            *compute_extra(speeds, median, *values),
        )

    return _with_derived_columns(
        series,
        f"{columns}, {extra.columns}" if extra else columns,
        compute_statistics,
        arguments,
        drop,
    )


def with_speed_stddev(filled: DataFrame) -> DataFrame:
    """Add `std_speed`, the sample standard deviation of the filled speeds."""
    variance = F.try_divide("squared_deviation", F.col("samples") - 1)
    return filled.withColumn(
        "std_speed", F.coalesce(F.sqrt(variance), F.lit(DEFAULT_SPEED_STDDEV))
    )


def explode_bins(series: DataFrame, **columns: str) -> DataFrame:
    """Explode per-bin array columns into one row per bin, e.g. `explode_bins(series, speed="speeds")`."""
    # `sequence` uses integer arithmetic, whereas adding an interval needs a calendar calculation for every bin.
    timestamps = F.sequence(
        "first_ts", "last_ts", F.expr("INTERVAL '1' MINUTE") * F.col("bin_minutes")
    )
    zipped = F.arrays_zip(
        timestamps.alias("ts"),
        *(F.col(source).alias(name) for name, source in columns.items()),
    )
    return series.select(*SERIES_KEY, F.inline(zipped))

"""Ordered time series operations, partitioned into time blocks so that no single key overloads a task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanecast.functions.clock import epoch_minute, from_epoch_minute
from lanecast.operators.relational import repartition_by_keys

_BLOCK_MINUTES = 360

ContinuationPredicate = Callable[[Column, Column], Column]


def assign_time_blocks(
    df: DataFrame,
    time_col: str,
    lookback_minutes: int,
    block_minutes: int = _BLOCK_MINUTES,
) -> DataFrame:
    """Assign rows to time blocks, duplicating rows near the end of a block into the next one.

    The overlap ensures every row shares a block with all rows up to `lookback_minutes` before it. Adds
    `block_start` (inclusive) and `block_end` (exclusive) as epoch minutes, and an `is_copy` flag.
    """
    width = max(block_minutes, lookback_minutes)
    first_block, last_block = (
        F.floor((epoch_minute(time_col) + offset) / width)
        for offset in (0, lookback_minutes)
    )
    blocked_df = df.select(
        "*", F.posexplode(F.sequence(first_block, last_block)).alias("copy", "block")
    )
    return blocked_df.select(
        *df.columns,
        (F.col("block") * width).alias("block_start"),
        ((F.col("block") + 1) * width).alias("block_end"),
        (F.col("copy") > 0).alias("is_copy"),
    )


def forward_fill_by_minute(
    observations: DataFrame, key: str, time_col: str, lookback_minutes: int
) -> DataFrame:
    """Return the latest observation as of each minute (`ts`) per key, looking back at most `lookback_minutes`.

    This turns an as-of join into an equi-join on key and minute, which avoids skew from hot keys. Observations
    must be unique per key and timestamp.
    """
    minute = epoch_minute(time_col)
    valid_from = minute + (F.col(time_col) > from_epoch_minute(minute)).cast("long")
    superseded_at = F.lead(valid_from).over(
        Window.partitionBy(key, "block_start").orderBy(time_col)
    )
    intervals = assign_time_blocks(
        observations, time_col, lookback_minutes
    ).withColumns(
        {
            "first_minute": F.greatest(valid_from, "block_start"),
            "last_minute": F.least(
                minute + lookback_minutes, superseded_at - 1, F.col("block_end") - 1
            ),
        }
    )
    covered = intervals.filter(F.col("first_minute") <= F.col("last_minute"))
    covered = covered.withColumn(
        "minute", F.explode(F.sequence("first_minute", "last_minute"))
    )
    return covered.select(
        *observations.columns, from_epoch_minute("minute").alias("ts")
    )


def with_previous_value(
    df: DataFrame,
    key: str,
    time_col: str,
    order_by: Sequence[Column | str],
    value: Column,
) -> DataFrame:
    """Add a `previous` column with the lag of `value` per key. `order_by` must start with `time_col`, asc or desc.

    The lag is computed within monthly partitions; only each month's first and last rows are compared across months.
    """
    monthly_window = Window.partitionBy(key, _truncate_to_month(time_col)).orderBy(
        *order_by
    )
    flagged = df.withColumns(
        {
            "previous": F.lag(value).over(monthly_window),
            "opens": F.row_number().over(monthly_window) == 1,
            "closes": F.isnull(F.lead(time_col).over(monthly_window)),
        }
    )
    boundary_window = Window.partitionBy(
        key, F.when(~F.col("opens") & ~F.col("closes"), _truncate_to_month(time_col))
    ).orderBy(*order_by)
    previous = F.when(F.col("opens"), F.lag(value).over(boundary_window)).otherwise(
        F.col("previous")
    )
    return flagged.withColumn("previous", previous).drop("opens", "closes")


def with_cumulative_means(
    blocked_df: DataFrame,
    key: str,
    time_col: str,
    tasks: int | None = None,
    **values: Column,
) -> DataFrame:
    """Add each value's cumulative mean per key to the output of `assign_time_blocks`. Values must not be null.

    Each block is seeded with the totals of the preceding blocks, so no single task needs all of a key's rows.
    """
    block_keys = [key, "block_start"]
    is_copy = F.col("is_copy")
    terms = {**values, "rows": F.lit(1)}
    totals = (
        blocked_df.filter(~is_copy)
        .groupBy(*block_keys)
        .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
    )
    prior_blocks_window = (
        Window.partitionBy(key)
        .orderBy("block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = F.struct(
        *(
            F.zeroifnull(F.sum(name).over(prior_blocks_window)).alias(name)
            for name in terms
        )
    )
    block_window = Window.partitionBy(*block_keys)

    def cumulative_sum(name: str) -> Column:
        overlap_sum = F.sum(F.when(is_copy, terms[name]).otherwise(0)).over(
            block_window
        )
        return (
            F.col("carried")[name]
            - overlap_sum
            + F.sum(terms[name]).over(block_window.orderBy(time_col))
        )

    joined = repartition_by_keys(blocked_df, tasks, *block_keys).join(
        totals.select(*block_keys, prior_totals.alias("carried")), block_keys
    )
    return joined.withColumns(
        {name: cumulative_sum(name) / cumulative_sum("rows") for name in values}
    ).drop("carried")


def find_speed_runs(
    minutes: DataFrame,
    state: Column,
    is_continuation: ContinuationPredicate,
    keep: Column,
) -> DataFrame:
    """Group each road's minutes into maximal runs (gaps and islands) and return those matching `keep`.

    Runs are first computed per day. Only each day's first and last runs are candidates for merging within the
    month, and only each month's first and last runs are candidates for merging across months.

    Args:
        minutes: One `speed` per `road_id` and `ts`.
        state: A per-minute expression passed to `is_continuation`.
        is_continuation: Returns whether two successive minutes, as structs of `ts` and `state`, are in the same run.
        keep: A filter on the output columns: `road_id`, `first_ts`, `last_ts`, `first_state`, `last_state`,
            `observations`, `min_speed` and `speed_sum`.
    """
    runs = minutes.select(
        "road_id",
        F.col("ts").alias("first_ts"),
        F.col("ts").alias("last_ts"),
        state.alias("first_state"),
        state.alias("last_state"),
        F.lit(1).alias("observations"),
        F.col("speed").alias("min_speed"),
        F.col("speed").alias("speed_sum"),
        F.lit(True).alias("opens"),
        F.lit(True).alias("closes"),
    )
    for period in (
        F.col("first_ts").cast("date"),
        _truncate_to_month("first_ts"),
        F.lit("all time"),
    ):
        runs = _merge_boundary_runs(runs, period, is_continuation).filter(
            keep | F.col("opens") | F.col("closes")
        )
    return runs.filter(keep).drop("opens", "closes")


def _truncate_to_month(time_col: str) -> Column:
    return F.trunc(F.col(time_col).cast("date"), "month")


def _merge_boundary_runs(
    runs: DataFrame, period: Column, is_continuation: ContinuationPredicate
) -> DataFrame:
    """Merge runs that continue across sub-period boundaries, and flag the first and last run of each `period`."""
    is_boundary = F.col("opens") | F.col("closes")
    window = Window.partitionBy("road_id", "group").orderBy("first_ts")
    previous_end = F.struct(
        *(F.lag(f"last_{name}").over(window).alias(name) for name in ("ts", "state"))
    )
    current_start = F.struct(
        *(F.col(f"first_{name}").alias(name) for name in ("ts", "state"))
    )
    # Non-boundary runs are already complete, so each gets its own group.
    flagged = runs.withColumn(
        "group", F.struct(period, F.when(~is_boundary, F.col("first_ts")))
    ).withColumns(
        {
            "starts": ~F.coalesce(
                F.col("opens") & is_continuation(previous_end, current_start),
                F.lit(False),
            ),
            "opens": is_boundary & F.isnull(F.lag("first_ts").over(window)),
            "closes": is_boundary & F.isnull(F.lead("first_ts").over(window)),
        }
    )
    numbered = flagged.withColumn(
        "run",
        F.count_if("starts").over(window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    merged = numbered.groupBy("road_id", "group", "run").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.min_by("first_state", "first_ts").alias("first_state"),
        F.max_by("last_state", "last_ts").alias("last_state"),
        F.sum("observations").alias("observations"),
        F.min("min_speed").alias("min_speed"),
        F.sum("speed_sum").alias("speed_sum"),
        F.bool_or("opens").alias("opens"),
        F.bool_or("closes").alias("closes"),
    )
    return merged.drop("group", "run")

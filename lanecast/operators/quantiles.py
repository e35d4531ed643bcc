"""Compute exact quantiles without holding a whole group in memory."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanecast.functions.numeric import interpolate

# A histogram bucket's width is about 1 / _RESOLUTION of the magnitude of its values.
_RESOLUTION = 4096


def _quantile(value: Column, position: Column) -> Column:
    """Return an aggregate for the value at a fractional rank. `through` is the group's inclusive cumulative count."""
    low, high = (
        F.min(F.when(F.col("through") > rank, value))
        for rank in (F.floor(position), F.ceil(position))
    )
    return interpolate(low, high, F.min(position - F.floor(position)))


def summarise_with_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    value: Column,
    *,
    split_groups: bool = True,
    **probabilities: float,
) -> DataFrame:
    """Group by `keys` and compute `aggregates` plus the named exact, linearly interpolated quantiles of `value`.

    Spark's `percentile` collects all values of a group in one task's memory. Here a histogram with logarithmic
    buckets first locates the buckets containing the target ranks, and only their distinct values are sorted.
    Null keys form groups like any other, null values are ignored, and `rows` is scanned twice.

    This suits a few very large groups. For many groups that each fit in a task, disable `split_groups`: each group is
    then fully sorted, spilling to disk if needed, which gives the same result in one scan and at most one shuffle.
    """
    positions = {name: (F.col("total") - 1) * q for name, q in probabilities.items()}

    def build_quantile_aggregates(column: Column) -> list[Column]:
        return [
            _quantile(column, position).alias(name)
            for name, position in positions.items()
        ]

    if not split_groups:
        rank_window = Window.partitionBy(*keys).orderBy(value.asc_nulls_last())
        total = F.count(value).over(
            rank_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        ranked = rows.withColumns(
            {"through": F.row_number().over(rank_window), "total": total}
        )
        return ranked.groupBy(*keys).agg(*aggregates, *build_quantile_aggregates(value))

    group_key = F.struct(*keys).alias("group")
    value_counts = (
        rows.filter(value.isNotNull())
        .groupBy(group_key, value.alias("value"))
        .agg(F.count("*").alias("copies"))
    )
    value_counts = value_counts.withColumn(
        "bucket", F.floor(F.signum("value") * F.log1p(F.abs("value")) * _RESOLUTION)
    )

    group_window = Window.partitionBy("group")
    histogram = value_counts.groupBy("group", "bucket").agg(
        F.sum("copies").alias("size")
    )
    histogram = histogram.withColumns(
        {
            "before": F.sum("size").over(group_window.orderBy("bucket"))
            - F.col("size"),
            "total": F.sum("size").over(group_window),
        }
    )
    ranks = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (F.floor, F.ceil)
    ]
    target_buckets = histogram.filter(
        reduce(
            or_,
            ((rank - F.col("before")).between(0, F.col("size") - 1) for rank in ranks),
        )
    )

    cumulative_count = F.sum("copies").over(
        Window.partitionBy("group", "bucket").orderBy("value")
    )
    ranked = value_counts.join(target_buckets, ["group", "bucket"]).withColumn(
        "through", F.col("before") + cumulative_count
    )

    quantiles = ranked.groupBy("group").agg(*build_quantile_aggregates(F.col("value")))
    summary = rows.groupBy(group_key).agg(*aggregates)
    return summary.join(quantiles, "group", "left").select(
        "group.*", *summary.columns[1:], *probabilities
    )

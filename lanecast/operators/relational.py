"""DataFrame helpers for sizing partitions, handling key skew and avoiding repeated evaluation of costly expressions."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanecast.session import shuffle_partitions

# A task can sort or group this many minute rows in a few hundred MB. Far fewer do not justify the task overhead.
MAX_TASK_ROWS = 1_000_000
_MIN_TASK_ROWS = 20_000


def estimate_partition_count(*inputs: DataFrame) -> int:
    """Estimate how many partitions the inputs need to avoid spilling, regardless of the session's settings.

    Spark sizes partitions by compressed bytes, but a minute row is 10 to 50 times larger in memory. This counts rows
    instead, so pass the inputs untransformed: Parquet can then answer from metadata without reading a column.
    """
    row_count = sum(df.count() for df in inputs)
    default_partitions = min(
        shuffle_partitions(inputs[0].sparkSession), row_count // _MIN_TASK_ROWS + 1
    )
    return max(default_partitions, ceil(row_count / MAX_TASK_ROWS))


def repartition_by_keys(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Repartition into `tasks` partitions by the next step's grouping keys, or defer to Spark if `tasks` is unset."""
    return rows.repartition(tasks, *keys) if tasks else rows


def with_columns_evaluated_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add or replace columns whose expressions must be evaluated exactly once per row.

    Catalyst inlines a projected expression into the filters and lambdas that use it, which would re-parse a JSON
    document for every condition or re-sort an array for every element. It does not inline through a generator, so
    the columns are produced by a single-row generator.
    """
    single_row_array = F.array(
        F.struct(*(column.alias(name) for name, column in columns.items()))
    )
    replaced_columns = ", ".join(name for name in rows.columns if name in columns)
    return rows.select(
        F.expr(f"* EXCEPT ({replaced_columns})" if replaced_columns else "*"),
        F.inline(single_row_array),
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join rows whose join keys may be heavily skewed to a lookup table of any size.

    Spark broadcasts the lookup if it is under `spark.sql.autoBroadcastJoinThreshold`. Above that, adaptive query
    execution splits a hot key across tasks, but only if both sides come directly from a shuffle. A lookup that was
    just grouped by the join key would reuse its partitioning instead, so it is rebalanced first.
    """
    return rows.join(lookup.hint("rebalance"), on, how)


def max_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    rank: Sequence[Column | str],
    *extra_aggregates: Column,
) -> DataFrame:
    """Return the row with the greatest `rank` per key (nulls rank lowest), plus any extra aggregates.

    Unlike a ranking window, partial aggregation keeps only one candidate per key and task before the shuffle.
    """
    non_key_columns = F.struct(*(name for name in rows.columns if name not in keys))
    max_rows = rows.groupBy(*keys).agg(
        F.max_by(non_key_columns, F.struct(*rank)).alias("winner"), *extra_aggregates
    )
    return max_rows.select(*keys, "winner.*", *max_rows.columns[len(keys) + 1 :])


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group by `order`, with their row number in `place`.

    Spark turns the filter into a group limit before the shuffle, so each task sends at most `n` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= n)

"""Null-preserving arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanecast.functions.columns import ColumnOrName, as_column

# Floating-point tolerance, so that rounding errors from summation order do not change comparison results.
EPSILON = 1e-9


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a value is finite, preserving nulls. NaN returns false because Spark orders it above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def clip(value: ColumnOrName, low: float, high: float) -> Column:
    """Clip a value to a range. Unlike `greatest` and `least`, this preserves nulls."""
    value = as_column(value)
    return (
        F.when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )


def share(condition: ColumnOrName) -> Column:
    """Aggregate to the fraction of non-null values that are true, or null if there are no non-null values."""
    return F.avg(as_column(condition).cast("double"))


def interpolate(low: Column, high: Column, fraction: Column) -> Column:
    """Linearly interpolate from `low` to `high` by `fraction`."""
    return low + (high - low) * fraction

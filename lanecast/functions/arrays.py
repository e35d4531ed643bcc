"""Statistics on array columns, evaluated in the JVM.

Several functions reference their argument more than once, so pass a materialized column, not an expensive expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanecast.functions.columns import ColumnOrName, as_column, let
from lanecast.functions.numeric import interpolate


def total(values: ColumnOrName) -> Column:
    """Return the sum of an array, or 0 if it is empty."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def mean(values: ColumnOrName) -> Column:
    """Return the mean of an array, or null if it is empty."""
    return F.try_divide(total(values), F.array_size(values))


def sum_of_squares(values: ColumnOrName, centre: Column | float = 0.0) -> Column:
    """Return the sum of squared deviations from `centre`."""
    if not isinstance(centre, Column) and centre == 0:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x)
    return F.aggregate(
        values, F.lit(0.0), lambda acc, x: acc + (x - centre) * (x - centre)
    )


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the dot product of two arrays of equal length."""
    return total(F.zip_with(left, right, lambda a, b: a * b))


def tail(values: ColumnOrName, count: Column | int) -> Column:
    """Return the last `count` elements, or the whole array if it is shorter."""
    return F.slice(
        values, F.greatest(F.array_size(values) - count + 1, F.lit(1)), count
    )


def drop_first(values: ColumnOrName, count: Column | int = 1) -> Column:
    """Drop the first `count` elements."""
    return F.slice(values, count + 1, F.array_size(values))


def drop_last(values: ColumnOrName, count: Column | int = 1) -> Column:
    """Drop the last `count` elements."""
    return F.slice(values, 1, F.greatest(F.array_size(values) - count, F.lit(0)))


def sorted_quantile(sorted_values: ColumnOrName, q: float) -> Column:
    """Return the exact quantile of an ascending array using linear interpolation, or null if it is empty."""
    position = (F.array_size(sorted_values) - 1) * q
    lower, upper = (
        F.get(as_column(sorted_values), idx.cast("int"))
        for idx in (F.floor(position), F.ceil(position))
    )
    return interpolate(lower, upper, position - F.floor(position))


def quantiles(values: ColumnOrName, **levels: float) -> Column:
    """Return a struct of named exact quantiles, sorting the array only once."""

    def compute_quantiles(sorted_values: Column) -> Column:
        return F.struct(
            *(
                sorted_quantile(sorted_values, q).alias(name)
                for name, q in levels.items()
            )
        )

    return let(F.sort_array(values), compute_quantiles)


def median(values: ColumnOrName) -> Column:
    """Return the exact median, averaging the two middle values for an even-length array."""
    return quantiles(values, median=0.5)["median"]

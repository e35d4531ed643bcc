"""General helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def lookup(key: ColumnOrName, mapping: dict) -> Column:
    """Look up `key` in a small constant mapping, returning null if it is missing."""
    return F.coalesce(
        *(
            F.when(as_column(key) == name, F.lit(value))
            for name, value in mapping.items()
        ),
        F.lit(None)
    )


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it multiple times."""
    return F.get(F.transform(F.array(value), body), 0)

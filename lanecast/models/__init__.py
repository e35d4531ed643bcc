"""Numerical routines that prepare and fit bounded time series inside a Spark task.

Moving-average terms make each error depend on the previous one, a recurrence that built-in expressions cannot
express, and array expressions are too slow over every bin of every road. This package implements those two loops;
the operators handle cleaning, grouping and evaluating the series.
"""

from pyspark import cloudpickle

from lanecast.models import estimation, grids, solver

# Pickle these modules by value so that executors do not need the library installed.
for _module in (estimation, grids, solver):
    cloudpickle.register_pickle_by_value(_module)

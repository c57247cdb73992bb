"""Column expressions for run-time statistics and Amdahl's law."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reeltally.functions.columns import ColumnOrName
from reeltally.functions.numbers import clamp, is_finite


def filter_finite(values: ColumnOrName) -> Column:
    """Return the finite, non-null array elements, preserving order."""
    return F.filter(values, is_finite)


def array_mean(values: ColumnOrName) -> Column:
    """Return the mean of an array of doubles, summed in order, or null if it is empty."""
    return F.try_divide(
        F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x), F.size(values)
    )


def parallel_fraction(speedup: Column, executors: Column | int) -> Column:
    """Estimate the parallel fraction implied by a speedup, clamped to 0..1."""
    return clamp(
        (1 - F.try_divide(F.lit(1), speedup)) * executors / (executors - 1), 0.0, 1.0
    )


def amdahl_speedup(fraction: Column, executors: Column | int) -> Column:
    """Return the speedup predicted by Amdahl's law for a parallel fraction."""
    return 1 / ((1 - fraction) + fraction / executors)

"""Arithmetic on ``timestamp_ntz`` that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reeltally.functions.columns import ColumnOrName, as_column
from reeltally.functions.numbers import bucket_start, integer_divide

MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the integer number of microseconds from ``start`` to ``end``."""
    return integer_divide(as_column(end) - as_column(start), F.expr(_MICROSECOND))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND


def to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(F.expr(_EPOCH), timestamp)


def from_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of ``to_micros``."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * as_column(micros)


def period_start(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the start of the tumbling window that contains the timestamp."""
    return from_micros(bucket_start(to_micros(timestamp), seconds * MICROS_PER_SECOND))

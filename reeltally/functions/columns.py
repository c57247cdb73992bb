"""Helpers for referencing columns and composing column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Coerce a column or name to a Column. Dots and backticks in names are treated literally."""
    if isinstance(value, str):
        return F.col("`" + value.replace("`", "``") + "`")
    return value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a one-row generator so later filters do not recompute it.

    Predicate pushdown inlines a regular column's expression into each filter, but Catalyst cannot
    push a filter below the generator that produces the column. The column is never pruned.
    """
    return F.explode(F.array(value))

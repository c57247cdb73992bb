"""Overlap counting and merging for intervals with integer bounds, such as microseconds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.operators.ordered import SlicedWindow


def compute_peak_overlap(
    df: DataFrame, by: Sequence[str], key: str, start: Column, end: Column
) -> DataFrame:
    """Return each group's ``peak`` count of concurrent intervals and its first occurrence (``at``).

    Intervals are half-open: ``[start, end)``. A sweep line increments a running count at each start
    and decrements it at each end, so no self-join is needed. At the same point, ends sort before
    starts, and the unique ``key`` lets many simultaneous events be distributed across tasks.
    """
    events = F.array(
        F.struct(start.alias("at"), F.lit(1).alias("change")),
        F.struct(end.alias("at"), F.lit(-1).alias("change")),
    )
    window = SlicedWindow.of(
        df.select(*by, key, F.inline(events)), by, ["at", "change", key]
    )
    accumulated = window.accumulate(sums_before={"open": F.col("change")})
    overlap = F.struct((F.col("open") + 1).alias("peak"), (-F.col("at")).alias("early"))
    return (
        accumulated.rows.filter(F.col("change") > 0)
        .groupBy(*by)
        .agg(F.max(overlap).alias("best"))
        .select(*by, "best.peak", (-F.col("best.early")).alias("at"))
    )


def merge_intervals(
    df: DataFrame,
    by: Sequence[str],
    start: str,
    end: str,
    max_gap: int,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each group's intervals that overlap or are within ``max_gap``, summing ``sum_cols``."""

    def aggregate_intervals(grouped):
        totals = (F.sum(name).alias(name) for name in sum_cols)
        return grouped.agg(F.max(end).alias(end), *totals)

    window = SlicedWindow.of(aggregate_intervals(df.groupBy(*by, start)), by, [start])
    is_new_interval = F.col("_reach").isNull() | (
        F.col(start) - F.col("_reach") > max_gap
    )
    accumulated = window.accumulate(maxima_before={"_reach": F.col(end)}).accumulate(
        maxima_before={"_opened": F.when(is_new_interval, F.col(start))}
    )
    merged_start = F.when(is_new_interval, F.col(start)).otherwise(F.col("_opened"))
    return aggregate_intervals(accumulated.rows.groupBy(*by, merged_start.alias(start)))

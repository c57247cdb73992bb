"""Running aggregates over ordered groups of any size."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reeltally.functions.columns import ColumnOrName
from reeltally.operators.slices import SLICE, SPLIT, assign_range_slices
from reeltally.sources.scratch import materialise
from reeltally.sources.sizing import choose_partition_count


def _take_last(values: Column, count: int) -> Column:
    return F.when(F.size(values) > count, F.slice(values, -count, count)).otherwise(
        values
    )


@dataclass(frozen=True)
class SlicedWindow:
    """Skew-resistant window functions that do not require a whole group in one task.

    Rows are range-partitioned into slices by (group, order). A small group fits in one slice; a hot
    group spans many. Windows are evaluated per *part*, the rows of one group in one slice, and then
    combined with the carry-over from earlier parts, held in a table with one row per part. Only
    groups that cross a slice boundary need a carry-over, so that table has fewer than two rows per
    slice regardless of data size, and is broadcast.

    Attributes:
        sliced: The rows with their ``SLICE``.
        placed: The same rows repartitioned to one slice per partition, ready for a window. Hash
            partitioning would put several slices of a hot group in one task and leave others idle.
        by: The grouping columns.
        order: The sort order within a group, which must have no ties.
        several_slices: Whether there are multiple slices, and so any carry-over to compute.
    """

    sliced: DataFrame
    placed: DataFrame
    by: Sequence[str]
    order: Sequence[ColumnOrName]
    several_slices: bool

    @classmethod
    def of(
        cls, df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName]
    ) -> Self:
        """Slice ``df``. It is materialised, then shuffled once, so pass only the columns needed."""
        materialised = materialise(df)
        n_slices = choose_partition_count(materialised)
        sliced = assign_range_slices(materialised, by, order, n_slices)
        partitioned = (
            sliced.repartitionById(n_slices, SLICE)
            if n_slices > 1
            else sliced.coalesce(1)
        )
        return cls(sliced, partitioned, by, order, several_slices=n_slices > 1)

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self.sliced.drop(SLICE, SPLIT)

    def accumulate(
        self,
        sums_before: Mapping[str, Column] | None = None,
        maxima_before: Mapping[str, Column] | None = None,
        group_sums: Mapping[str, Column] | None = None,
    ) -> Self:
        """Add named window aggregates of the given values.

        ``sums_before`` and ``maxima_before`` cover the group's preceding rows, not the current row;
        for the first row they are 0 and null respectively. ``group_sums`` cover the whole group.
        """
        sums = sums_before or {}
        maxima = maxima_before or {}
        totals = group_sums or {}
        values = {**sums, **maxima, **totals}

        def aggregate(name, value):
            return F.max(value) if name in maxima else F.sum(value)

        def agg_over(window, name, value):
            end = Window.unboundedFollowing if name in totals else -1
            result = aggregate(name, value).over(
                window.rowsBetween(Window.unboundedPreceding, end)
            )
            return F.coalesce(result, F.lit(0)) if name in sums else result

        def merge_carry(name):
            local = columns[name]
            carry = F.col("_carry")[name]
            if name in sums:
                return local + F.coalesce(carry, F.lit(0))
            return (
                F.greatest(local, carry) if name in maxima else F.coalesce(carry, local)
            )

        columns = {
            name: agg_over(self._within_part, name, value)
            for name, value in values.items()
        }
        if not self.several_slices:
            return self._continued(self.placed.withColumns(columns))
        df = self._with_carry(
            {name: aggregate(name, value) for name, value in values.items()},
            {name: agg_over(self._across_parts, name, F.col(name)) for name in values},
        )
        df = df.withColumns({name: merge_carry(name) for name in values})
        return self._continued(df.drop("_carry"))

    def numbered(self, name: str) -> Self:
        """Add a 1-based row number within each group."""
        counted = self.accumulate(sums_before={name: F.lit(1)})
        return self._continued(counted.placed.withColumn(name, F.col(name) + 1))

    def preceding(self, name: str, value_col: str, count: int) -> Self:
        """Add an array of a non-null column's values from up to ``count`` preceding rows."""
        preceding_values = F.collect_list(value_col).over(
            self._within_part.rowsBetween(-count, -1)
        )
        if not self.several_slices:
            return self._continued(self.placed.withColumn(name, preceding_values))
        windowed = self.placed.withColumns(
            {name: preceding_values, "_place": F.row_number().over(self._within_part)}
        )
        tail = F.max_by(F.array_append(name, F.col(value_col)), "_place")
        preceding_tails = F.collect_list("_tail").over(
            self._across_parts.rowsBetween(-count, -1)
        )
        df = self._continued(windowed)._with_carry(
            {"_tail": tail}, {"values": _take_last(F.flatten(preceding_tails), count)}
        )
        merged_values = F.coalesce(
            _take_last(F.concat("_carry.values", name), count), name
        )
        return self._continued(
            df.withColumn(name, merged_values).drop("_carry", "_place")
        )

    def _continued(self, partitioned: DataFrame) -> Self:
        return replace(self, sliced=partitioned, placed=partitioned)

    @property
    def _within_part(self) -> WindowSpec:
        return Window.partitionBy(*self.by, SLICE).orderBy(*self.order)

    @property
    def _across_parts(self) -> WindowSpec:
        return Window.partitionBy(*self.by).orderBy(SLICE)

    def _with_carry(
        self, partial_aggs: Mapping[str, Column], carry_cols: Mapping[str, Column]
    ) -> DataFrame:
        """Add a ``_carry`` struct of window expressions over a split group's ``partial_aggs``."""
        # A struct join key makes the join null-safe, so groups with a null key still match.
        join_key = F.struct(*self.by, SLICE).alias("_part")
        carry = (
            self.sliced.filter(SPLIT)
            .groupBy(*self.by, SLICE)
            .agg(*(expr.alias(name) for name, expr in partial_aggs.items()))
            .select(
                join_key,
                F.struct(
                    *(expr.alias(name) for name, expr in carry_cols.items())
                ).alias("_carry"),
                F.count("*").over(Window.partitionBy(*self.by)).alias("_parts"),
            )
            .filter(F.col("_parts") > 1)
        )
        joined = self.placed.select("*", join_key).join(
            F.broadcast(carry), "_part", "left"
        )
        return joined.drop("_part", "_parts")


def with_global_row_number(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Add a 1-based global row number as ``position``, for a DataFrame of any size."""
    numbered = SlicedWindow.of(df, [], order).numbered("position").rows
    return numbered.withColumn("position", F.col("position").cast("int"))

"""Split ordered groups into range slices of roughly equal size, without shuffling the rows."""

from collections.abc import Sequence

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.columns import ColumnOrName, all_of, as_column
from reeltally.sources.scratch import materialise

SLICE, SPLIT = "_slice", "_split"

_SAMPLES_PER_SLICE = 100
_BOUND = "_bound"


def assign_range_slices(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName], num_slices: int
) -> DataFrame:
    """Add ``SLICE``, the index of each row's (group, order) range, and the ``SPLIT`` flag.

    Range bounds are sampled, as in ``repartitionByRange``. They are materialised and each row is
    assigned by binary search, so every evaluation gives the same result. ``SPLIT`` flags groups
    that contain a bound; all other groups lie within a single slice.
    """
    if num_slices == 1:
        return df.withColumns({SLICE: F.lit(0), SPLIT: F.lit(False)})
    sort_terms = [_parse_sort_order(term) for term in (*by, *order)]
    # Inside a struct, null compares as less than any value instead of making the comparison null.
    key = {
        f"key_{i}": F.struct(value.alias("value"))
        for i, (value, _) in enumerate(sort_terms)
    }
    bounds = _sample_range_bounds(df, key, [*by, *order], num_slices).scalar()

    bound, at_or_after = F.col(_BOUND), F.lit(True)
    for name, (_, descending) in reversed(list(zip(key, sort_terms, strict=True))):
        is_after = key[name] < bound[name] if descending else key[name] > bound[name]
        at_or_after = is_after | ((key[name] == bound[name]) & at_or_after)
    sliced = df.withColumn(SLICE, F.lit(0))
    slice_id = F.col(SLICE)
    for bit in reversed(range((num_slices - 1).bit_length())):
        sliced = sliced.withColumn(_BOUND, F.get(bounds, slice_id + (2**bit - 1)))
        sliced = sliced.withColumn(
            SLICE, F.when(at_or_after, slice_id + 2**bit).otherwise(slice_id)
        )

    def is_same_group(bound_key):
        return all_of(
            key[name].eqNullSafe(bound_key[name]) for name in list(key)[: len(by)]
        )

    is_split = is_same_group(F.get(bounds, slice_id - 1)) | is_same_group(
        F.get(bounds, slice_id)
    )
    # Emit both columns from a generator so predicate pushdown cannot copy the search into a filter.
    slice_columns = F.inline(F.array(F.struct(slice_id, is_split.alias(SPLIT))))
    return sliced.select(*map(as_column, df.columns), slice_columns)


def _sample_range_bounds(
    df: DataFrame,
    key: dict[str, Column],
    order: Sequence[ColumnOrName],
    num_slices: int,
) -> DataFrame:
    """Return a single row with the ordered start keys of every slice except the first."""
    sort_key = F.struct(*(value.alias(name) for name, value in key.items()))
    stride = max(df.count() // (num_slices * _SAMPLES_PER_SLICE), 1)
    sample = df.filter(F.xxhash64(sort_key) % stride == 0).limit(
        4 * num_slices * _SAMPLES_PER_SLICE
    )
    window = Window.partitionBy(F.lit(0)).orderBy(*order)
    ranked = sample.select(
        sort_key.alias("key"),
        F.ntile(num_slices).over(window).alias("tile"),
        F.row_number().over(window).alias("place"),
    )
    start_keys = ranked.filter(F.col("tile") > 1).groupBy("tile")
    start_keys = start_keys.agg(F.min_by("key", "place").alias("key"))
    bounds = F.sort_array(F.collect_list(F.struct("tile", "key")))["key"]
    return materialise(start_keys.agg(bounds.alias("bounds")))


def _parse_sort_order(term: ColumnOrName) -> tuple[Column, bool]:
    """Return a sort term's expression and whether it is descending. Nulls must sort lowest."""
    column = as_column(term)
    node = column._jc.node()
    if node.getClass().getSimpleName() != "SortOrder":
        return column, False
    descending = "Descending" in node.sortDirection().toString()
    if descending != ("Last" in node.nullOrdering().toString()):
        raise ValueError("to put nulls elsewhere, order by isNull() first")
    java_column = getattr(SparkContext._jvm, "org.apache.spark.sql.Column")
    return Column(java_column(node.child())), descending

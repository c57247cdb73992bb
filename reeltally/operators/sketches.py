"""Fixed-memory sketches, for when exact counting would shuffle every distinct value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.columns import ColumnOrName, as_column

# 2^14 registers give a standard error of 0.8%, so an error of 5% is six standard errors away.
_REGISTER_BITS = 14

# Per-task sketches are first merged into this many groups, so no single task receives them all.
_MERGE_GROUPS = 256
MERGE_GROUP = "_merge_group"


def merge_group_id() -> Column:
    """Return the grouping column for the first merge stage; a task may be assigned any group."""
    return (F.spark_partition_id() % _MERGE_GROUPS).alias(MERGE_GROUP)


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate non-null values of any type, including empty strings, into a HyperLogLog sketch."""
    value = as_column(value)
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _REGISTER_BITS
    )


def find_frequent_items(df: DataFrame, item_col: str, support: float) -> DataFrame:
    """Find items that make up at least ``support`` of the non-null rows, with a count ``estimate``.

    All such items are reported, and none below ``support / 2``. Estimates are off by less than
    ``support / 4`` of the rows: a frequent-items sketch of capacity m errs by at most 3.5 / m.
    """
    capacity = F.lit(round(16 / support))
    max_items = F.lit(round(2 / support))
    # Group by a constant so empty input yields no row; combining zero sketches would fail.
    merged = (
        df.filter(F.col(item_col).isNotNull())
        .select(item_col, merge_group_id())
        .groupBy(MERGE_GROUP)
        .agg(
            F.call_function("approx_top_k_accumulate", F.col(item_col), capacity).alias(
                "sketch"
            ),
            F.count("*").alias("total"),
        )
        .groupBy(F.lit(True))
        .agg(
            F.call_function("approx_top_k_combine", F.col("sketch"), capacity).alias(
                "sketch"
            ),
            F.sum("total").alias("total"),
        )
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), max_items)
    return (
        merged.select("total", F.inline(top_items))
        .filter(F.col("count") >= F.col("total") * support * 0.75)
        .select(F.col("item").alias(item_col), F.col("count").alias("estimate"))
    )

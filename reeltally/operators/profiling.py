"""Data profiling for raw tables: missing values, cast failures and conflicting duplicates."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.columns import ColumnOrName, as_column
from reeltally.functions.numbers import is_number, percentage, to_identifier, to_number
from reeltally.functions.text import is_missing
from reeltally.operators import distribution
from reeltally.operators.sketches import MERGE_GROUP, distinct_sketch, merge_group_id
from reeltally.operators.skew import join_lookup
from reeltally.sources.scratch import materialise

# Ordered from narrowest to widest.
INFERRED_TYPES = ("int", "bigint", "double", "string")


def aggregate_per_field(
    df: DataFrame,
    fields: Sequence[str],
    build_aggs: Callable[[Column], Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the named aggregates in a single scan, returning one row per group and ``field``.

    Without ``by``, an empty table still produces a row for each field.
    """
    structs = [
        F.struct(
            F.lit(field).alias("field"),
            *(
                value.alias(name)
                for name, value in build_aggs(as_column(field)).items()
            ),
        )
        for field in fields
    ]
    return (
        df.groupBy(*by)
        .agg(F.array(*structs).alias("_lines"))
        .select(*by, F.inline("_lines"))
    )


def profile_missing_values(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``total_rows``, ``nulls``, ``missing`` and ``missing_pct`` per non-grouping column."""
    counts = aggregate_per_field(
        df,
        [name for name in df.columns if name not in by],
        lambda value: {
            "total_rows": F.count("*"),
            "nulls": F.count_if(value.isNull()),
            "missing": F.count_if(is_missing(value)),
        },
        by,
    )
    return counts.withColumn(
        "missing_pct", percentage(F.col("missing"), F.col("total_rows"))
    )


def count_missing_patterns(df: DataFrame) -> DataFrame:
    """Count rows per combination of missing columns. ``pattern`` lists them, or is ``none``."""
    missing_names = [F.when(is_missing(name), name) for name in df.columns]
    counts = df.groupBy(
        F.array_compact(F.array(*missing_names)).alias("absent")
    ).count()
    return counts.select(
        F.when(F.size("absent") == 0, "none")
        .otherwise(F.array_join("absent", ","))
        .alias("pattern"),
        F.size("absent").alias("missing_fields"),
        F.col("count").alias("row_count"),
        (F.col("count") / df.select(F.count("*")).scalar()).alias("share"),
    )


def find_cast_failures(
    df: DataFrame, types: Mapping[str, str], order: str
) -> DataFrame:
    """Find the distinct non-null values in each field that would become null when cast.

    Each has an ``occurrences`` count and a ``first_<order>`` column that locates an example row.
    """
    failures = [
        F.when(to_number(name, type_).isNull(), as_column(name).cast("string")).alias(
            name
        )
        for name, type_ in types.items()
    ]
    return (
        df.unpivot(order, failures, "field", "raw_value")
        .filter(F.col("raw_value").isNotNull())
        .groupBy("field", "raw_value")
        .agg(F.count("*").alias("occurrences"), F.min(order).alias(f"first_{order}"))
    )


def find_duplicate_conflicts(df: DataFrame, key: str, row_id: str) -> DataFrame:
    """Return duplicate keys with ``row_count``, distinct ``variants`` and ``conflicting_fields``.

    All columns except the unique ``row_id`` are compared as stored, with null-safe equality. They
    are shuffled as 64-bit hashes, and only for duplicates found by a first scan of the key column.
    """
    fields = [name for name in df.columns if name not in (key, row_id)]
    duplicate_keys = materialise(
        df.groupBy(key)
        .agg(F.count(key).alias("row_count"))
        .filter(F.col("row_count") > 1)
    )
    hashed = df.withColumns({name: F.xxhash64(as_column(name)) for name in fields})
    conflicts = (
        F.when(F.min(as_column(name)) < F.max(as_column(name)), name) for name in fields
    )
    return (
        join_lookup(hashed, duplicate_keys, [key], spread=[row_id], sizes="row_count")
        .drop(row_id)
        .distinct()
        .groupBy(key, "row_count")
        .agg(
            F.count("*").alias("variants"),
            F.array(*conflicts).alias("conflicting_fields"),
        )
        .withColumn("conflicting_fields", F.array_compact("conflicting_fields"))
    )


def type_evidence(text: ColumnOrName) -> dict[str, Column]:
    """Build the ``filled``, ``non_numbers`` and ``inferred_type`` aggregates for a text column.

    The inferred type is the narrowest of ``INFERRED_TYPES`` that fits every value, or ``string``
    if there are no non-null values.
    """
    text = as_column(text).cast("string")
    int_value = to_identifier(text)
    type_idx = (
        F.when(int_value.between(-(2**31), 2**31 - 1), 0)
        .when(int_value.isNotNull(), 1)
        .when(is_number(text), 2)
        .when(text.isNotNull(), 3)
    )
    return {
        "filled": F.count(text),
        "non_numbers": F.count_if(~is_number(text)),
        "inferred_type": F.get(
            F.lit(list(INFERRED_TYPES)), F.coalesce(F.max(type_idx), F.lit(3))
        ),
    }


def infer_types(df: DataFrame) -> DataFrame:
    """Compute the ``type_evidence`` aggregates for every column."""
    return aggregate_per_field(df, df.columns, type_evidence)


def estimate_cardinalities(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of every column."""
    sketches = aggregate_per_field(
        df.select("*", merge_group_id()),
        df.columns,
        lambda value: {"filled": F.count(value), "sketch": distinct_sketch(value)},
        by=[MERGE_GROUP],
    )
    # These rows keep every column in the result even if the table is empty.
    placeholders = df.sparkSession.range(1).select(
        F.explode(F.lit(df.columns)).alias("field")
    )
    return (
        sketches.unionByName(
            placeholders.withColumn("filled", F.lit(0)), allowMissingColumns=True
        )
        .groupBy("field")
        .agg(
            F.sum("filled").alias("filled"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias(
                "distinct_estimate"
            ),
        )
    )


def describe(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return count, mean, sample standard deviation, min and max of numeric fields, as numbers."""
    return aggregate_per_field(
        df,
        fields,
        lambda value: {
            "value_count": F.count(value),
            "mean": F.avg(value),
            "stddev": F.stddev_samp(value),
            "minimum": F.min(value).cast("double"),
            "maximum": F.max(value).cast("double"),
        },
    )


def describe_with_quartiles(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the ``describe`` statistics plus exact nearest-rank quartiles. Scans ``df`` twice."""
    frequencies = distribution.build_cumulative_frequencies(
        distribution.unpivot_numeric_fields(df, fields), ["field"], "value"
    )
    percents = {"q1": 25, "median": 50, "q3": 75}
    quartiles = frequencies.groupBy("field").agg(
        *(
            distribution.percentile(percent).alias(name)
            for name, percent in percents.items()
        )
    )
    return (
        describe(df, fields)
        .join(quartiles, "field", "left")
        .select(
            "field", "value_count", "mean", "stddev", "minimum", *percents, "maximum"
        )
    )

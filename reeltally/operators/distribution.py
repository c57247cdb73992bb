"""Exact quantiles, ranks and inequality metrics, without collecting a group into one task."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.columns import as_column
from reeltally.functions.numbers import ceil_percent_of, clamp, integer_divide
from reeltally.operators.ordered import SlicedWindow
from reeltally.operators.skew import join_lookup


def build_cumulative_frequencies(
    df: DataFrame, by: Sequence[str], value_col: str, key: str | None = None
) -> DataFrame:
    """Build a cumulative frequency table with one row per group and distinct ``value``.

    ``ties`` counts the rows with that value, ``below`` those with smaller values and ``total`` all
    rows in the group; null values are skipped. Group the result by ``by`` and apply this module's
    aggregates. Spark's built-in exact ``percentile`` holds a group's values in one task's memory.

    If values rarely repeat, pass a unique ``key`` to keep one row per input row and save a shuffle.
    """
    values = df.withColumn("value", F.col(value_col)).filter(F.col("value").isNotNull())
    if key:
        counts = values.select(*by, "value", key, F.lit(1).alias("ties"))
        order = ["value", key]
    else:
        counts = values.groupBy(*by, "value").agg(F.count("*").alias("ties"))
        order = ["value"]
    ties = F.col("ties")
    window = SlicedWindow.of(counts, by, order)
    return window.accumulate(
        sums_before={"below": ties}, group_sums={"total": ties}
    ).rows


def value_at_rank(rank: Column) -> Column:
    """Aggregate cumulative frequencies to the value at a 1-based rank in ascending order."""
    return F.max(F.when(F.col("below") < rank, F.col("value")))


def percentile(percent: int) -> Column:
    """Aggregate cumulative frequencies to the nearest-rank percentile, always an observed value."""
    return value_at_rank(ceil_percent_of(F.col("total"), percent))


def median() -> Column:
    """Aggregate cumulative frequencies to the middle value, or the mean of the middle two."""
    lower, upper = (
        value_at_rank(integer_divide(F.col("total") + offset, 2)) for offset in (1, 2)
    )
    return lower / 2 + upper / 2


def weighted_value() -> Column:
    """Return each value in a cumulative frequency table multiplied by its frequency."""
    return F.col("value").cast("double") * F.col("ties")


def top_share(percent: int) -> Column:
    """Aggregate cumulative frequencies to the share of the sum in the top ``percent`` of rows."""
    above = F.col("total") - F.col("below") - F.col("ties")
    n_top = F.greatest(
        F.least(ceil_percent_of(F.col("total"), percent) - above, "ties"), F.lit(0)
    )
    return F.try_divide(
        F.sum(F.col("value").cast("double") * n_top), F.sum(weighted_value())
    )


def gini() -> Column:
    """Aggregate cumulative frequencies of non-negative values to their Gini coefficient.

    In the sum of pairwise differences, a value is added once for each smaller row and subtracted
    once for each larger one, so no self-join is needed.
    """
    above = F.col("total") - F.col("below") - F.col("ties")
    differences = F.sum(weighted_value() * (F.col("below") - above))
    return clamp(
        F.try_divide(differences, F.sum(weighted_value()) * F.sum("ties")), 0.0, 1.0
    )


def unpivot_numeric_fields(
    df: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``field`` and a double ``value``, keeping nulls."""
    values = [as_column(field).cast("double").alias(field) for field in fields]
    return df.unpivot(list(keep), values, "field", "value")


def compute_correlations(df: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Compute ``pearson``, ``spearman`` and ``row_count`` for each pair of non-null numeric fields.

    Tied values share their mean rank. Both coefficients are null if a field is constant. ``df``
    must have a unique ``key`` and is scanned twice.
    """
    values = unpivot_numeric_fields(df, fields, keep=[key])
    ranks = build_cumulative_frequencies(values, ["field"], "value").select(
        "field",
        "value",
        "ties",
        (F.col("below") + (F.col("ties") + 1) / 2).alias("rank"),
    )
    ranked = (
        join_lookup(values, ranks, ["field", "value"], spread=[key], sizes="ties")
        .groupBy(key)
        .agg(
            *(
                F.max(F.when(F.col("field") == field, F.col(kind))).alias(
                    f"{kind}_{index}"
                )
                for index, field in enumerate(fields)
                for kind in ("value", "rank")
            )
        )
    )
    pairs = [
        F.struct(
            F.lit(fields[a]).alias("field_a"),
            F.lit(fields[b]).alias("field_b"),
            F.count("*").alias("row_count"),
            _safe_corr(f"value_{a}", f"value_{b}").alias("pearson"),
            _safe_corr(f"rank_{a}", f"rank_{b}").alias("spearman"),
        )
        for a, b in combinations(range(len(fields)), 2)
    ]
    return ranked.agg(F.array(*pairs).alias("pairs")).select(F.inline("pairs"))


def _safe_corr(x: str, y: str) -> Column:
    """Return the Pearson correlation, or null if either column is constant.

    On a constant column, the built-in ``corr`` fails or correlates rounding errors.
    """
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(has_variance, clamp(correlation, -1.0, 1.0))

"""Global and per-group top-N, and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.columns import ColumnOrName


def top_n(rows: DataFrame, order: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the first ``n`` rows, with their 1-based ``position`` as the first column.

    Each task keeps only its local top ``n``, so there is no global sort and the window sees only
    ``n`` rows. End ``order`` with a unique column to make the result deterministic.
    """
    top_rows = rows.orderBy(*order).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), "*"
    )


def top_n_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based row number in ``rank_col``.

    Spark turns a literal bound on ``row_number`` into a limit before the shuffle, so a hot group
    shuffles at most ``n`` rows from each task. This applies for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000); use ``SlicedWindow`` beyond it.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order`` (``dropDuplicates`` keeps any row)."""
    return top_n_per_group(rows, key, order, 1, "_copy").drop("_copy")

"""Deterministic sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.numbers import ceil_percent_of
from reeltally.operators.ordered import SlicedWindow


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, percent: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(n * percent / 100)`` of each stratum's ``n`` rows, adding a ``weight``.

    The rows with the lowest hashes of their unique ``key`` are selected, so the sample depends on
    neither row order nor partitioning. ``sampleBy`` only approximates the sample size and may miss
    a small stratum altogether.
    """
    hashed = df.withColumn("_ticket", F.xxhash64(key, F.lit(seed)))
    ranked = SlicedWindow.of(hashed, strata, ["_ticket", key]).accumulate(
        sums_before={"_ahead": F.lit(1)}, group_sums={"_size": F.lit(1)}
    )
    sample_size = ceil_percent_of(F.col("_size"), percent)
    return ranked.rows.filter(F.col("_ahead") < sample_size).select(
        *df.columns, (F.col("_size") / sample_size).alias("weight")
    )

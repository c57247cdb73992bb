"""Salted joins for skewed data, where one join key may account for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.columns import ColumnOrName, all_of
from reeltally.sources.sizing import fits_broadcast

ROWS_PER_SALT = 20_000
MAX_SALTS = 16_384
# Caps the size of the hot-key broadcast. Any key beyond the cap has under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000


def salt_count(size: Column) -> Column:
    """Return the number of salt buckets for a key with ``size`` rows."""
    return F.least(F.ceil(size / ROWS_PER_SALT), F.lit(MAX_SALTS)).cast("int")


def assign_salt(spread: Sequence[ColumnOrName], num_salts: Column) -> Column:
    """Return a row's 0-based salt. It is hash-based, not random, so it is stable across retries."""
    return F.pmod(F.xxhash64(*spread), num_salts).cast("int")


def explode_salts(num_salts: Column) -> Column:
    """Generate one row per salt value."""
    return F.explode(F.sequence(F.lit(0), num_salts - 1))


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread: Sequence[ColumnOrName],
    how: str = "inner",
    sizes: DataFrame | str | None = None,
) -> DataFrame:
    """Join rows (``inner`` or ``left``) to a lookup table with one row per key, salting hot keys.

    A lookup within the session's broadcast threshold is simply broadcast. Above it, adaptive query
    execution does not split a skewed join whose other side is an aggregate on the same key, which
    is the usual case here. The rows of the hottest keys are therefore salted by a hash of the
    ``spread`` columns, and only those keys' lookup rows are replicated.

    ``sizes`` gives the row count per key: either a column name in ``lookup``, or a DataFrame of the
    keys and a ``count``. By default ``rows`` are counted. It affects partition balance, not the
    result.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup join is inner or left, not {how}")
    keys = list(keys)
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), keys, how)
    if sizes is None:
        sizes = rows.groupBy(*keys).count()
    elif isinstance(sizes, str):
        sizes = lookup.select(*keys, F.col(sizes).alias("count"))
    hot_keys = F.broadcast(
        sizes.filter(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, salt_count(F.col("count")).alias("_salts"))
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    # Rows with a null join key never match, so they can go to any partition.
    has_key = all_of(F.col(key).isNotNull() for key in keys)
    row_salt = assign_salt(spread, F.when(has_key, num_salts).otherwise(MAX_SALTS))
    salted = rows.join(hot_keys, keys, "left").withColumn("_salt", row_salt)
    replicated = lookup.join(hot_keys, keys, "left").withColumn(
        "_salt", explode_salts(num_salts)
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt", "_salts")

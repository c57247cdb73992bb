"""Assign records to weighted shards, with minimal reassignment when the shards change.

Rendezvous hashing (Thaler and Ravishankar, 1998) scores every shard for a key and picks the
highest. A score depends only on the key, the shard index and the shard weight. Adding a shard or
raising its weight therefore moves records only to that shard, and retiring one moves only its own.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.columns import ColumnOrName, as_column
from reeltally.llm.documents import hash_to_uniform
from reeltally.operators import skew
from reeltally.operators.ordered import SlicedWindow
from reeltally.sources.scratch import materialise
from reeltally.sources.sizing import get_shuffle_partitions
from reeltally.sources.versions import get_next_version_number, write_version

# Each shard's rows are distributed round-robin over this many stripes to spread duplicates apart.
NUM_STRIPES = 8

_STRETCH = ["shard", "stretch"]


def shard_for_key(key: ColumnOrName, weights: Sequence[float]) -> Column:
    """Return the zero-based shard index of a key, distributing keys in proportion to ``weights``.

    Append a weight to add a shard, or set one to 0 to retire it. Null is hashed like any other key.
    """
    if not any(weights) or min(weights) < 0:
        raise ValueError("weights must not be negative, and one must be positive")

    def score_shard(weight, shard):
        # The reciprocal of an exponential random variable whose rate is the weight.
        return F.struct(
            weight / -F.log(hash_to_uniform(as_column(key), shard)),
            shard.alias("shard"),
        )

    return F.array_max(
        F.transform(F.lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    df: DataFrame, weights: Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` in it, consecutive from 0 in pseudorandom order.

    ``key`` names the column that identifies a record. Rows with the same key, including null, share
    a shard and are ordered by content hash. Up to ``NUM_STRIPES`` of them are spaced about
    ``1 / NUM_STRIPES`` of the shard apart, so readers do not see consecutive duplicates. Existing
    ``shard`` and ``slot`` columns are replaced. Texts may be null or of any length, and empty input
    produces empty output.

    Each shard is ordered by a hash, so it splits evenly into hash ranges (``stretch``) that tasks
    number in parallel. Rows are shuffled once; computing the range sizes reads only the key. A
    range that is skewed by a hot key is split further.
    """
    num_ranges = get_shuffle_partitions(df.sparkSession)
    row_struct = F.struct(*map(as_column, df.drop("shard", "slot").columns))
    sort_hash = hash_to_uniform(as_column(key), F.lit("slot"))
    sharded = df.select(
        row_struct.alias("row"),
        shard_for_key(key, weights).alias("shard"),
        F.floor(sort_hash * num_ranges).alias("stretch"),
        sort_hash.alias("draw"),
    ).withColumn("content", F.xxhash64(F.col("row").cast("string")))
    range_sizes = materialise(_compute_range_sizes(sharded))
    skewed_ranges = range_sizes.filter(
        F.col("count") > skew.ROWS_PER_SALT + 2 * F.col("size") / num_ranges
    )
    if skewed_ranges.isEmpty():
        return _assign_slots(_add_row_numbers(sharded, range_sizes))
    flagged = skew.join_lookup(
        sharded, materialise(skewed_ranges), _STRETCH, ["content"], "left", "count"
    )
    regular_rows = _add_row_numbers(
        flagged.filter(F.col("count").isNull()).select(sharded.columns), range_sizes
    )
    skewed_rows = _add_row_numbers_in_slices(flagged.filter(F.col("count").isNotNull()))
    return _assign_slots(regular_rows).union(_assign_slots(skewed_rows))


def write_shards(assigned: DataFrame, output_path: str) -> str:
    """Write the output of ``assign_shards``, partitioned by shard, and return its location.

    Each file holds consecutive slots in order, and the file names sort in the same order.
    """
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    writer = ordered.write.partitionBy("shard").format("parquet")
    return write_version(
        writer, output_path, get_next_version_number(assigned.sparkSession, output_path)
    )


def _compute_range_sizes(sharded: DataFrame) -> DataFrame:
    """Compute each hash range's row ``count``, row offset (``before``) and total shard ``size``."""
    shard_window = Window.partitionBy("shard")
    row_offset = F.sum("count").over(shard_window.orderBy("stretch")) - F.col("count")
    counts = sharded.groupBy(*_STRETCH).count()
    return counts.withColumns(
        {"before": row_offset, "size": F.sum("count").over(shard_window)}
    )


def _add_row_numbers(sharded: DataFrame, range_sizes: DataFrame) -> DataFrame:
    range_window = Window.partitionBy(*_STRETCH).orderBy("draw", "content")
    return sharded.withColumn("number", F.row_number().over(range_window)).join(
        range_sizes, _STRETCH
    )


def _add_row_numbers_in_slices(skewed_rows: DataFrame) -> DataFrame:
    """Number skewed rows. ``SlicedWindow`` materialises the arbitrary tiebreaker before use."""
    rows = skewed_rows.withColumn("copy", F.monotonically_increasing_id())
    return (
        SlicedWindow.of(rows, _STRETCH, ["draw", "content", "copy"])
        .numbered("number")
        .rows
    )


def _assign_slots(numbered: DataFrame) -> DataFrame:
    """Assign slots by striping each shard's rows round-robin and concatenating the stripes."""

    def divmod_stripes(count):
        return F.call_function("div", count, F.lit(NUM_STRIPES)), count % NUM_STRIPES

    index_in_stripe, stripe = divmod_stripes(F.col("before") + F.col("number") - 1)
    stripe_size, remainder = divmod_stripes(F.col("size"))
    slot = stripe * stripe_size + F.least(stripe, remainder) + index_in_stripe
    return numbered.select("row.*", "shard", slot.alias("slot"))

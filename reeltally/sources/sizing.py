"""Partitioning and join heuristics that use size statistics without scanning the data."""

from pyspark.sql import DataFrame, SparkSession

# Adaptive query execution would coalesce a shuffle this small into one partition anyway.
TINY_BYTES = 2**20


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate, which is based on the source file sizes."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def get_input_bytes(scan_df: DataFrame) -> int:
    """Return the total size of a single scan's input files, ignoring projections and filters."""
    return (
        scan_df._jdf.queryExecution()
        .analyzed()
        .collectLeaves()
        .head()
        .stats()
        .sizeInBytes()
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether the estimated size is within the session's broadcast join threshold."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_max_partition_bytes(spark: SparkSession) -> int:
    """The most input that the session gives one task: ``spark.sql.files.maxPartitionBytes``."""
    return spark._jconf.filesMaxPartitionBytes()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Into how many parts the session cuts a shuffle: ``spark.sql.shuffle.partitions``."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(table: DataFrame) -> int:
    """Choose a partition count targeting a few MB each, capped at the shuffle partition count."""
    size_based_count = 1 + estimated_bytes(table) // max(4 * TINY_BYTES, 1)
    return min(size_based_count, get_shuffle_partitions(table.sparkSession))


def repartition_for_parallelism(scan_df: DataFrame, key: str) -> DataFrame:
    """Repartition rows that are expensive to parse if the scan would leave cores idle.

    A table of whole files has so few rows that it is often a single row group, read by one task.
    Tiny tables are returned unchanged, as are those with at least one file per core or more
    splits than cores.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    if estimated_bytes(scan_df) <= TINY_BYTES or len(scan_df.inputFiles()) >= num_cores:
        return scan_df
    return (
        scan_df
        if scan_df.rdd.getNumPartitions() > num_cores
        else scan_df.repartition(num_cores, key)
    )


def coalesce_if_tiny(scan_df: DataFrame) -> DataFrame:
    """Coalesce a tiny single-file scan to one partition so Spark can skip downstream shuffles."""
    is_tiny = estimated_bytes(scan_df) <= TINY_BYTES and len(scan_df.inputFiles()) == 1
    return scan_df.coalesce(1) if is_tiny else scan_df


def hint_shuffle_join_unless_tiny(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join unless the table is tiny, even if either side could be broadcast.

    Useful in loops, where each iteration is a new query that would collect and broadcast it again.
    """
    return table if estimated_bytes(table) <= TINY_BYTES else table.hint("merge")

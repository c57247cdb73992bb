"""Read whole files or text lines from the file system or from a Parquet archive table."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.sources.tables import ARCHIVE_SCHEMA, is_table

_UNLIMITED_BYTES = 2**63 - 1


def read_whole_files(spark: SparkSession, location: str) -> DataFrame:
    """Return ``file_id``, ``file_name`` and ``content`` for each file, including empty files.

    ``file_id`` identifies a file and defines the delivery order. Archive tables store their own
    ids. For a file, directory or glob the id is the file path, so files are ordered by path.
    """
    if is_table(location):
        return spark.read.schema(ARCHIVE_SCHEMA).parquet(location)
    files_df = read_small_files(spark, location, _UNLIMITED_BYTES)
    # Spark lists empty files but returns no rows for them. This scan reads only file metadata.
    nonempty_df = spark.read.format("binaryFile").load(
        location, recursiveFileLookup=True
    )
    paths_df = spark.createDataFrame(
        pa.table({"path": pa.array(nonempty_df.inputFiles(), pa.string())})
    )
    empty_df = paths_df.select(_file_id(F.col("path"))).join(
        nonempty_df.select(_file_id(F.col("_metadata.file_path"))),
        "file_id",
        "left_anti",
    )
    return files_df.union(
        empty_df.select("file_id", F.substring_index("file_id", "/", -1), F.lit(""))
    )


def read_small_files(spark: SparkSession, location: str, max_bytes: int) -> DataFrame:
    """Read non-empty files of up to ``max_bytes`` bytes, without opening larger files.

    The result has the same columns as ``read_whole_files``.
    """
    files_df = spark.read.text(location, wholetext=True, recursiveFileLookup=True)
    return files_df.filter(F.col("_metadata.file_size") <= max_bytes).select(
        _file_id(F.col("_metadata.file_path")),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("content"),
    )


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read one ``line_text`` row per line from plain text files or an archive table of lines."""
    if is_table(location):
        return spark.read.schema("line_text string").parquet(location)
    return spark.read.text(location, recursiveFileLookup=True).toDF("line_text")


def _file_id(path: Column) -> Column:
    """Normalise ``scheme:///`` to ``scheme:/``, as Spark uses both for URIs without a host."""
    return F.regexp_replace(path, r"\A(\w+):///", "$1:/").alias("file_id")

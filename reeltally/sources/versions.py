"""Versioned outputs that a rerun can replace without deleting data.

A location contains numbered version directories such as ``v0000000002-9f3c``. A version is
committed once Spark writes its ``_SUCCESS`` marker, and readers use the latest committed version.
A failed write therefore leaves the previous version readable, and no step needs an atomic rename,
which object stores lack. Cleanup of superseded versions is left to the storage retention policy.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from reeltally.sources.filesystem import exists, list_names_descending

_VERSION_NAME = re.compile(r"v(\d{10})-[0-9a-f]+")


class Version(NamedTuple):
    """A committed version directory of an output location."""

    number: int
    path: str


def iter_versions_descending(spark: SparkSession, location: str) -> Iterator[Version]:
    """Yield committed versions in descending order, one per version number."""
    last_number = None
    for name in list_names_descending(spark, location, "v[0-9]*-*"):
        match = _VERSION_NAME.fullmatch(name)
        if (
            match
            and int(match[1]) != last_number
            and exists(spark, f"{location}/{name}/_SUCCESS")
        ):
            last_number = int(match[1])
            yield Version(last_number, f"{location}/{name}")


def get_latest_version(spark: SparkSession, location: str) -> Version | None:
    """Return the latest committed version, or ``None`` if there is none."""
    return next(iter_versions_descending(spark, location), None)


def get_next_version_number(spark: SparkSession, location: str) -> int:
    """Return the latest committed version number plus one, or 0 for the first version."""
    latest = get_latest_version(spark, location)
    return latest.number + 1 if latest else 0


def get_current_path(spark: SparkSession, location: str) -> str:
    """Return the path of the latest committed version."""
    latest = get_latest_version(spark, location)
    if latest is None:
        raise FileNotFoundError(f"nothing has been published at {location}")
    return latest.path


def get_current_paths(spark: SparkSession, output_dir: str) -> list[str]:
    """Return the latest version path of each dataset at or directly under ``output_dir``."""
    names = sorted(list_names_descending(spark, output_dir, "*"))
    locations = [
        output_dir,
        *(f"{output_dir}/{name}" for name in names if not _VERSION_NAME.match(name)),
    ]
    return [
        latest.path
        for location in locations
        if (latest := get_latest_version(spark, location))
    ]


def write_version(writer: DataFrameWriter, location: str, version_number: int) -> str:
    """Write to a new directory with the given version number and return its path."""
    path = f"{location}/v{version_number:010d}-{uuid.uuid4().hex[:12]}"
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(path)
    return path


def publish(
    rows: DataFrame, location: str, file_format: str = "parquet", **options
) -> str:
    """Write the DataFrame as the location's next version and return the version's path."""
    writer = rows.write.format(file_format).options(**options)
    return write_version(
        writer, location, get_next_version_number(rows.sparkSession, location)
    )


def publish_table(
    rows: DataFrame, location: str, file_format: str = "parquet", **options
) -> DataFrame:
    """Publish the DataFrame and read it back with the same schema."""
    path = publish(rows, location, file_format, **options)
    return rows.sparkSession.read.schema(rows.schema).format(file_format).load(path)


def read_published(
    spark: SparkSession, location: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the latest committed version at a location."""
    return spark.read.format(file_format).load(get_current_path(spark, location))


def read_folders(spark: SparkSession, schema: str, paths: Sequence[str]) -> DataFrame:
    """Read Parquet directories as one DataFrame.

    If ``paths`` is empty, return a DataFrame that the optimiser knows is empty.
    """
    if not paths:
        return spark.createDataFrame([], schema).filter(F.lit(False))
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

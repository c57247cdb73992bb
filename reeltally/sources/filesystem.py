"""Wrappers for Hadoop file system calls that PySpark does not expose, for any URI scheme."""

import re
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    file_system, path = resolve_path(spark, location)
    return file_system.exists(path)


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return a location's fully qualified URI, which resolves the same way on every node."""
    file_system, path = resolve_path(spark, location)
    return file_system.makeQualified(path).toString()


def require_new_location(spark: SparkSession, location: str) -> str:
    """Return an output location's qualified URI, raising ``FileExistsError`` if it exists."""
    if exists(spark, location):
        raise FileExistsError(f"{location} exists already")
    return qualify_uri(spark, location)


def is_inside(spark: SparkSession, uri: str, directory: str) -> bool:
    """Return whether a fully qualified URI is under ``directory``, which may omit its scheme."""
    return uri.startswith(qualify_uri(spark, directory).rstrip("/") + "/")


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so the location is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def list_names_descending(
    spark: SparkSession, directory: str, pattern: str
) -> Iterator[str]:
    """Yield the names of a directory's direct children that match a glob, in descending order."""
    file_system, path = resolve_path(spark, f"{escape_glob(directory)}/{pattern}")
    for status in reversed(file_system.globStatus(path) or []):
        yield status.getPath().getName()

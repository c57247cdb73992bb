"""Running the library's own Python code in tasks, on Arrow batches."""

import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

Batches = Iterator[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).parent
_ARCHIVE_NAME = "reeltally-modules.zip"
_SHIP_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Have Spark hand the library to every executor, so that it need not be installed there."""
    context = spark.sparkContext
    with _SHIP_LOCK:
        # A package that is no folder came in an archive, which Spark distributes already.
        if not _PACKAGE_DIR.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in context.listFiles
        ):
            return
        # Spark serves the archive to the executors; they never open this path.
        served = Path(SparkFiles.getRootDirectory(), "served", _ARCHIVE_NAME)
        served.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(served, "w", strict_timestamps=False) as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        context.addPyFile(str(served))


def map_batches(
    rows: DataFrame, function: Callable[..., Batches], schema: str, *arguments
) -> DataFrame:
    """Replace each partition's batches by ``function(batches, *arguments)``."""
    ship_library(rows.sparkSession)

    def task(batches):
        return function(batches, *arguments)

    task.__name__ = function.__name__.lstrip("_")
    return rows.mapInArrow(task, schema)

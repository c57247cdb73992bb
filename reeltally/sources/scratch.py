"""Materialise reused intermediate results so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.sources import filesystem
from reeltally.sources.sizing import coalesce_if_tiny

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's own folder inside the one named by ``spark.checkpoint.dir``.

    Without the setting, a local session gets a temporary folder. A cluster is refused, because
    its machines would not see one another's files.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (
        current_dir and filesystem.is_inside(spark, current_dir, configured_dir)
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reeltally-"))
    return sc.getCheckpointDir()


def new_scratch_location(spark: SparkSession, prefix: str) -> str:
    """Generate a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame, truncating its lineage and preserving its partitioning."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialise(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch Parquet table and read it back.

    Unlike a checkpoint, the table supports column pruning and has accurate size statistics, so the
    optimiser's estimates do not compound across loop iterations.
    """
    return _write_and_reload(rows, new_scratch_location(rows.sparkSession, "table"))


class Workspace:
    """Manages a job's temporary tables in a dedicated scratch directory.

    As a context manager, it deletes the directory on exit, so the job's result must be saved with
    ``materialise`` or written elsewhere before then.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = new_scratch_location(spark, prefix)
        self._locations: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._remove(self._folder)

    def save(self, rows: DataFrame, **options: str) -> DataFrame:
        """Materialise the DataFrame in this workspace, passing ``options`` to the Parquet writer."""
        location = f"{self._folder}/{uuid.uuid4().hex}"
        saved_df = _write_and_reload(rows, location, **options)
        self._locations[saved_df] = location
        return saved_df

    def release(self, saved_df: DataFrame) -> None:
        """Delete a table returned by ``save``. It must not be read afterwards."""
        self._remove(self._locations.pop(saved_df))

    def _remove(self, scratch_location: str) -> None:
        fs, path = filesystem.resolve_path(self._spark, scratch_location)
        fs.delete(path, True)


def iterate(
    state_df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    until: Callable[[DataFrame], bool],
    max_steps: int = 200,
) -> DataFrame:
    """Apply ``step`` until its result satisfies ``until``, materialising each iteration.

    Each intermediate table is deleted once the next is written, so at most two exist at a time.
    """
    workspace = Workspace(state_df.sparkSession, "loop")
    for iteration in range(max_steps):
        previous_df = state_df
        state_df = workspace.save(step(state_df))
        if iteration > 0:
            workspace.release(previous_df)
        if until(state_df):
            return state_df
    raise RuntimeError(f"the loop did not settle within {max_steps} steps")


def with_exchange_reuse(rows: DataFrame) -> DataFrame:
    """Add a lazy pushdown barrier so that branches of a plan can reuse upstream scans and shuffles.

    Spark reuses an exchange only for identical subplans, and per-branch predicate pushdown and
    column pruning would make them differ. Nothing is pushed below a generator, so select the
    required columns first.
    """
    return rows.select(F.inline_outer(F.array(F.struct("*"))))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the context; lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _write_and_reload(rows: DataFrame, location: str, **options: str) -> DataFrame:
    spark = rows.sparkSession
    with _shuffle_cleanup(spark):
        rows.write.options(**options).parquet(location)
    return coalesce_if_tiny(spark.read.schema(rows.schema).parquet(location))


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of shuffle files, which are not needed once a table is written.

    Otherwise Spark leaves them on executor disks until garbage collection triggers their removal.
    """
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "false"
    if was_disabled:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")

"""An append-only, merge-on-read Parquet table for upserts and streaming sinks."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import takewhile
from operator import or_
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from reeltally.sources.filesystem import list_names_descending
from reeltally.sources.versions import (
    iter_versions_descending,
    get_next_version_number,
    read_folders,
    write_version,
)

# Partition values are taken modulo this count to limit the number of directories per batch.
_PARTITIONS = 1024
# A batch's keys are covered by at most about 2 ** _RANGE_BITS range predicates.
_RANGE_BITS = 5


class Layout(NamedTuple):
    """A file layout partitioned by ``partition`` and sorted by an integer ``key`` column."""

    key: str
    partition: Column

    @classmethod
    def by_ranges_of(cls, key: str) -> Self:
        """Create a range-partitioned layout with 1,024 consecutive keys per range."""
        return cls(key, F.shiftright(key, 10))

    @property
    def part(self) -> Column:
        """The expression that assigns a row to its partition directory."""
        return F.pmod(self.partition, F.lit(_PARTITIONS))


@dataclass(frozen=True)
class BatchTable:
    """A merge-on-read table made up of all batches appended to a location.

    Append cost scales with batch size rather than table size: each batch is written to its own
    version directory, and ``merge`` combines rows at read time, for example by keeping the latest
    row per key or summing counts. ``merge`` must preserve the input columns and give the same
    result whether or not part of its input was already merged. Only one writer is supported.

    To keep reads fast, a merged snapshot is written after ``snapshot_every`` batches, and later
    each time the history has grown by 25%, so snapshots never dominate the cost of appending.
    With a ``layout``, ``read_near`` finds the rows relevant to a batch without a full table scan.
    """

    spark: SparkSession
    location: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    snapshot_every: int = 32
    layout: Layout | None = None

    @property
    def _batches(self) -> str:
        return f"{self.location}/batches"

    @property
    def _snapshots(self) -> str:
        return f"{self.location}/snapshots"

    def next_batch_no(self) -> int:
        """Return the last committed batch number plus one, or 0 if there are no batches."""
        return get_next_version_number(self.spark, self._batches)

    def append(self, df: DataFrame, batch_no: int | None = None) -> bool:
        """Append a batch atomically. Return False if ``batch_no`` was already committed."""
        next_batch_no = self.next_batch_no()
        batch_no = next_batch_no if batch_no is None else batch_no
        if batch_no < next_batch_no:
            return False
        write_version(self._writer(df), self._batches, batch_no)
        if self.merge and len(self._folders()) > max(
            self.snapshot_every, batch_no // 5
        ):
            write_version(self._writer(self.read()), self._snapshots, batch_no)
        return True

    def read(self, before: int | None = None) -> DataFrame:
        """Read the merged rows, optionally limited to batches numbered below ``before``."""
        df = self.read_unmerged(before)
        return self.merge(df) if self.merge else df

    def read_unmerged(self, before: int | None = None) -> DataFrame:
        """Read the rows as stored, so callers can filter by key before merging."""
        return read_folders(self.spark, self.schema, self._folders(before))

    def read_near(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Read a superset of the unmerged rows that match ``keys_df`` on partition and key.

        Only matching partitions are scanned. Within them, range predicates on the key let Parquet
        skip unrelated pages. Using several ranges prevents one outlier key from forcing a scan of
        all the keys in between.
        """
        version_dirs = self._folders(before)
        key = F.col(self.layout.key)
        if not version_dirs:
            return read_folders(self.spark, self.schema, [])
        key_stats_df = keys_df.agg(
            F.collect_set(self.layout.part), F.min(key), F.max(key)
        )
        partition_ids, min_key, max_key = key_stats_df.first()
        if not partition_ids:
            return read_folders(self.spark, self.schema, [])
        key_bucket = F.shiftright(
            key, max((max_key - min_key).bit_length() - _RANGE_BITS, 0)
        )
        key_ranges = keys_df.groupBy(key_bucket).agg(F.min(key), F.max(key)).collect()
        partition_glob = "part={" + ",".join(map(str, partition_ids)) + "}"
        partition_paths = [
            f"{version_dir}/{name}"
            for version_dir in version_dirs
            for name in list_names_descending(self.spark, version_dir, partition_glob)
        ]
        in_key_range = reduce(
            or_, (key.between(lower, upper) for _, lower, upper in key_ranges)
        )
        return read_folders(self.spark, self.schema, partition_paths).filter(
            in_key_range
        )

    def read_batch(self, batch_no: int) -> DataFrame:
        """Read the rows appended by a single batch."""
        for batch in iter_versions_descending(self.spark, self._batches):
            if batch.number == batch_no:
                return read_folders(self.spark, self.schema, [batch.path])
        raise FileNotFoundError(f"{self.location} has no batch {batch_no}")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.layout is None:
            return df.write.format("parquet")
        # Unlike repartition, the rebalance hint splits a skewed partition across tasks.
        df = df.withColumn("part", self.layout.part).hint("rebalance", "part")
        writer = df.sortWithinPartitions("part", self.layout.key).write
        return writer.partitionBy("part").format("parquet")

    def _folders(self, before: int | None = None) -> list[str]:
        def iter_versions(location):
            versions = iter_versions_descending(self.spark, location)
            return (
                version
                for version in versions
                if before is None or version.number < before
            )

        snapshot = next(iter_versions(self._snapshots), None)
        if snapshot is None:
            return [batch.path for batch in iter_versions(self._batches)]
        new_batches = takewhile(
            lambda b: b.number > snapshot.number, iter_versions(self._batches)
        )
        return [snapshot.path, *(batch.path for batch in new_batches)]

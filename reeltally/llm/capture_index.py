"""A two-level index of web captures, modelled on the ZipNum indexes used by web archives.

Each capture is a line starting with a URL key. The key reverses the host so that pages of the same
site, and sites of the same domain, sort together. Spark sorts all lines and each task writes its
range partition as one *part*: a file of independently compressed blocks, plus a sparse block index
holding each block's first line and byte range. A lookup binary-searches the parts and then the
block index, fetches a block with a range read, and binary-searches its lines.
"""

import gzip
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain, starmap
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.llm import storage
from reeltally.tasks import Batches, map_batches

BLOCK_LINES = 3000

_PARTS_SCHEMA = "first binary, name string"
# Captures host, port, path and query. Matches any string.
_URL_PATTERN = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?"
    r"([^/?#]*?)(:\d+)?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?$"
)


def host_key(host: Column) -> Column:
    """Normalise and reverse a host: ``www.blog.example.com`` becomes ``com,example,blog``."""
    normalised_host = F.regexp_replace(F.lower(host), r"^www\d*\.|\.$", "")
    return F.array_join(F.reverse(F.split(normalised_host, r"\.")), ",")


def url_key(url: Column) -> Column:
    """``https://www.Example.com:443/A?z=1&b=2#top`` as ``com,example)/a?b=2&z=1``."""
    host, port, path, query = (
        F.regexp_extract(F.lower(url), _URL_PATTERN, group) for group in range(1, 5)
    )
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    return F.concat(
        host_key(host),
        F.regexp_replace(port, "^:(80|443)$", ""),
        F.regexp_replace(path, "^/?", ")/"),
        F.regexp_replace(sorted_query, "^(?=.)", "?"),
    )


@dataclass(frozen=True)
class CaptureIndex:
    """A stored index. ``parts`` holds the first line and name of each part, one per write task."""

    location: str
    parts: Sequence[tuple[bytes, str]]

    @classmethod
    def write(cls, lines_df: DataFrame, location: str) -> Self:
        """Write an index of the ``line`` column. Scans the input twice.

        The parts manifest is committed last, so the index never includes files from failed tasks.
        """
        sorted_df = lines_df.select(F.col("line").cast("binary")).repartitionByRange(
            "line"
        )
        sorted_df = sorted_df.sortWithinPartitions("line")
        parts_df = map_batches(
            sorted_df, _write_part, _PARTS_SCHEMA, location, BLOCK_LINES
        )
        parts_df.repartition(1).write.parquet(f"{location}/parts")
        return cls.open(lines_df.sparkSession, location)

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Self:
        """Open the index stored at ``location``."""
        parts = spark.read.schema(_PARTS_SCHEMA).parquet(f"{location}/parts").collect()
        return cls(
            location, sorted((bytes(first_line), name) for first_line, name in parts)
        )

    def search(self, prefixes_df: DataFrame) -> DataFrame:
        """Return every ``line`` that starts with a ``prefix``, once per distinct prefix.

        Prefixes are sorted so that a task reads each block it needs only once. Each task reads only
        the part in which a prefix's range starts. Subsequent parts are assigned to separate tasks,
        because a single site may span a large fraction of the index.
        """
        distinct_df = (
            prefixes_df.select(F.col("prefix").cast("binary")).dropna().distinct()
        )
        initial_df = distinct_df.repartitionByRange("prefix")
        following_df = map_batches(
            distinct_df, _following_parts, "prefix binary, part int", self.parts
        )
        following_df = following_df.repartitionById(max(len(self.parts), 1), "part")
        lookups_df = initial_df.unionByName(following_df, allowMissingColumns=True)
        return map_batches(
            lookups_df.sortWithinPartitions("prefix"), _search, "line string", self
        )


def _write_part(batches: Batches, location: str, block_lines: int) -> Batches:
    lines = chain.from_iterable(batch["line"].to_pylist() for batch in batches)
    first_line = next(lines, None)
    name = f"part-{uuid.uuid4().hex}"
    if first_line is None:
        return
    with (
        storage.create(f"{location}/{name}.cdx.gz") as data_file,
        storage.create(f"{location}/{name}.idx") as index_file,
    ):
        for block in batched(chain([first_line], lines), block_lines):
            compressed = gzip.compress(b"\n".join(block) + b"\n", 6, mtime=0)
            index_file.write(
                b"%b\t%d\t%d\n" % (block[0], data_file.tell(), len(compressed))
            )
            data_file.write(compressed)
    yield pa.record_batch({"first": [first_line], "name": [name]})


def _find_prefix_range(
    entries: Sequence, prefix: bytes, line_of=itemgetter(0)
) -> range:
    """Return the index range of the sorted parts, blocks or lines that start with ``prefix``."""
    # 0xFF never occurs in UTF-8, so appending it gives an upper bound for all matching strings.
    return range(
        *(
            bisect_left(entries, bound, key=line_of)
            for bound in (prefix, prefix + b"\xff")
        )
    )


def _following_parts(batches: Batches, parts: Sequence[tuple[bytes, str]]) -> Batches:
    for batch in batches:
        part_ranges = [
            _find_prefix_range(parts, prefix) for prefix in batch["prefix"].to_pylist()
        ]
        lookups = batch.take(
            np.repeat(np.arange(len(batch)), list(map(len, part_ranges)))
        )
        yield lookups.append_column(
            "part", pa.array(chain.from_iterable(part_ranges), pa.int32())
        )


def _search(batches: Batches, index: CaptureIndex) -> Batches:
    @lru_cache(2)
    def read_block_index(name):
        entries = (
            storage.read_buffer(f"{index.location}/{name}.idx")
            .to_pybytes()
            .split(b"\n")
        )
        return [entry.rsplit(b"\t", 2) for entry in entries[:-1]]

    @lru_cache(2)
    def read_block(name, offset, length):
        with storage.open_file(f"{index.location}/{name}.cdx.gz") as file:
            return gzip.decompress(file.read_at(int(length), int(offset))).split(b"\n")[
                :-1
            ]

    def iter_matches(prefix, part_id):
        part_id = (
            _find_prefix_range(index.parts, prefix).start - 1
            if part_id is None
            else part_id
        )
        if part_id < 0:
            return
        _, name = index.parts[part_id]
        blocks = _find_prefix_range(read_block_index(name), prefix)
        for _, offset, length in read_block_index(name)[
            max(blocks.start - 1, 0) : blocks.stop
        ]:
            lines = read_block(name, offset, length)
            yield from (
                lines[i] for i in _find_prefix_range(lines, prefix, line_of=None)
            )

    lookups = chain.from_iterable(
        zip(*batch.to_pydict().values(), strict=True) for batch in batches
    )
    for lines in batched(chain.from_iterable(starmap(iter_matches, lookups)), 10_000):
        yield pa.record_batch({"line": pa.array(lines, pa.binary()).cast(pa.string())})

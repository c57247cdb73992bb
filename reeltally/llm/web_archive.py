"""Write web pages to WARC files and read them back through a capture index.

Each task writes uniquely named files and returns the address of each record. Only the output of
successful tasks is indexed, and readers rely solely on the index, so failed or retried tasks are
safe. Files written by a crawler can be indexed in place and read the same way.
"""

import io
import uuid
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import lru_cache
from itertools import batched, chain
from typing import Self
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.llm import storage, warc_records
from reeltally.llm.capture_index import CaptureIndex, host_key, url_key
from reeltally.llm.warc_records import PAGE_ID, REFERS_TO_PAGE_ID, Capture
from reeltally.operators.skew import join_lookup
from reeltally.sources import filesystem
from reeltally.sources.scratch import Workspace
from reeltally.sources.sizing import get_shuffle_partitions
from reeltally.tasks import Batches, map_batches

# A task rolls over to a new file after writing this many bytes.
FILE_BYTES = 2**30
# Records in the same chunk of a file are read sequentially by a single task.
_CHUNK_BYTES = 2**20
_BATCH_BYTES = 2**23

# Record types that capture a page, as opposed to requests and crawl metadata.
_CAPTURE_TYPES = {"response", "revisit", "resource", "conversion"}
# Schema of record locations. ``shared`` is the join key between a revisit and its response.
_RECORD_LOCATION_DDL = (
    "page_id long, uri string, shared binary, is_revisit boolean, address string"
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)
_RECORD_DDL = (
    "page_id long, url string, record_type string, payload_digest string, refers_to long, "
    "payload binary"
)


@dataclass(frozen=True)
class WebArchive:
    """WARC files in ``folder`` (usually ``location/warc``) with an index at ``location``.

    Each index line holds the URL key, the page id, the record's address and, for a revisit, the
    address of its response. Addresses have the format ``file:offset:length``.

    The read methods return ``page_id``, ``url``, ``record_type``, ``payload_digest``,
    ``refers_to`` (the response's id, for a revisit) and the full ``payload``, even for a revisit.
    """

    location: str
    folder: str
    index: CaptureIndex

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        location: str,
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
    ) -> Self:
        """Write one record per row of ``page_id``, ``url`` and ``html`` to a new location.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
        stored as the response, and the others as revisits of it. Rows that repeat that id are also
        stored as responses, as are rows with a null id if no duplicate has an id. A null ``html``
        becomes an empty payload. Whitespace in a URL is percent-encoded, and a null or empty URL
        becomes ``urn:page:<id>``. Other columns are ignored.
        """
        spark = pages.sparkSession
        location = filesystem.require_new_location(spark, location)
        date = (
            (captured_at or datetime.now())
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
        # Deduplicate on SHA-256, because collisions can be crafted for WARC's SHA-1 digest.
        content_hash = F.unhex(F.sha2(payload, 256)).alias("content")
        rows = pages.select(
            F.col("page_id").cast("long"),
            _target_uri().alias("uri"),
            payload.alias("payload"),
            content_hash,
        )
        with Workspace(spark, "archive") as workspace:
            originals = workspace.save(
                _originals(rows.filter(F.length("payload") >= min_revisit_bytes))
            )
            rows = join_lookup(
                rows, originals, ["content"], ["page_id", "uri"], "left", "count"
            )
            is_revisit = ~F.col("original.page_id").eqNullSafe(F.col("page_id"))
            rows = rows.withColumn("original", F.when(is_revisit, F.col("original")))
            folder = f"{location}/warc"
            record_locations = map_batches(
                rows, _write_records, _RECORD_LOCATION_DDL, folder, date, FILE_BYTES
            )
            return cls(
                location,
                folder,
                _build_capture_index(workspace, record_locations, location),
            )

    @classmethod
    def index_files(cls, spark: SparkSession, folder: str, location: str) -> Self:
        """Recursively index a folder's ``.warc.gz`` files and write the index to a new location.

        Each record must be a separate gzip member. Revisits are matched to responses by payload
        digest, and unmatched revisits have a null payload. Request and metadata records are
        skipped. A corrupt file raises an error with its path. Each file is streamed by one task.
        """
        folder = filesystem.qualify_uri(spark, folder)
        location = filesystem.require_new_location(spark, location)
        reader = spark.read.format("binaryFile").options(
            recursiveFileLookup=True, pathGlobFilter="*.warc.gz"
        )
        files = reader.load(filesystem.escape_glob(folder)).select("path")
        record_locations = map_batches(files, _scan_files, _RECORD_LOCATION_DDL, folder)
        record_locations = record_locations.withColumn("uri", _escape_url(F.col("uri")))
        with Workspace(spark, "archive") as workspace:
            return cls(
                location,
                folder,
                _build_capture_index(workspace, record_locations, location),
            )

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, folder: str | None = None
    ) -> Self:
        """Open an archive that was written or copied to ``location``.

        Pass ``folder`` if the archive was created with ``index_files``.
        """
        location = filesystem.qualify_uri(spark, location)
        folder = filesystem.qualify_uri(spark, folder or f"{location}/warc")
        return cls(location, folder, CaptureIndex.open(spark, f"{location}/index"))

    def read_pages(self, pages: DataFrame) -> DataFrame:
        """Read the records for each distinct ``page_id`` and ``url`` pair."""
        return self._read(
            pages.select(F.concat(_capture_key(_target_uri()), F.lit(" ")))
        )

    def read_urls(self, urls: DataFrame) -> DataFrame:
        """Read all records for each ``url``, ignoring scheme, case and query parameter order."""
        return self._read(
            urls.select(F.concat(url_key(_escape_url(F.col("url"))), F.lit(" ")))
        )

    def read_domains(self, domains: DataFrame) -> DataFrame:
        """Read all records for each ``domain`` and its subdomains."""
        delimiters = F.explode(F.lit([")", ":", ","])).alias("end")
        keys = domains.select(host_key(F.col("domain")).alias("key"), delimiters)
        return self._read(keys.select(F.concat("key", "end")))

    def _read(self, prefixes: DataFrame) -> DataFrame:
        fields = F.split("line", " ")
        matches = self.index.search(prefixes.toDF("prefix"))
        matches = matches.select(
            fields[2].alias("address"), F.get(fields, 3).alias("response")
        )
        address_parts = F.split("address", ":")
        file = address_parts[0]
        offset = address_parts[1].cast("long")
        # Set the partition count, or Spark would size tasks by the addresses, not their records.
        num_partitions = get_shuffle_partitions(prefixes.sparkSession)
        matches = matches.repartition(
            num_partitions, file, F.floor(offset / _CHUNK_BYTES)
        )
        matches = matches.sortWithinPartitions(file, offset)
        return map_batches(matches, _read_records, _RECORD_DDL, self.folder)


def _escape_url(url: Column) -> Column:
    for char in " \t\r\n":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return url


def _target_uri() -> Column:
    fallback_uri = F.concat_ws(":", F.lit("urn:page"), F.col("page_id").cast("string"))
    return F.when(F.col("url") != "", _escape_url(F.col("url"))).otherwise(fallback_uri)


def _capture_key(uri: Column) -> Column:
    return F.concat_ws(
        " ", url_key(uri), F.coalesce(F.col("page_id").cast("string"), F.lit("-"))
    )


def _originals(rows: DataFrame) -> DataFrame:
    """Select the page to store as the response for each duplicated payload."""
    original = F.max(F.struct("page_id", "uri")).alias("original")
    payloads = rows.groupBy("content").agg(original, F.count("*").alias("count"))
    return payloads.filter((F.col("count") > 1) & F.col("original.page_id").isNotNull())


def _build_capture_index(
    workspace: Workspace, placed: DataFrame, location: str
) -> CaptureIndex:
    """Write the index, storing each revisit's response address to avoid a second lookup on read."""
    placed = workspace.save(placed)
    responses = placed.filter(~F.col("is_revisit"))
    response_lookup = responses.filter(F.col("shared").isNotNull()).groupBy("shared")
    response_lookup = workspace.save(
        response_lookup.agg(F.min("address").alias("response"))
    )
    revisits = join_lookup(
        placed.filter("is_revisit"), response_lookup, ["shared"], ["address"], "left"
    )
    line = F.concat_ws(" ", _capture_key(F.col("uri")), "address", "response")
    lines = responses.unionByName(revisits, allowMissingColumns=True).select(
        line.alias("line")
    )
    return CaptureIndex.write(workspace.save(lines), f"{location}/index")


def _scan_files(batches: Batches, folder: str) -> Batches:
    def scan_file(path):
        name = quote(path.removeprefix(folder).lstrip("/"))
        with io.BufferedReader(storage.open_file(path), _BATCH_BYTES) as file:
            try:
                for offset, length, fields in warc_records.scan_records(file):
                    row = _header_to_row(fields)
                    if row["record_type"] in _CAPTURE_TYPES:
                        is_revisit = row["record_type"] == "revisit"
                        address = f"{name}:{offset}:{length}"
                        yield row["page_id"], row["url"], row[
                            "payload_digest"
                        ], is_revisit, address
            except ValueError as error:
                raise ValueError(f"{path}: {error}") from error

    types = (pa.int64(), pa.string(), pa.binary(), pa.bool_(), pa.string())
    paths = chain.from_iterable(batch["path"].to_pylist() for batch in batches)
    for rows in batched(chain.from_iterable(map(scan_file, paths)), 10_000):
        columns = list(map(pa.array, zip(*rows, strict=True), types))
        yield pa.record_batch(
            columns, ["page_id", "uri", "shared", "is_revisit", "address"]
        )


def _write_records(
    batches: Batches, folder: str, date: str, file_bytes: int
) -> Batches:
    chunks = (
        batch[start : start + 256]
        for batch in batches
        for start in range(0, len(batch), 256)
    )
    for first_chunk in chunks:
        name = f"{uuid.uuid4().hex}.warc.gz"
        with storage.create(f"{folder}/{name}") as file:
            for chunk in chain([first_chunk], chunks):
                yield _append_records(file, name, chunk, date)
                if file.tell() >= file_bytes:
                    break


def _append_records(
    file: pa.NativeFile, name: str, pages: pa.RecordBatch, date: str
) -> pa.RecordBatch:
    addresses, shared_hashes = [], []
    for page in pages.to_pylist():
        capture = Capture(page["page_id"], page["uri"])
        original = page["original"] and Capture(**page["original"])
        gzip_member = warc_records.encode(capture, page["payload"], date, original)
        addresses.append(f"{name}:{file.tell()}:{len(gzip_member)}")
        shared_hashes.append(page["count"] and page["content"])
        file.write(gzip_member)
    return pa.record_batch(
        {
            "page_id": pages["page_id"],
            "uri": pages["uri"],
            "shared": pa.array(shared_hashes, pa.binary()),
            "is_revisit": pages["original"].is_valid(),
            "address": addresses,
        }
    )


def _header_to_row(fields: dict[str, str]) -> dict:
    """Extract the ``_RECORD_SCHEMA`` columns that come from a record's header."""
    page_id = fields.get(PAGE_ID.lower())
    refers_to = fields.get(REFERS_TO_PAGE_ID.lower())
    uri = fields.get("warc-target-uri", "")
    digest = fields.get("warc-payload-digest")
    # WARC 1.0 allowed angle brackets around the URI. In pages we wrote, they are part of the URL.
    is_bracketed = page_id is None and uri.startswith("<") and uri.endswith(">")
    return {
        "page_id": page_id and int(page_id),
        "url": uri[1:-1] if is_bracketed else uri,
        "record_type": fields["warc-type"],
        "payload_digest": digest and digest.removeprefix("sha1:"),
        "refers_to": refers_to and int(refers_to),
    }


def _read_records(batches: Batches, folder: str) -> Batches:
    open_cached = lru_cache(8)(storage.open_file)

    @lru_cache(2)
    def read_record(address):
        name, offset, length = address.split(":")
        gzip_member = open_cached(f"{folder}/{unquote(name)}").read_at(
            int(length), int(offset)
        )
        return warc_records.decode(gzip_member)

    for batch in batches:
        rows, buffered_bytes = [], 0
        for address, response_address in zip(*batch.to_pydict().values(), strict=True):
            row = _header_to_row(read_record(address).fields)
            source = read_record(response_address or address)
            row["payload"] = (
                None if source.fields["warc-type"] == "revisit" else source.payload
            )
            rows.append(row)
            buffered_bytes += len(source.payload)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

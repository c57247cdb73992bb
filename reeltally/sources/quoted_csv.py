"""Read and write quoted multi-line CSV using the dialect defined in ``csv_dialect``.

Unlike Spark's built-in multi-line reader, these readers can parse file contents stored in a table,
report each record's number and field count, and split a file across tasks. All files use the same
parser regardless of size or source, and are processed in chunks of a few MB.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from reeltally.functions.numbers import bucket_start, to_plain_text
from reeltally.functions.text import strip_byte_order_mark
from reeltally.operators.skew import join_lookup
from reeltally.sources import large_csv
from reeltally.sources.csv_dialect import FILE_END, CsvText
from reeltally.sources.files import read_small_files, read_whole_files
from reeltally.sources.scratch import materialise
from reeltally.sources.sizing import get_input_bytes, get_max_partition_bytes
from reeltally.sources.tables import is_table
from reeltally.sources.versions import get_latest_version, publish
from reeltally.tasks import Batches, map_batches

# Archives up to this size are not worth repartitioning.
SMALL_FILE_BYTES = 2**20
# Standalone files above this size are never loaded as a single value.
WHOLE_FILE_BYTES = 16 * 2**20
_RECORDS_PER_SHUFFLE_GROUP = 256
_FIELDS_TYPE = pa.list_(pa.string())

# By default, Spark's writer trims values and escapes quotes with a backslash.
_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "quoteAll": True,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
    "maxRecordsPerFile": 100_000,
}


def read_records(
    spark: SparkSession, location: str, with_header: bool = False
) -> DataFrame:
    """Read CSV records as rows of ``file_id``, ``record_no`` (0 for the header) and ``fields``.

    ``location`` can be a file, directory, glob, published export or file archive table.
    Large standalone files are read in parallel, staged through the shared directory.
    ``with_header`` adds a ``header`` column containing the header of each record's source file.
    """
    if is_table(location):
        return split_records(
            read_whole_files(spark, location).drop("file_name"), with_header
        )
    if latest_version := get_latest_version(spark, location):
        location = latest_version.path
    max_file_bytes = min(get_max_partition_bytes(spark), WHOLE_FILE_BYTES)
    files_df = read_small_files(spark, location, max_file_bytes).drop("file_name")
    records_df = _parse_parts(_as_parts(files_df), with_header)
    if get_input_bytes(files_df) <= max_file_bytes:
        return records_df
    lines_df = large_csv.read_lines(spark, location, above_bytes=max_file_bytes)
    if lines_df.isEmpty():
        return records_df
    parts_df = large_csv.split_at_record_boundaries(lines_df)
    if with_header:
        first_records_df = _parse_parts(
            parts_df.filter(F.col("first_record_no") == 0)
        ).filter(F.col("record_no") == 0)
        headers_df = materialise(
            first_records_df.select("file_id", F.col("fields").alias("header"))
        )
        parts_df = join_lookup(
            parts_df, headers_df, ["file_id"], spread=["first_record_no"]
        )
    return records_df.unionByName(_parse_parts(parts_df))


def split_records(
    files_df: DataFrame, with_header: bool = False, keep_empty_files: bool = False
) -> DataFrame:
    """Explode each archived file's ``content`` into rows of ``record_no`` and ``fields``.

    The archive is scanned once. If it holds less than one full partition per core, a single file
    may account for most of the data, so the records are repartitioned to avoid downstream skew.
    With ``keep_empty_files``, a file with no records produces one row with null ``fields``.
    """
    records_df = _parse_parts(_as_parts(files_df), with_header, keep_empty_files)
    num_cores = files_df.sparkSession.sparkContext.defaultParallelism
    if (
        SMALL_FILE_BYTES
        < get_input_bytes(files_df)
        < num_cores * get_max_partition_bytes(files_df.sparkSession)
    ):
        record_bucket = bucket_start("record_no", _RECORDS_PER_SHUFFLE_GROUP)
        return records_df.repartition(num_cores, "file_id", record_bucket)
    return records_df


def named_field(name: str) -> Column:
    """Return the first field whose ``header`` entry matches ``name``, or null if none does."""
    return F.get("fields", (F.array_position("header", name) - 1).cast("int"))


def publish_csv(rows: DataFrame, location: str) -> str:
    """Publish the rows as CSV files and return the output directory.

    Values round-trip unchanged, except for empty strings, which CSV cannot distinguish from null.
    """
    double_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, DoubleType)
    ]
    formatted_df = rows.withColumns(
        {name: to_plain_text(name) for name in double_columns}
    )
    return publish(formatted_df, location, "csv", **_WRITE_OPTIONS)


def _as_parts(files_df: DataFrame) -> DataFrame:
    part_columns = {
        "content": strip_byte_order_mark("content"),
        "first_record_no": F.lit(0),
    }
    return files_df.withColumns(part_columns)


def _parse_parts(
    parts_df: DataFrame, with_header: bool = False, keep_empty: bool = False
) -> DataFrame:
    """Parse each part's ``content`` into records, numbered from its ``first_record_no``."""
    passthrough_ddl = (
        parts_df.drop("content", "first_record_no").schema.toNullable().toDDL()
    )
    schema = f"{passthrough_ddl}, record_no bigint, fields array<string>"
    schema += ", header array<string>" if with_header else ""
    parts_df = parts_df.withColumn("content", F.make_valid_utf8("content"))
    return map_batches(
        parts_df, _parse, schema, with_header, keep_empty, large_csv.CHUNK_BYTES
    )


def _parse(
    batches: Batches, with_header: bool, keep_empty: bool, chunk_bytes: int
) -> Batches:
    for batch in batches:
        record_counts = np.zeros(len(batch), np.int64)
        last_header = pa.nulls(1, _FIELDS_TYPE)
        for records, rows in _iter_record_chunks(batch["content"], chunk_bytes):
            first_indices = np.searchsorted(rows, rows)
            parsed = _rows(
                batch,
                rows,
                record_counts[rows] + np.arange(len(rows)) - first_indices,
                records,
            )
            if with_header:
                # Only the first file can continue from the previous chunk; if so, reuse the last header.
                header_indices = np.where(record_counts[rows] > 0, 0, 1 + first_indices)
                headers = pa.concat_arrays([last_header, records]).take(header_indices)
                parsed = parsed.append_column("header", headers)
                last_header = headers[-1:]
            record_counts += np.bincount(rows, minlength=len(record_counts))
            yield parsed
        if keep_empty:
            rows = np.flatnonzero(record_counts == 0)
            placeholders = _rows(
                batch, rows, record_counts[rows], pa.nulls(len(rows), _FIELDS_TYPE)
            )
            yield (
                placeholders.append_column("header", placeholders["fields"])
                if with_header
                else placeholders
            )


def _rows(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    record_offsets: np.ndarray,
    records: pa.Array,
) -> pa.RecordBatch:
    parsed = batch.drop_columns(["content", "first_record_no"]).take(rows)
    record_numbers = batch["first_record_no"].to_numpy()[rows] + record_offsets
    return parsed.append_column("record_no", pa.array(record_numbers)).append_column(
        "fields", records
    )


def _iter_record_chunks(
    contents: pa.Array, chunk_bytes: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield parsed records and their source row indices, one chunk at a time.

    The chunk size grows only when a single record does not fit.
    """
    non_null_contents = contents.cast(pa.string()).fill_null("")
    terminated_contents = pc.binary_join_element_wise(non_null_contents, FILE_END, "")
    file_ends = np.cumsum(pc.binary_length(terminated_contents))
    start, size = 0, chunk_bytes
    while True:
        stop = min(start + size, file_ends[-1])
        chunk_file_ends = file_ends[(start < file_ends) & (file_ends <= stop)]
        records, record_ends = CsvText(
            terminated_contents.buffers()[2][start:stop]
        ).records(chunk_file_ends - start)
        if len(records):
            yield records, np.searchsorted(file_ends, start + record_ends)
        if stop == file_ends[-1]:
            return
        start, size = (
            (start + record_ends[-1], chunk_bytes)
            if len(records)
            else (start, 2 * size)
        )

"""Parallel reader for multi-line CSV files that are too large to load as a single value.

Spark's text source reads the lines of a file across many tasks, which concatenate them into chunks
of a few MB. A task that starts mid-file cannot know whether it is inside a quoted field, so it
computes the chunk's first and last record boundaries for both quote states. A prefix scan over this
metadata, one narrow row per chunk, resolves the actual state. Only records that span chunks then
need to be reassembled.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.operators.ordered import SlicedWindow
from reeltally.sources.csv_dialect import CsvText
from reeltally.sources.scratch import checkpoint_rows, materialise
from reeltally.tasks import Batches, map_batches

CHUNK_BYTES = 2**21
# Larger records raise an error. They usually mean an unclosed quote consumed the rest of the file.
MAX_RECORD_BYTES = 2**26

# Possible quote states at the start or end of a chunk.
_OUTSIDE, _INSIDE = _STATES = (0, 1)
# An outline is a chunk's metadata for one entry state: its exit state and how many records end in
# it. Bytes before ``head`` finish an earlier record, and bytes from ``tail`` on start a later one.
_OUTLINE_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("exit", "records", "head", "tail")]
)
_CHUNK_SCHEMA = (
    "file_id string, file_bytes bigint, block bigint, text binary, size int, "
    "outlines array<struct<exit: int, records: int, head: int, tail: int>>"
)


def read_lines(spark: SparkSession, location: str, above_bytes: int) -> DataFrame:
    """Read one ``text`` row per line from files larger than ``above_bytes``.

    Each ``block`` is an input split, which a single task reads in file order.
    """
    return (
        spark.read.text(location, lineSep="\n", recursiveFileLookup=True)
        .filter(F.col("_metadata.file_size") > above_bytes)
        .select(
            F.col("_metadata.file_path").alias("file_id"),
            F.col("_metadata.file_size").alias("file_bytes"),
            F.col("_metadata.file_block_start").alias("block"),
            F.concat("value", F.lit("\n")).cast("binary").alias("text"),
        )
    )


def split_at_record_boundaries(lines_df: DataFrame) -> DataFrame:
    """Split files into record-aligned parts with ``file_id``, ``first_record_no`` and ``content``.

    The chunks are checkpointed because Spark's input splits change when the cluster is resized.
    """
    chunks_df = map_batches(lines_df, _glue_chunks, _CHUNK_SCHEMA, CHUNK_BYTES)
    chunks_df = checkpoint_rows(
        chunks_df.withColumn("chunk", F.monotonically_increasing_id())
    )
    ranges_df = materialise(
        _compute_byte_ranges(_propagate_quote_state(chunks_df.drop("text")))
    )
    _validate_record_sizes(ranges_df)

    def extract_content(selected_ranges_df):
        content = F.substring(
            "text", F.col("start") + 1, F.col("stop") - F.col("start")
        )
        text_df = chunks_df.select("chunk", "text")
        return text_df.join(selected_ranges_df, "chunk").withColumn("content", content)

    key_cols = ["file_id", "first_record_no"]
    fragments = F.sort_array(F.collect_list(F.struct("block", "chunk", "content")))[
        "content"
    ]
    merged_content = F.array_join(fragments.cast("array<string>"), "").alias("content")
    spanning_df = (
        extract_content(ranges_df.filter("crosses"))
        .groupBy(*key_cols)
        .agg(merged_content)
    )
    complete_df = extract_content(ranges_df.filter(~F.col("crosses")))
    return complete_df.select(*key_cols, F.col("content").cast("string")).union(
        spanning_df
    )


def _glue_chunks(batches: Batches, chunk_bytes: int) -> Batches:
    for batch in batches:
        line_ends = np.cumsum(pc.binary_length(batch["text"]))
        lines = pa.table(batch).append_column(
            "chunk", pa.array(line_ends // chunk_bytes)
        )
        keys = ["file_id", "file_bytes", "block"]
        chunks = lines.group_by([*keys, "chunk"], use_threads=False).aggregate(
            [("text", "list")]
        )
        chunks = chunks.sort_by("chunk")
        texts = pc.binary_join(chunks["text_list"], pa.scalar(b"", batch["text"].type))
        outlines = [
            [_compute_outline(text.as_buffer(), state) for state in _STATES]
            for text in texts
        ]
        columns = {name: chunks[name] for name in keys} | {
            "text": texts,
            "size": pc.binary_length(texts),
            "outlines": pa.array(outlines, pa.list_(_OUTLINE_TYPE)),
        }
        yield from pa.table(columns).to_batches()


def _compute_outline(content: pa.Buffer, entry: int) -> tuple[int, int, int, int]:
    csv_text = CsvText(content, inside=entry == _INSIDE)
    record_ends = csv_text.record_ends().tolist()
    head_end = min(record_ends, default=len(content)) if entry == _INSIDE else 0
    tail_start = (
        max(record_ends, default=head_end) if csv_text.ends_inside else len(content)
    )
    return (
        _INSIDE if csv_text.ends_inside else _OUTSIDE,
        len(record_ends),
        head_end,
        tail_start,
    )


def _propagate_quote_state(chunks_df: DataFrame) -> DataFrame:
    """Resolve each chunk's ``entry`` state, ``outline`` and per-file ``earlier_records`` count.

    A chunk preserves the quote state, toggles it, or resets it to a fixed value. Its entry state is
    therefore the last reset value (unquoted if none), inverted once for each toggle since then.
    """
    outside_exit, inside_exit = (F.col("outlines")[state]["exit"] for state in _STATES)
    toggle_count, size = F.col("flips"), F.col("size")
    reset_state = F.struct(
        "block", "chunk", (inside_exit + toggle_count).alias("state")
    )
    entry_state = (
        (F.coalesce("settled.state", F.lit(_OUTSIDE)) + toggle_count) % 2
    ).cast("int")
    outline = F.col("outlines")[entry_state]
    return (
        SlicedWindow.of(chunks_df, ["file_id"], ["block", "chunk"])
        .accumulate(
            sums_before={
                "flips": (outside_exit > inside_exit).cast("int"),
                "earlier_bytes": size,
            },
            group_sums={"line_bytes": size},
        )
        .accumulate(
            maxima_before={"settled": F.when(outside_exit == inside_exit, reset_state)}
        )
        .accumulate(sums_before={"earlier_records": outline["records"]})
        .rows.withColumns({"entry": entry_state, "outline": outline})
    )


def _compute_byte_ranges(chunks_df: DataFrame) -> DataFrame:
    """Return the non-empty ``[start, stop)`` byte ranges of each chunk's head, middle and tail.

    The text source strips the three-byte BOM and does not report whether the file ended with a
    newline. The file size is used to detect whether an extra trailing newline was added.
    """
    size = F.col("size")
    prior_records = F.col("earlier_records")
    outline = F.col("outline")
    is_last_chunk = F.col("earlier_bytes") + size == F.col("line_bytes")
    has_extra_newline = is_last_chunk & (
        F.col("line_bytes") - F.col("file_bytes")
    ).isin(1, 1 - 3)

    def build_range(start, stop, record_no, spans_chunks):
        return F.struct(
            start.alias("start"),
            F.least(stop, size - has_extra_newline.cast("int")).alias("stop"),
            record_no.alias("first_record_no"),
            F.lit(spans_chunks).alias("crosses"),
        )

    ranges = F.array(
        build_range(F.lit(0), outline["head"], prior_records, True),
        build_range(
            outline["head"], outline["tail"], prior_records + F.col("entry"), False
        ),
        build_range(outline["tail"], size, prior_records + outline["records"], True),
    )
    return chunks_df.select("file_id", "block", "chunk", F.inline(ranges)).filter(
        "start < stop"
    )


def _validate_record_sizes(ranges_df: DataFrame) -> None:
    record_sizes = ranges_df.filter("crosses").groupBy("file_id", "first_record_no")
    record_sizes = record_sizes.agg(F.sum(F.col("stop") - F.col("start")).alias("size"))
    if oversized := record_sizes.filter(F.col("size") > MAX_RECORD_BYTES).first():
        raise ValueError(
            f"record {oversized.first_record_no} of {oversized.file_id} has {oversized.size} bytes; "
            "is a quote not closed?"
        )

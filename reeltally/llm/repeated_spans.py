"""Remove repeated spans from a corpus using a depth-limited suffix sort.

A *window* is the first ``min_bytes`` bytes of a suffix. Sorting suffixes to that depth makes equal
windows adjacent, so a window is repeated if it ties with another. Shuffling one row per suffix
would move many times the corpus size, so the leading radix digit is one that dozens of
neighbouring suffixes share: the bytes at the window's *anchor* (see ``suffix_sort``).

1. Spark groups runs of windows by a hash of that digit. A group with a single run contains only
   unique windows, which resolves most of the corpus.
2. The remaining runs are extracted as *pieces* of text and bucketed by digit. Identical pieces are
   deduplicated, and buckets that are still oversized are split using a longer digit.
3. Each task finishes the radix sort of its buckets on the raw bytes.

Only unique windows are joined back to their documents. A passage with a billion copies therefore
collapses to one row before a shuffle and is never joined to its duplicates. Hashes are used only
to partition the pieces, so the result is exact.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm import arrays
from reeltally.llm.documents import select_binary_text
from reeltally.llm.hashing import span_hashes
from reeltally.llm.suffix_sort import (
    Runs,
    num_anchor_candidates,
    iter_anchored_runs,
    find_repeated_suffixes,
)
from reeltally.operators.skew import join_lookup
from reeltally.sources.scratch import Workspace, materialise
from reeltally.tasks import Batches, map_batches

# Maximum number of distinct pieces per bucket passed to the sort.
BUCKET_PIECES = 2048
# Number of parts that each pass splits the pieces of an oversized bucket into.
_FAN_OUT = 8

# Join key that distinguishes texts even when ids are null or duplicated.
_TEXT_KEY = ["id", "checksum"]
_POSITION_SCHEMA = "id long, checksum int, start int"


def remove_repeated_spans(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    Texts are treated as UTF-8 bytes. Occurrences may be in the same document and may overlap, but
    never cross a document boundary. All occurrences are removed, including the first.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as byte
    offsets ``[start, stop)``, and the ``kept`` bytes, which may begin or end inside a character.
    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Ids may be null
    or duplicated; a duplicate row counts as another occurrence. Other columns are ignored.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    texts = select_binary_text(docs).withColumns(
        {"id": F.coalesce("doc_id", F.xxhash64("text")), "checksum": F.hash("text")}
    )
    with Workspace(docs.sparkSession, "suffixes") as workspace:
        unique_runs = workspace.save(
            _merge_ranges_per_text(_find_unique_runs(texts, min_bytes))
        )
        schema = f"{_POSITION_SCHEMA}, lead int, piece binary"
        pieces = map_batches(
            texts.join(unique_runs, _TEXT_KEY, "left"), _cut_pieces, schema, min_bytes
        )
        # Neighbouring pieces overlap, so they compress well with zstd.
        buckets = _split_into_buckets(
            workspace, workspace.save(pieces, compression="zstd"), min_bytes
        )
        buckets = buckets.repartition("bucket").sortWithinPartitions("bucket")
        ranges_from_sort = map_batches(
            buckets, _sort_buckets, f"{_POSITION_SCHEMA}, stop int", min_bytes
        )
        ranges_from_runs = unique_runs.select(
            *_TEXT_KEY, F.inline(F.arrays_zip("starts", "stops"))
        )
        unique_ranges = materialise(
            _merge_ranges_per_text(ranges_from_sort.union(ranges_from_runs))
        )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"
    return map_batches(
        texts.join(unique_ranges, _TEXT_KEY, "left"), _remove_spans, schema, min_bytes
    )


def _find_unique_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return the runs of windows whose leading digit is not shared with any other run."""
    runs = map_batches(
        texts, _hash_anchors, f"{_POSITION_SCHEMA}, stop int, digit long", window
    )
    position_aggs = [F.min(name).alias(name) for name in (*_TEXT_KEY, "start", "stop")]
    return (
        runs.groupBy("digit")
        .agg(F.count("*").alias("runs"), *position_aggs)
        .filter(F.col("runs") == 1)
    )


def _merge_ranges_per_text(runs: DataFrame) -> DataFrame:
    """Collect each text's disjoint ranges into sorted start/stop arrays, merging adjacent ones."""
    starts = F.collect_list("start")
    stops = F.collect_list("stop")
    return runs.groupBy(*_TEXT_KEY).agg(
        F.sort_array(F.array_except(starts, stops)).alias("starts"),
        F.sort_array(F.array_except(stops, starts)).alias("stops"),
    )


def _split_into_buckets(
    workspace: Workspace, pieces: DataFrame, window: int
) -> DataFrame:
    """Bucket distinct pieces, at most ``BUCKET_PIECES`` per bucket, keeping equal windows together.

    In the worst case, splitting stops when each piece is a single window in its own bucket.
    """
    width = num_anchor_candidates(window)
    completed = []
    current = workspace.save(
        _deduplicate_and_bucket(pieces.withColumn("copies", F.lit(1)), width, window)
    )
    workspace.release(pieces)
    while width > 1:
        bucket_sizes = current.groupBy("bucket").count()
        oversized = workspace.save(bucket_sizes.filter(F.col("count") > BUCKET_PIECES))
        if oversized.isEmpty():
            break
        flagged = join_lookup(
            current, oversized, ["bucket"], ["piece"], "left", sizes="count"
        )
        completed.append(flagged.filter(F.col("count").isNull()).drop("count"))
        width = max(width // _FAN_OUT, 1)
        split_pieces = _split_at_cell_boundaries(
            flagged.filter(F.col("count").isNotNull()), width, window
        )
        current = workspace.save(_deduplicate_and_bucket(split_pieces, width, window))
    return reduce(DataFrame.unionByName, completed, current)


def _cell_index(lead: Column, width: int) -> Column:
    """Map a *lead* (the anchor's offset in a window) to its *cell*, a bin of ``width`` leads."""
    return F.floor(lead / width).cast("int")


def _deduplicate_and_bucket(pieces: DataFrame, width: int, window: int) -> DataFrame:
    """Deduplicate pieces and bucket them by the bytes common to all windows in their cell.

    The position of a merged piece is meaningless but never used, as none of its windows is unique.
    """
    lead = F.col("lead")
    shared_bytes = F.substring("piece", lead % width + 1, F.lit(window - width + 1))
    position_aggs = [F.min(name).alias(name) for name in (*_TEXT_KEY, "start")]
    deduplicated = pieces.groupBy("lead", "piece").agg(
        F.sum("copies").alias("copies"), *position_aggs
    )
    return deduplicated.withColumn(
        "bucket", F.xxhash64(_cell_index(lead, width), shared_bytes)
    )


def _split_at_cell_boundaries(pieces: DataFrame, width: int, window: int) -> DataFrame:
    """Split pieces so that each covers a single cell. Leads decrease with each successive window."""
    first_lead = F.col("lead")
    last_lead = first_lead - (F.length("piece") - window)
    cells = F.sequence(_cell_index(last_lead, width), _cell_index(first_lead, width))
    max_lead = F.least(first_lead, F.col("cell") * width + width - 1)
    min_lead = F.greatest(last_lead, F.col("cell") * width)
    return pieces.withColumn("cell", F.explode(cells)).select(
        *_TEXT_KEY,
        "copies",
        (F.col("start") + first_lead - max_lead).alias("start"),
        max_lead.alias("lead"),
        F.substring(
            "piece", first_lead - max_lead + 1, max_lead - min_lead + window
        ).alias("piece"),
    )


def _find_candidate_windows(batch: pa.RecordBatch, offsets: np.ndarray, window: int):
    """Return the ranges of start positions of windows not yet known to be unique."""
    starts = [np.maximum(offsets[1:] - window + 1, offsets[:-1])]
    stops = [offsets[1:]]
    if "starts" in batch.schema.names:
        base_offsets = np.repeat(
            offsets[:-1], batch["starts"].value_lengths().fill_null(0)
        )
        starts.append(base_offsets + batch["starts"].flatten().to_numpy())
        stops.append(base_offsets + batch["stops"].flatten().to_numpy())
    gap_starts = np.sort(np.concatenate([[0], *stops]))[:-1]
    gap_stops = np.sort(np.concatenate(starts))
    is_nonempty = gap_starts < gap_stops
    return gap_starts[is_nonempty], gap_stops[is_nonempty]


def _coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside the given sorted, disjoint ranges."""
    edges = np.concatenate([[0], np.column_stack([starts, stops]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def _iter_candidate_runs(
    batches: Batches, window: int
) -> Iterator[tuple[dict, np.ndarray, Runs]]:
    """Yield candidate runs as (position columns, byte slice, runs relative to that slice)."""
    for batch in arrays.split_batches(batches):
        data, offsets = arrays.flatten_bytes(batch["text"])
        candidate_mask = _coverage_mask(
            *_find_candidate_windows(batch, offsets, window), len(data)
        )
        for runs in iter_anchored_runs(data, candidate_mask, window):
            rows = np.searchsorted(offsets, runs.starts, "right") - 1
            position_cols = {name: batch[name].to_numpy()[rows] for name in _TEXT_KEY}
            position_cols["start"] = (runs.starts - offsets[rows]).astype(np.int32)
            start, stop = runs.starts[0], runs.stops[-1] + window
            yield position_cols, data[start:stop], Runs(
                *(positions - start for positions in runs)
            )


def _hash_anchors(batches: Batches, window: int) -> Batches:
    shared_length = window - num_anchor_candidates(window) + 1
    for position_cols, data, runs in _iter_candidate_runs(batches, window):
        stops = position_cols["start"] + (runs.stops - runs.starts).astype(np.int32)
        digits = span_hashes(data, runs.anchors, np.full(len(stops), shared_length))
        yield pa.record_batch(
            {**position_cols, "stop": stops, "digit": digits.view(np.int64)}
        )


def _cut_pieces(batches: Batches, window: int) -> Batches:
    for position_cols, data, runs in _iter_candidate_runs(batches, window):
        text, leads = data.tobytes(), (runs.anchors - runs.starts).astype(np.int32)
        bounds = zip(
            runs.starts.tolist(), (runs.stops + window - 1).tolist(), strict=True
        )
        pieces = pa.array([text[start:stop] for start, stop in bounds], pa.binary())
        yield pa.record_batch({**position_cols, "lead": leads, "piece": pieces})


def _rebatch_by_bucket(batches: Batches) -> Batches:
    """Regroup rows sorted by bucket into small batches without splitting any bucket."""
    pending = []
    for batch in batches:
        for start in range(0, len(batch), BUCKET_PIECES):
            rows = pa.concat_batches([*pending, batch.slice(start, BUCKET_PIECES)])
            last_bucket_start = arrays.run_offsets(rows["bucket"].to_numpy())[-2]
            pending = [rows[last_bucket_start:]]
            if last_bucket_start:
                yield rows[:last_bucket_start]
    yield from pending


def _sort_buckets(batches: Batches, window: int) -> Batches:
    """Suffix-sort each bucket and yield the ranges of unique windows."""
    for batch in _rebatch_by_bucket(batches):
        data, offsets = arrays.flatten_bytes(batch["piece"])
        window_counts = np.diff(offsets) - window + 1
        suffixes = arrays.ranges(offsets[:-1], window_counts)
        # Equal windows have the same bucket and the same lead.
        bucket_indices = arrays.parent_indices(
            arrays.run_offsets(batch["bucket"].to_numpy())
        )
        anchors = offsets[:-1] + batch["lead"].to_numpy()
        digits = np.repeat(bucket_indices * window + anchors, window_counts) - suffixes

        is_singleton = batch["copies"].to_numpy() == 1
        is_unique = _coverage_mask(
            offsets[:-1][is_singleton],
            (offsets[:-1] + window_counts)[is_singleton],
            len(data),
        )
        is_unique[find_repeated_suffixes(data, suffixes, digits, window)] = False
        edges = np.union1d(arrays.run_offsets(is_unique), offsets)
        starts = edges[:-1][is_unique[edges[:-1]]]
        stops = edges[1:][is_unique[edges[:-1]]]
        rows = np.searchsorted(offsets, starts, "right") - 1
        shift = batch["start"].to_numpy()[rows] - offsets[rows]
        yield pa.record_batch(
            {
                **{name: batch[name].to_numpy()[rows] for name in _TEXT_KEY},
                "start": (starts + shift).astype(np.int32),
                "stop": (stops + shift).astype(np.int32),
            }
        )


def _remove_spans(batches: Batches, window: int) -> Batches:
    """Remove the remaining candidate windows, all of which are now known to be repeated."""
    for batch in arrays.split_batches(batches):
        data, offsets = arrays.flatten_bytes(batch["text"])
        starts, stops = _find_candidate_windows(batch, offsets, window)
        stops += window - 1
        rows = np.searchsorted(offsets, starts, "right") - 1
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = (starts[1:] > stops[:-1]) | (rows[1:] != rows[:-1])
        starts = starts[is_span_start]
        stops = stops[np.roll(is_span_start, -1)]
        rows = rows[is_span_start]

        span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
        kept_offsets = offsets - arrays.lengths_to_offsets(stops - starts)[span_offsets]
        spans = pa.StructArray.from_arrays(
            [starts - offsets[rows], stops - offsets[rows]], ["start", "stop"]
        )
        kept_bytes = data[~_coverage_mask(starts, stops, len(data))]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": arrays.to_list_array(spans, span_offsets),
                "kept": arrays.to_binary_array(kept_bytes, kept_offsets),
            }
        )

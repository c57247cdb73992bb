"""N-gram counts, serialized into compact blocks for shuffling.

A corpus has nearly as many distinct n-grams as words, so one Spark row per n-gram would take
several times the size of the text. Instead, each task pre-aggregates its counts and emits one row
per shard, with each column encoded as a sequence of varints.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from reeltally.llm import arrays
from reeltally.llm.hashing import sequence_hashes
from reeltally.tasks import Batches

# Minimum number of incoming counts that a task buffers before merging them.
_MERGE_ROWS = 2_000_000
# Thresholds at which a varint needs one more byte.
_BYTE_LIMITS = np.array([128**count for count in range(1, 10)], np.uint64)


class Counts(NamedTuple):
    """Equal-length n-grams (``words``) and their counts (``numbers``), one column per n-gram."""

    words: np.ndarray
    numbers: np.ndarray

    def summed(self, order: np.ndarray | None = None) -> Self:
        """Sum the counts of equal n-grams that are adjacent in ``order`` (default: hash order)."""
        if order is None:
            order = np.argsort(sequence_hashes(self.words))
        words = self.words.take(order, axis=1)
        run_offsets = arrays.run_offsets(*words)
        sums = [
            np.diff(arrays.lengths_to_offsets(row[order])[run_offsets])
            for row in self.numbers
        ]
        return Counts(words.take(run_offsets[:-1], axis=1), np.stack(sums))

    def packed(self, shards: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Return the distinct shards and a block for each. N-grams must be sorted by shard."""
        offsets = arrays.run_offsets(shards)
        columns = [
            _encode_varints(row, offsets)
            for row in (*self.words, *self.numbers.view(np.uint64))
        ]
        shard_order = (
            np.arange(len(columns) * (len(offsets) - 1))
            .reshape(len(columns), -1)
            .T.ravel()
        )
        values = pa.concat_arrays(columns).take(shard_order)
        return shards[offsets[:-1]], arrays.to_list_array(
            values, np.arange(len(offsets)) * len(columns)
        )

    @classmethod
    def unpacked(cls, batches: Batches, length: int, numbers: int) -> Self:
        """Decode the ``block`` column and return the aggregated counts, sorted by hash."""
        width = length + numbers

        def merge_chunks(chunks):
            rows = np.concatenate(chunks, axis=1)
            chunks.clear()
            return cls(rows[:length], rows[length:].view(np.int64)).summed()

        buffer = [np.zeros((width, 0), np.uint64)]
        for batch in batches:
            values = batch["block"].flatten()
            column_indices = np.arange(len(values)).reshape(-1, width).T
            buffer.append(
                np.stack(
                    [
                        _decode_varints(values.take(indices))
                        for indices in column_indices
                    ]
                )
            )
            if sum(chunk.shape[1] for chunk in buffer[1:]) >= max(
                _MERGE_ROWS, buffer[0].shape[1]
            ):
                merged = merge_chunks(buffer)
                buffer.append(
                    np.concatenate([merged.words, merged.numbers.view(np.uint64)])
                )
        return merge_chunks(buffer)


def _encode_varints(numbers: np.ndarray, run_offsets: np.ndarray) -> pa.Array:
    """Encode each run as little-endian base-128 varints; the high bit marks a value's last byte."""
    sizes = np.ones(len(numbers), np.int64)
    for limit in _BYTE_LIMITS[_BYTE_LIMITS <= numbers.max(initial=0)]:
        sizes += numbers >= limit
    offsets = arrays.lengths_to_offsets(sizes)
    shifts = 7 * arrays.ranges(0, sizes).view(np.uint64)
    data = (np.repeat(numbers, sizes) >> shifts).astype(np.uint8) & 127
    data[offsets[1:] - 1] |= 128
    return arrays.to_binary_array(data, offsets[run_offsets])


def _decode_varints(values: pa.Array) -> np.ndarray:
    data, _ = arrays.flatten_bytes(values)
    offsets = np.concatenate([[0], np.flatnonzero(data >= 128) + 1])
    shifted = (data & 127).astype(np.uint64) << 7 * arrays.ranges(
        0, np.diff(offsets)
    ).view(np.uint64)
    return np.diff(arrays.lengths_to_offsets(shifted.view(np.int64))[offsets]).view(
        np.uint64
    )

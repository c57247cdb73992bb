"""Moving between Arrow batches and flat numpy arrays inside a task.

Values of varying length are held as one flat array with ``offsets``: value ``i`` is
``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reeltally.tasks import Batches


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of values with these lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element of a flat array, the number of the value that it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges with these starts and lengths, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs in which none of the columns changes."""
    begins = np.ones(len(columns[0]) + 1, bool)
    begins[1:-1] = False
    for column in columns:
        begins[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(begins)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of strings or binary values without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """A column of arrays."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """A column with an array for each row of the matrix."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def split_batches(
    batches: Batches, max_bytes: int = 2**20, max_rows: int = 10_000
) -> Batches:
    """Cut batches so that their ``text`` has ``max_bytes`` at most, or is a single text."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < len(batch):
            fitting = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            rows = int(np.clip(fitting, 1, max_rows))
            yield batch.slice(start, rows)
            start += rows


def iter_groups(batches: Batches, *keys: str) -> Iterator[tuple[tuple, Batches]]:
    """Each group of a partition that is sorted by the keys, as a stream of batches."""

    def parts():
        for batch in batches:
            columns = (batch[key].to_numpy(zero_copy_only=False) for key in keys)
            for start, stop in pairwise(run_offsets(*columns)):
                yield tuple(batch[key][start].as_py() for key in keys), batch[
                    start:stop
                ]

    for key, group in groupby(parts(), itemgetter(0)):
        yield key, map(itemgetter(1), group)

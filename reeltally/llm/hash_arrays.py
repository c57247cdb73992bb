"""A read-only map from 64-bit hashes to counts, stored as sorted arrays for memory mapping."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from reeltally.llm import arrays, storage


class HashArray(NamedTuple):
    """A sorted array of hashes that uses six or seven bytes per entry.

    The leading bits of a hash are not stored. They index a slot of about a dozen entries, which is
    binary-searched on ``tails``. With 32-bit tails, the false positive rate is about 1 in 300
    million lookups regardless of array size; 64-bit tails preserve the full hash.

    Attributes:
        slots: Slot offsets. The number of slots is a power of two.
        tails: The hash bits that follow the slot index, for each entry.
        codes: Each entry's column index in ``counts``.
        counts: One column per distinct combination of counts. Column 0 is for missing hashes.
    """

    slots: np.ndarray
    tails: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, hashes: np.ndarray, counts: np.ndarray, tail_type: type = np.uint32
    ) -> Self:
        """Build from unique hashes in ascending order, with one column of ``counts`` per hash."""
        slot_bits = max(len(hashes).bit_length() - 4, 1)
        slots, tails = _split(hashes, slot_bits, np.dtype(tail_type))
        codes = np.zeros(len(hashes), np.int64)
        for row in counts:
            codes = _dense_ids(codes * len(hashes) + _dense_ids(row))
        distinct_counts = np.zeros((len(counts), codes.max(initial=0) + 1), np.int64)
        distinct_counts[:, codes] = counts
        return cls(
            arrays.lengths_to_offsets(
                np.bincount(slots, minlength=2**slot_bits)
            ).astype(np.int32),
            tails,
            codes.astype(np.min_scalar_type(distinct_counts.shape[1] - 1)),
            distinct_counts,
        )

    @classmethod
    def read(cls, location: str) -> Self:
        """Open a saved array. On a mounted filesystem, pages are loaded lazily on lookup."""
        slots, tails, codes, counts = pa.ipc.open_file(
            storage.read_buffer(location)
        ).get_batch(0)
        matrix = counts.values.values.to_numpy().reshape(len(counts.values), -1)
        return cls(
            *(column.values.to_numpy() for column in (slots, tails, codes)), matrix
        )

    def write(self, location: str) -> None:
        """Save as an Arrow file with a single row."""
        fields = self._replace(
            counts=arrays.matrix_to_list_array(self.counts)
        )._asdict()
        batch = pa.record_batch(
            {
                name: arrays.to_list_array(values, [0, len(values)])
                for name, values in fields.items()
            }
        )
        with storage.create(location) as file, pa.ipc.new_file(
            file, batch.schema
        ) as writer:
            writer.write_batch(batch)

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return one column of counts per hash, with zeros for missing hashes."""
        if not len(self.tails) or not len(hashes):
            return np.zeros((len(self.counts), len(hashes)), np.int64)
        slots, tails = _split(
            hashes, len(self.slots).bit_length() - 1, self.tails.dtype
        )
        first = self.slots.take(slots)
        last = self.slots[1:].take(slots) - 1
        indices = np.minimum(first, last)
        for power in reversed(range(int((last - first).max()).bit_length())):
            probe_indices = np.minimum(indices + 2**power, last)
            indices += (probe_indices - indices) * (
                self.tails.take(probe_indices) <= tails
            )
        found = (first <= last) & (self.tails.take(indices) == tails)
        return self.counts.take(self.codes.take(indices) * found, axis=1)


def _split(
    hashes: np.ndarray, slot_bits: int, tail_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    tails = hashes << slot_bits >> (64 - 8 * tail_type.itemsize)
    return (hashes >> (64 - slot_bits)).view(np.int64), tails.astype(tail_type)


def _dense_ids(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode values as consecutive ids starting at 1."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64) + 1

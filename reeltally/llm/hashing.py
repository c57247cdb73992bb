"""Vectorised 64-bit hashing of byte spans, words and word sequences over batches of texts."""

import string
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reeltally.llm.arrays import flatten_bytes, lengths_to_offsets, ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

# LOW_BYTE_MASKS[n] selects the first n bytes of a little-endian integer.
LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def sequence_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Hash each row across the columns. The result depends on column order."""
    hashes = np.uint64(0)
    for column in columns:
        hashes = mix64(column + GOLDEN_GAMMA + hashes)
    return hashes


def scale_to_range(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map hashes uniformly to ``[0, num_buckets)`` using their high bits, preserving order."""
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each byte span. Spans must be non-empty."""
    values = sliding_uint64(data)
    hashes = mix64(values[starts] & LOW_BYTE_MASKS.take(lengths, mode="clip"))
    # Most words fit in eight bytes. For longer ones, add the hashes of the remaining chunks.
    long_spans = np.flatnonzero(lengths > 8)
    chunk_counts = (lengths[long_spans] - 1) >> 3
    offsets = lengths_to_offsets(chunk_counts)
    positions = ranges(1, chunk_counts)
    chunks = values[np.repeat(starts[long_spans], chunk_counts) + 8 * positions]
    chunks[offsets[1:] - 1] &= LOW_BYTE_MASKS[lengths[long_spans] - 8 * chunk_counts]
    prefix_sums = lengths_to_offsets(
        mix64(mix64(chunks) + positions.view(np.uint64) * GOLDEN_GAMMA).view(np.int64)
    )
    hashes[long_spans] += np.diff(prefix_sums[offsets]).view(np.uint64)
    return mix64(hashes + lengths.view(np.uint64))


def word_hashes(
    texts: pa.Array, separators: str = string.whitespace
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII ``separators``, lowercase A-Z, and return word hashes and offsets."""
    translation_table = bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    boundaries = np.flatnonzero(np.diff(data != ord(" "), prepend=False))
    starts, stops = boundaries[0::2], boundaries[1::2]
    return span_hashes(data, starts, stops - starts), np.searchsorted(starts, offsets)


def ngram_hashes(
    words: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's word n-grams, along with per-text offsets."""
    counts = np.maximum(np.diff(offsets) - n + 1, 0)
    rolling_hashes = np.zeros(max(len(words) - n + 1, 0), np.uint64)
    for i in range(n):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += words[i : i + len(rolling_hashes)]
    return mix64(rolling_hashes[ranges(offsets[:-1], counts)]), lengths_to_offsets(
        counts
    )

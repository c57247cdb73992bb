"""NumPy kernels for repeated-span detection: anchor selection and suffix sorting."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from reeltally.llm.arrays import run_offsets
from reeltally.llm.hashing import LOW_BYTE_MASKS, GOLDEN_GAMMA, sliding_uint64

# A position within a block fits in 16 bits, so it can be packed with a 16-bit hash.
_BLOCK_SIZE = 2**16


class Runs(NamedTuple):
    """Runs of consecutive windows that share an anchor, as byte offsets into a batch."""

    starts: np.ndarray
    stops: np.ndarray
    anchors: np.ndarray


def num_anchor_candidates(window: int) -> int:
    """Return how many of a window's leading positions can be its anchor, always a power of two.

    More candidates produce longer runs, but fewer bytes shared by all windows in a run.
    """
    return min(1 << (max(2 * window // 3, 1).bit_length() - 1), _BLOCK_SIZE // 4)


def iter_anchored_runs(
    data: np.ndarray, start_mask: np.ndarray, window: int
) -> Iterator[Runs]:
    """Group the windows that start where ``start_mask`` is true by anchor, one block at a time.

    A window's anchor is its leftmost position with the minimum hash, as in winnowing (Schleimer et
    al., 2003). It depends only on the window's bytes, so equal windows have the same anchor offset.
    """
    num_candidates = num_anchor_candidates(window)
    byte_mask = LOW_BYTE_MASKS[min(window - num_candidates + 1, 8)]
    values = sliding_uint64(data)
    positions = np.arange(_BLOCK_SIZE, dtype=np.uint32)
    for base in range(0, len(data), _BLOCK_SIZE - num_candidates):
        block_mask = start_mask[
            base : min(
                base + _BLOCK_SIZE - num_candidates, max(len(data) - window + 1, 0)
            )
        ]
        if not block_mask.any():
            continue
        block = values[base : base + len(block_mask) + num_candidates - 1] & byte_mask
        minimizers = (block * GOLDEN_GAMMA >> 48).astype(np.uint32) << 16 | positions[
            : len(block)
        ]
        for step in range(num_candidates.bit_length() - 1):
            minimizers = np.minimum(minimizers[: -(2**step)], minimizers[2**step :])
        offsets = run_offsets(minimizers, block_mask)
        run_mask = block_mask[offsets[:-1]]
        starts = offsets[:-1][run_mask]
        stops = offsets[1:][run_mask]
        yield Runs(
            base + starts,
            base + stops,
            base + (minimizers[starts] & 0xFFFF).astype(np.int64),
        )


def find_repeated_suffixes(
    data: np.ndarray, suffixes: np.ndarray, leading_digits: np.ndarray, depth: int
) -> np.ndarray:
    """Return the suffixes that share their first ``depth`` bytes with another suffix.

    Uses a most-significant-digit radix sort that stops at ``depth``. After sorting by the given
    leading digit, each pass sorts the groups that are still tied by their next eight bytes and
    drops singleton groups. The remaining groups are exactly the repeated windows.
    """
    order = np.argsort(leading_digits)
    is_group_start = np.zeros(len(suffixes), bool)
    is_group_start[run_offsets(leading_digits[order])[:-1]] = True
    suffixes, is_group_start = _filter_tied_suffixes(suffixes[order], is_group_start)
    values = sliding_uint64(data)
    for offset in range(0, depth, 8):
        digits = values[suffixes + offset] & LOW_BYTE_MASKS[min(depth - offset, 8)]
        mismatches = (digits[1:] != digits[:-1]) & ~is_group_start[1:]
        if not mismatches.any():
            continue
        group_ids = np.cumsum(is_group_start)
        needs_sort = np.zeros(group_ids[-1] + 1, bool)
        needs_sort[group_ids[1:][mismatches]] = True
        indices_to_sort = np.flatnonzero(needs_sort[group_ids])
        order = indices_to_sort[
            np.lexsort((digits[indices_to_sort].byteswap(), group_ids[indices_to_sort]))
        ]
        suffixes[indices_to_sort], digits[indices_to_sort] = (
            suffixes[order],
            digits[order],
        )
        is_group_start[1:] |= digits[1:] != digits[:-1]
        suffixes, is_group_start = _filter_tied_suffixes(suffixes, is_group_start)
    return suffixes


def _filter_tied_suffixes(
    suffixes: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_tied = ~(is_group_start & np.roll(is_group_start, -1))
    return suffixes[is_tied], is_group_start[is_tied]

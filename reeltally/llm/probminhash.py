"""Weighted shingles, ProbMinHash signatures, and the probability Jaccard similarity they estimate.

See Ertl, "ProbMinHash: A Class of Locality-Sensitive Hash Algorithms for the (Probability) Jaccard
Similarity" (2020), and Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index of
Probability Distributions" (2018).
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reeltally.llm import arrays
from reeltally.llm.hashing import (
    GOLDEN_GAMMA,
    mix64,
    ngram_hashes,
    scale_to_range,
    word_hashes,
)

_MAX_DRAWS = 256


class ShingleBags(NamedTuple):
    """The distinct shingles of a batch of texts, sorted per text; weights are occurrence counts."""

    shingles: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def of_text(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingles and weights of the text at ``index``."""
        text_slice = slice(self.offsets[index], self.offsets[index + 1])
        return self.shingles[text_slice], self.weights[text_slice]


def shingle_bags(texts: pa.Array, shingle_words: int) -> ShingleBags:
    """Build each text's bag of shingles, padding short texts to one shingle if they have words."""
    words, offsets = word_hashes(texts)
    lengths = np.diff(offsets)
    padding = np.where(lengths > 0, np.maximum(shingle_words - lengths, 0), 0)
    words = np.insert(words, np.repeat(offsets[1:], padding), 0)
    shingles, offsets = ngram_hashes(
        words, arrays.lengths_to_offsets(lengths + padding), shingle_words
    )
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    run_offsets = arrays.run_offsets(shingles, arrays.parent_indices(offsets))
    return ShingleBags(
        shingles[run_offsets[:-1]],
        np.diff(run_offsets),
        np.searchsorted(run_offsets, offsets),
    )


def compute_signatures(bags: ShingleBags, num_slots: int) -> np.ndarray:
    """Compute a ProbMinHash signature of ``num_slots`` shingles for each text.

    Two signatures match in a given slot with probability equal to their texts' similarity.

    Every shingle drives a Poisson process, seeded by its hash, whose rate is its weight. Each
    arrival goes to a random slot, which keeps the shingle that arrives first. A shingle stops once
    its arrival time exceeds every slot's current minimum, so in a long text most need one draw.
    """
    num_texts = len(bags.offsets) - 1
    min_times = np.full(num_texts * num_slots, np.inf)
    signatures = np.zeros(num_texts * num_slots, np.uint64)
    shingles = bags.shingles
    weights = bags.weights
    text_indices = arrays.parent_indices(bags.offsets)
    last_times = np.zeros(len(shingles))
    total_draws = 0
    while len(shingles):
        num_draws = min(max(total_draws // 2, 1), _MAX_DRAWS)
        steps = (
            np.arange(total_draws + 1, total_draws + num_draws + 1, dtype=np.uint64)
            * GOLDEN_GAMMA
        )
        random_bits = mix64(shingles + steps[:, None])
        times = (
            np.log(((random_bits & (2**40 - 1)).view(np.int64) + 0.5) / 2**40)
            / -weights
        )
        times[0] += last_times
        for previous, current in pairwise(times):
            current += previous
        slots = (
            text_indices * num_slots + scale_to_range(random_bits, num_slots)
        ).ravel()
        np.minimum.at(min_times, slots, times.ravel())
        min_indices = np.flatnonzero(min_times[slots] == times.ravel())
        signatures[slots[min_indices]] = shingles[min_indices % len(shingles)]

        active = np.flatnonzero(
            times[-1]
            < min_times.reshape(num_texts, num_slots).max(axis=1)[text_indices]
        )
        shingles = shingles[active]
        weights = weights[active]
        text_indices = text_indices[active]
        last_times = times[-1][active]
        total_draws = total_draws + num_draws
    return signatures.reshape(num_texts, num_slots)


def compute_parity_sketches(bags: ShingleBags, num_words: int) -> np.ndarray:
    """Build a bitmap of ``num_words`` 64-bit words per text; each distinct shingle flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the number of shingles in which
    their texts differ (Sandes et al., "Bitmap Filter", 2020).
    """
    num_texts = len(bags.offsets) - 1
    num_bits = 64 * num_words
    bit_indices = arrays.parent_indices(bags.offsets) * num_bits + scale_to_range(
        bags.shingles, num_bits
    )
    parity = np.bincount(bit_indices, minlength=num_texts * num_bits) & 1
    return np.packbits(parity).view(np.int64).reshape(num_texts, num_words)


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the probability Jaccard similarity of two ``(shingles, weights)`` bags.

    This is the sum over shared shingles i of 1 / sum over all shingles j of max(xj / xi, yj / yi).
    Without repeated shingles it is the ordinary Jaccard index. When sorted by x / y, the maximum is
    the y term up to i and the x term after it, so cumulative sums replace the inner sum.
    """
    _, left_indices, right_indices = np.intersect1d(
        left[0], right[0], assume_unique=True, return_indices=True
    )
    order = np.argsort(left[1][left_indices] / right[1][right_indices])
    x = left[1][left_indices[order]]
    y = right[1][right_indices[order]]
    x_remaining = left[1].sum() - np.cumsum(x)
    y_cumulative = right[1].sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_remaining / x + y_cumulative / y)))

"""A size-bounded Bloom filter for dropping non-matching rows before a join."""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cap at 32 MiB. Exceeding capacity raises the false positive rate but causes no false negatives.
MAX_WORDS = 2**22

_WORDS_PER_KEY = 4
# Each key sets four bits in a single 64-bit word, each selected by a 6-bit slice of the key.
_SHIFTS = (0, 6, 12, 18)
_WORD_SHIFT = 24


def broadcast_filter(rows: DataFrame, hash_col: str) -> Broadcast:
    """Build a Bloom filter over a 64-bit hash column in Spark and broadcast it.

    Scans ``rows`` twice.
    """
    num_words = min(_WORDS_PER_KEY * rows.count() + 1, MAX_WORDS)
    word_index = F.shiftrightunsigned(hash_col, _WORD_SHIFT) % num_words
    bit_positions = F.array(
        *(F.shiftright(hash_col, shift).bitwiseAND(63) for shift in _SHIFTS)
    )
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("place").cast("int")
    )
    bits_df = rows.select(
        word_index.alias("word"), F.explode(bit_positions).alias("place")
    )
    word_indices, word_values = (
        bits_df.groupBy("word").agg(F.bit_or(bit_mask)).toArrow()
    )
    words = np.zeros(num_words, np.uint64)
    words[word_indices.to_numpy()] = word_values.to_numpy().view(np.uint64)
    return rows.sparkSession.sparkContext.broadcast(words)


def probe_filter(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the unsigned hashes that may be in the filter."""
    probed_words = words[
        ((hashes >> _WORD_SHIFT) % np.uint64(len(words))).view(np.int64)
    ]
    indices = np.arange(len(hashes))
    for shift in _SHIFTS:
        hits = np.flatnonzero(probed_words >> (hashes >> shift & 63) & 1 == 1)
        indices = indices[hits]
        hashes = hashes[hits]
        probed_words = probed_words[hits]
    return indices

"""Storage layout of an n-gram model: its count tables and how word sequences map to shards.

An n-gram's *pivot* is its second-to-last word. The n-gram, its context and all their lower-order
forms share a pivot, so partitioning by pivot lets one task count them all. *Cold* pivots are
sharded this way. A *hot* pivot has too many n-grams for one task, so these are partitioned by their
own hash across separate shards, as are unigrams, which have no pivot.
"""

import json
from dataclasses import asdict, dataclass, field
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from reeltally.llm import storage
from reeltally.llm.hash_arrays import HashArray
from reeltally.llm.hashing import mix64, scale_to_range, sequence_hashes, word_hashes

# Word frequencies.
WORDS = "words"
# N-gram frequencies or, at lower orders, continuation counts (distinct preceding words).
GRAMS = "grams"
# For each context, the sum of its n-grams' counts, and how many of those are 1, 2, and 3 or more.
CONTEXTS = "contexts"

_BEGIN_CODE = 0
_END_HASH = 1
_BYTES_PER_GRAM = 13


class CountTable(NamedTuple):
    """Identifies a count table by its ``kind`` (see above) and sequence ``length`` in words."""

    kind: str
    length: int

    @property
    def numbers(self) -> int:
        """The number of counts stored per sequence."""
        return 4 if self.kind == CONTEXTS else 1


@dataclass(frozen=True)
class NgramModel:
    """Metadata for a model whose tables are stored as files under ``location``.

    Attributes:
        order: The maximum n-gram length.
        word_shards, cold_shards, hot_shards: The number of shards of each type.
        hot_words: How many of the most frequent words are hot pivots.
        tokens, vocabulary: Total and distinct training token counts, including end-of-text tokens.
        tallies: For each n-gram length from 1, the sum of all counts, followed by the
            counts-of-counts for 1, 2, 3, 4, and 5 or more.
    """

    location: str
    order: int
    word_shards: int
    cold_shards: int = 0
    hot_shards: int = 0
    hot_words: int = 0
    tokens: int = 0
    vocabulary: int = 0
    tallies: list[list[int]] = field(default_factory=list)

    @classmethod
    def load(cls, location: str) -> Self:
        """Load a model that was trained at, or copied to, ``location``."""
        metadata = json.loads(
            storage.read_buffer(f"{location}/model.json").to_pybytes()
        )
        return cls(**{**metadata, "location": location})

    def save(self) -> None:
        """Write the metadata file, which marks the model as complete."""
        with storage.create(f"{self.location}/model.json") as file:
            file.write(json.dumps(asdict(self)).encode())

    @property
    def estimated_bytes(self) -> int:
        """Approximate upper bound on table size, assuming an entry per n-gram and its context."""
        return _BYTES_PER_GRAM * (
            self.vocabulary + sum(sum(stats[1:]) for stats in self.tallies)
        )

    @property
    def codes_file(self) -> str:
        """Path of the hash array mapping the most frequent words to 1-based frequency ranks."""
        return f"{self.location}/codes.arrow"

    def file(self, table: CountTable, shard: int) -> str:
        """Return the path of a shard's hash array."""
        return f"{self.location}/{table.kind}-{table.length}/{shard}.arrow"

    def shard_count(self, table: CountTable) -> int:
        """Return the number of shard files for a table."""
        if table.kind == WORDS:
            return self.word_shards
        return self.hot_shards + (0 if table == (GRAMS, 1) else self.cold_shards)

    def shards(
        self, table: CountTable, words: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Return the shard id of each sequence, given its words and their ``sequence_hashes``."""
        if table.kind == WORDS:
            return scale_to_range(hashes, self.word_shards)
        hot_shard_ids = self.cold_shards + scale_to_range(hashes, self.hot_shards)
        if table == (GRAMS, 1):
            return hot_shard_ids
        pivots = words[-2 if table.kind == GRAMS else -1]
        return np.where(
            pivots <= self.hot_words,
            hot_shard_ids,
            scale_to_range(mix64(pivots), self.cold_shards),
        )


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes and per-text offsets, appending an end-of-text token to each text."""
    hashes, offsets = word_hashes(texts)
    return np.insert(hashes, offsets[1:], _END_HASH), offsets + np.arange(len(offsets))


class Ngrams(NamedTuple):
    """The n-gram ending at each token in a batch of texts, left-padded with begin-of-text tokens.

    Attributes:
        words: The hashes of the distinct tokens.
        codes: The table encoding of each of those tokens, followed by the begin-of-text code.
            Frequent words get short codes that pack into few bytes; the rest are encoded by hash.
        places: One column per n-gram, holding the indices of its words in ``codes``.
    """

    words: np.ndarray
    codes: np.ndarray
    places: np.ndarray

    @classmethod
    def of(
        cls, tokens: np.ndarray, offsets: np.ndarray, code_lookup: HashArray, order: int
    ) -> Self:
        """Build n-grams from the output of ``hash_tokens`` and the model's short codes."""
        encoded = pa.array(tokens).dictionary_encode()
        words = encoded.dictionary.to_numpy()
        rows = [encoded.indices.to_numpy().astype(np.int64)]
        short_codes = code_lookup.look_up(sequence_hashes([words]))[0].view(np.uint64)
        codes = np.append(
            np.where(short_codes > 0, short_codes, words >> 1 | 2**62),
            np.uint64(_BEGIN_CODE),
        )
        while len(rows) < order:
            rows.insert(0, np.roll(rows[0], 1))
            rows[0][offsets[:-1]] = len(words)
        return cls(words, codes, np.stack(rows))

"""Count byte-level BPE tokens without materialising them.

Each pre-token (``piece``) starts as one symbol per byte, and each merge combines two symbols. Its
token count is therefore its byte length minus its merge count, so no token id is ever looked up or
emitted. The job is a single scan with no shuffle; the merge table (a few MB) is broadcast.
"""

import base64
import json
import os
import string
from collections.abc import Iterable
from heapq import heapify, heappop, heappush
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from reeltally.llm import arrays, storage
from reeltally.llm.documents import text_bytes, valid_text
from reeltally.tasks import Batches, map_batches

# The regex that byte-level tokenizers use to split text into independently merged pre-tokens.
_PRETOKEN_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Each worker caches the counts of up to this many short pre-tokens, which takes about 100 MB.
_REMEMBERED_PIECES = 1_000_000
_MAX_CACHED_LENGTH = 40

_NO_SYMBOL = b""


class MergeTable:
    """The merge rules of a byte-level BPE tokenizer.

    Attributes:
        ranks: The rank of each mergeable pair of adjacent symbols. The lowest rank merges first.
        special_tokens: Strings that count as one token wherever they occur in a text.
    """

    def __init__(
        self, ranks: dict[tuple[bytes, bytes], int], special_tokens: Iterable[str] = ()
    ):
        self.ranks = ranks
        self.special_tokens = sorted(special_tokens, key=len, reverse=True)
        self._special = regex.compile(
            "|".join(map(regex.escape, self.special_tokens)) or "(?!)"
        )
        self._piece = _compile_pretoken_pattern()
        self._ends_piece = _build_boundary_table(self.special_tokens)
        self._remembered: dict[str, int] = {}

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> Self:
        """Load a ``.json`` tokenizer or a ``.tiktoken`` rank file.

        ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable. Tokenizers that are
        not plain byte-level BPE are rejected, because their counts would be wrong.
        """
        directory = directory or os.environ["TOKENIZER_DIR"]
        directory = directory if ":" in directory else os.path.abspath(directory)
        content = storage.read_buffer(f"{directory}/{name}").to_pybytes()
        if name.endswith(".tiktoken"):
            return cls(_parse_rank_file(content))
        description = json.loads(content) if name.endswith(".json") else {}
        if not _is_plain_byte_level(description):
            raise ValueError(f"{name} is not a plain byte-level BPE tokenizer")
        special_tokens = (token["content"] for token in description["added_tokens"])
        return cls(_parse_merge_ranks(description["model"]["merges"]), special_tokens)

    def count_piece(self, piece: bytes) -> int:
        """Count a pre-token's tokens by repeatedly merging the leftmost lowest-ranked pair.

        Symbols are stored in a linked list and candidate pairs in a heap, so n bytes take
        O(n log n). A merge leaves stale heap entries for its neighbours; these are skipped when
        their rank no longer matches the pair at their position.
        """
        get_rank = self.ranks.get
        # The sentinel terminates both ends of the list, at indices len(piece) and -1.
        symbols = [piece[index : index + 1] for index in range(len(piece))] + [
            _NO_SYMBOL
        ]
        next_index = list(range(1, len(piece) + 1))
        prev_index = list(range(-1, len(piece)))
        ranks = map(get_rank, pairwise(symbols))
        heap = [(rank, index) for index, rank in enumerate(ranks) if rank is not None]
        heapify(heap)
        num_merges = 0
        while heap:
            rank, left = heappop(heap)
            right = next_index[left]
            if get_rank((symbols[left], symbols[right])) != rank:
                continue
            num_merges += 1
            merged = symbols[left] = symbols[left] + symbols[right]
            symbols[right] = _NO_SYMBOL
            predecessor = prev_index[left]
            successor = next_index[right]
            next_index[left], prev_index[successor] = successor, left
            if (rank := get_rank((symbols[predecessor], merged))) is not None:
                heappush(heap, (rank, predecessor))
            if (rank := get_rank((merged, symbols[successor]))) is not None:
                heappush(heap, (rank, left))
        return len(piece) - num_merges

    def count_text(self, text: str) -> int:
        """Count the tokens in a single text."""
        parts = self._special.split(text)
        total = len(parts) - 1
        for part in parts:
            for piece in self._piece.findall(part):
                total += self._remembered.get(piece) or self._count_and_remember(piece)
        return total

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text, splitting into words and counting distinct words once."""
        data, offsets = arrays.flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._ends_piece.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = arrays.to_binary_array(data, boundaries).dictionary_encode()
        distinct_words = words.dictionary.cast(pa.string()).to_numpy(
            zero_copy_only=False
        )
        get_cached_count = self._remembered.get
        counts = np.array(
            [
                get_cached_count(word) or self.count_text(word)
                for word in distinct_words
            ],
            int,
        )
        cumulative_counts = arrays.lengths_to_offsets(counts[words.indices.to_numpy()])
        return np.diff(cumulative_counts[np.searchsorted(boundaries, offsets)])

    def _count_and_remember(self, piece: str) -> int:
        count = self.count_piece(piece.encode())
        if len(piece) <= _MAX_CACHED_LENGTH:
            if len(self._remembered) >= _REMEMBERED_PIECES:
                self._remembered.clear()
            self._remembered[piece] = count
        return count


def count_tokens(docs: DataFrame, merges: MergeTable) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for the full text of each row.

    No BOS or EOS token is added, and a special token inside a text counts as one. Null or empty
    text has zero tokens. Rows are independent, so null ids and duplicate rows pass through. Other
    columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        valid_text().alias("text"),
    )
    broadcast_merges = docs.sparkSession.sparkContext.broadcast(merges)
    return map_batches(
        texts,
        _count_batches,
        "doc_id long, n_bytes long, n_tokens long",
        broadcast_merges,
    )


def _count_batches(batches: Batches, merges: Broadcast) -> Batches:
    for batch in arrays.split_batches(batches, 2**22):
        counts = merges.value.count_texts(batch["text"])
        yield batch.drop_columns("text").append_column("n_tokens", pa.array(counts))


def _compile_pretoken_pattern() -> regex.Pattern:
    """Compile ``_PRETOKEN_PATTERN`` without Unicode letters and digits too new for ``tokenizers``."""
    characters = (
        np.r_[:0xD800, 0xE000:0x40000].astype("<u4").tobytes().decode("utf-32-le")
    )
    alphanumerics = regex.sub(r"[^\p{L}\p{N}]+", "", characters)
    unsupported = normalizers.Replace(Regex(r"[\p{L}\p{N}]+"), "").normalize_str(
        alphanumerics
    )
    if not unsupported:
        return regex.compile(_PRETOKEN_PATTERN)
    runs = arrays.run_offsets(
        np.array([ord(char) - n for n, char in enumerate(unsupported)])
    )
    ranges = "".join(
        f"{unsupported[start]}-{unsupported[stop - 1]}"
        for start, stop in pairwise(runs)
    )
    return regex.compile(
        regex.sub(r"\\p\{.\}", rf"[\g<0>--[{ranges}]]", _PRETOKEN_PATTERN),
        regex.VERSION1,
    )


def _build_boundary_table(special_tokens: Iterable[str]) -> np.ndarray:
    """Build a lookup table of byte pairs that span a pre-token boundary in any context."""
    spaces = regex.findall(r"\s", "".join(map(chr, range(0xD800))))
    non_space_end_bytes = sorted(
        set(range(256)) - {space.encode()[-1] for space in spaces}
    )
    letters = list(string.ascii_letters.encode())
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[np.ix_(non_space_end_bytes, list(string.whitespace.encode()))] = True
    is_boundary[np.ix_(letters, sorted(set(range(128)) - set(letters)))] = True
    for token in special_tokens:
        for pair in pairwise(token.encode()):
            is_boundary[pair] = False
    return is_boundary


def _is_plain_byte_level(description: dict) -> bool:
    model = description.get("model", {})
    pre_tokenizer = description.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    match_flags = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not description.get("normalizer")
        and not any(map(model.get, unsupported_options))
        and not any(
            token[flag] for token in description["added_tokens"] for flag in match_flags
        )
    )


def _parse_merge_ranks(merges: list) -> dict[tuple[bytes, bytes], int]:
    """Parse merges, which encode printable bytes as is and the n-th other byte as chr(256 + n)."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    byte_decoder = dict(enumerate(non_printable, 256))
    pairs = (merge.split(" ") if isinstance(merge, str) else merge for merge in merges)
    return {
        tuple(symbol.translate(byte_decoder).encode("latin-1") for symbol in pair): rank
        for rank, pair in enumerate(pairs)
    }


def _parse_rank_file(content: bytes) -> dict[tuple[bytes, bytes], int]:
    """Parse a tiktoken rank file. Two tokens that concatenate to a third merge at its rank."""
    lines = map(bytes.split, content.splitlines())
    token_ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return {
        (token[:split], token[split:]): rank
        for token, rank in token_ranks.items()
        for split in range(1, len(token))
        if token[:split] in token_ranks and token[split:] in token_ranks
    }

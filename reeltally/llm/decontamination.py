"""Detect exact and edited copies of benchmark items in training documents using seed-and-align.

1. Select each item's *seeds*: its word n-grams that are rare in the benchmark. This excludes
   instructions and boilerplate shared between items.
2. Scan the corpus for n-grams that pass a Bloom filter of the seeds, and join them to their items.
   Two hits that imply roughly the same item start position define a candidate *passage*.
3. Score each passage against its item with word-level Smith-Waterman alignment.

Words are shuffled only for documents with a candidate passage. The benchmark can be any size: it
is joined, and broadcast only when the session's broadcast threshold allows.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.llm import arrays, bloom
from reeltally.llm.documents import select_unicode_text, valid_text
from reeltally.llm.hashing import ngram_hashes, word_hashes
from reeltally.operators.ranking import first_per_key
from reeltally.operators.skew import join_lookup
from reeltally.sources.scratch import Workspace, materialise
from reeltally.tasks import Batches, map_batches

# Alignment scores for a matching word, a substitution, and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1

_ASCII_SEPARATORS = string.punctuation + "".join(map(chr, range(ord(" ") + 1)))
# Matches characters of scripts without spaces (each counts as a word) and non-ASCII punctuation.
_WIDE_SEPARATORS = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\x00-\x7F\pL\pM\pN]"


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a benchmark item. Words are lowercased runs of letters and digits.

    Attributes:
        min_similarity: Minimum alignment score, as a fraction of the score of an exact match.
        min_words: Minimum alignment score, expressed in matching words. Exact matches are exempt.
        enough_words: Score, expressed in matching words, that is accepted for any item length.
        seed_words: Seed length in words. Shorter items are too generic and are skipped.
        rare_up_to: Maximum number of occurrences of a seed in the benchmark. An item with no
            qualifying n-gram falls back to its rarest ones.
    """

    min_similarity: float = 0.5
    min_words: int = 7
    enough_words: int = 13
    seed_words: int = 3
    rare_up_to: int = 8


def find_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find the best match of each benchmark item (``item_id``, ``text``) in each document.

    Returns ``doc_id``, ``item_id``, the alignment ``score``, its ``similarity`` from 0 to 1, and
    the matched word range ``[start, stop)`` in the document. Ties go to the earliest match. Items
    with identical words are deduplicated, keeping the lowest id. Null and empty texts never match.
    Rows with the same ``doc_id``, including null, count as one document. Other columns are ignored.
    """
    leaks_df = _find_leaks_by_text(docs_df, benchmark_df, config)
    best_df = first_per_key(
        leaks_df, ["doc_id", "item"], [F.desc("score"), "start", "stop"]
    )
    return best_df.select("doc_id", "item_id", "score", "similarity", "start", "stop")


def flag_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and a summary of ``find_leaks``.

    ``n_items`` is the number of matched items. ``item_id`` and ``similarity`` describe the most
    similar one, with ties going to the lowest id. For a clean document they are 0, null and 0.
    """
    join_key = F.struct(F.col("doc_id").cast("long").alias("doc_id")).alias("document")
    leaks_by_doc = find_leaks(docs_df, benchmark_df, config).groupBy(join_key)
    leaks_by_doc = leaks_by_doc.agg(
        F.count("*").alias("n_items"),
        F.min_by("item_id", F.struct(-F.col("similarity"), "item_id")).alias("item_id"),
        F.max("similarity").alias("similarity"),
    )
    joined_df = docs_df.select(join_key).join(leaks_by_doc, "document", "left")
    return joined_df.select(
        "document.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "item_id",
        F.zeroifnull("similarity").alias("similarity"),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows whose text has a ``find_leaks`` match, preserving all columns and duplicates."""
    leaked_keys_df = materialise(
        _find_leaks_by_text(docs_df, benchmark_df, config).select("key").distinct()
    )
    join_key = F.xxhash64(F.col("doc_id").cast("long"), valid_text()).alias("key")
    keyed_df = docs_df.select(join_key, F.struct("*").alias("row"))
    return keyed_df.join(leaked_keys_df, "key", "left_anti").select("row.*")


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score of the best local alignment and its start and stop in the passage.

    The Smith-Waterman matrix is filled row by row. Each cell packs its score into the high bits and
    its alignment start into the low bits, which avoids a traceback.
    """
    score_scale = 2**32
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = GAP * score_scale * initial_row
    row, best = initial_row, initial_row
    for word in item:
        diagonal = row[:-1] + np.where(
            passage == word, MATCH * score_scale, MISMATCH * score_scale
        )
        row = np.maximum(row + GAP * score_scale, initial_row)
        row[1:] = np.maximum(row[1:], diagonal)
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        best = np.maximum(best, row)
    stop = int(np.argmax(best // score_scale))
    return *divmod(int(best[stop]), score_scale), stop


def _find_leaks_by_text(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return all qualifying alignments, with a ``key`` that distinguishes texts sharing an id."""
    texts_df = select_unicode_text(docs_df).withColumn(
        "key", F.xxhash64("doc_id", "text")
    )
    with Workspace(docs_df.sparkSession, "decontamination") as workspace:
        items_df = workspace.save(_deduplicate_items(benchmark_df))
        seeds_df = workspace.save(_select_rare_seeds(workspace, items_df, config))
        bloom_filter = bloom.broadcast_filter(seeds_df, "gram")
        schema = "key long, place long, gram long"
        hits_df = workspace.save(
            map_batches(texts_df, _find_grams, schema, bloom_filter, config.seed_words)
        )
        passages_df = workspace.save(
            _find_candidate_passages(
                join_lookup(hits_df, seeds_df, ["gram"], ["key", "place"])
            )
        )

        bloom_filter = bloom.broadcast_filter(passages_df, "key")
        schema = "doc_id long, key long, words array<long>"
        words_df = map_batches(texts_df, _wanted_words, schema, bloom_filter)
        passage = F.slice("words", F.col("first") + 1, F.col("last") - F.col("first"))
        passages_df = (
            passages_df.join(words_df, "key")
            .withColumn("passage", passage)
            .drop("words", "last")
        )
        pairs_df = join_lookup(
            workspace.save(passages_df), items_df, ["item"], ["key", "first"]
        )
        schema = "doc_id long, key long, item long, item_id long, length long"
        aligned_df = map_batches(
            pairs_df, _align_pairs, f"{schema}, score long, start long, stop long"
        )

        length = F.col("length")
        required_words = F.greatest(
            length * config.min_similarity, F.lit(config.min_words)
        )
        min_score = MATCH * F.least(required_words, F.lit(config.enough_words), length)
        leaks_df = aligned_df.filter(F.col("score") >= min_score)
        return materialise(
            leaks_df.withColumn("similarity", F.col("score") / (MATCH * length))
        )


def _deduplicate_items(benchmark_df: DataFrame) -> DataFrame:
    texts_df = benchmark_df.select(
        F.col("item_id").cast("long"), valid_text().alias("text")
    )
    items_df = map_batches(texts_df, _with_words, "item_id long, words array<long>")
    items_df = items_df.groupBy("words").agg(F.min("item_id").alias("item_id"))
    return items_df.withColumns(
        {"item": F.xxhash64("words"), "length": F.size("words").cast("long")}
    )


def _select_rare_seeds(
    workspace: Workspace, items_df: DataFrame, config: MatchConfig
) -> DataFrame:
    schema = "item long, length long, item_place long, gram long"
    ngrams_df = workspace.save(
        map_batches(items_df, _list_grams, schema, config.seed_words)
    )
    counts_df = ngrams_df.groupBy("gram").count()
    ngrams_df = join_lookup(
        ngrams_df, counts_df, ["gram"], ["item", "item_place"], sizes="count"
    )
    item_window = Window.partitionBy("item")
    max_count = F.greatest(F.min("count").over(item_window), F.lit(config.rare_up_to))
    seeds_df = ngrams_df.withColumn("limit", max_count).filter(
        F.col("count") <= F.col("limit")
    )
    return seeds_df.drop("count", "limit").withColumn(
        "seeds", F.count("*").over(item_window)
    )


def _find_candidate_passages(hits_df: DataFrame) -> DataFrame:
    """Return the word ranges ``[first, last)`` in which a text may contain an item.

    Each hit implies a start position for the item. Edits shift that position slightly, so hits are
    counted in overlapping diagonal bands, and passages are padded to fit a copy that is 50% longer.
    """
    length = F.col("length")
    stride = F.greatest(F.floor(length / 4), F.lit(4))
    band = F.floor((F.col("place") - F.col("item_place")) / stride)
    banded_df = hits_df.withColumn("lane", F.explode(F.array(band - 1, band)))
    band_counts_df = banded_df.groupBy("key", "item", "length", "seeds", "lane").count()
    return band_counts_df.filter(F.col("count") >= F.least("seeds", F.lit(2))).select(
        "key",
        "item",
        F.greatest((F.col("lane") - 2) * stride, F.lit(0)).cast("int").alias("first"),
        ((F.col("lane") + 4) * stride + length).cast("int").alias("last"),
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _WIDE_SEPARATORS, r" \1 "
    )
    return word_hashes(normalised, _ASCII_SEPARATORS)


def _with_words(batches: Batches) -> Batches:
    for batch in arrays.split_batches(batches):
        words, offsets = _hash_words(batch["text"])
        column = arrays.to_list_array(words.view(np.int64), offsets)
        yield batch.drop_columns("text").append_column("words", column)


def _wanted_words(batches: Batches, wanted: Broadcast) -> Batches:
    return _with_words(
        batch.take(
            bloom.probe_filter(wanted.value, batch["key"].to_numpy().view(np.uint64))
        )
        for batch in batches
    )


def _list_grams(batches: Batches, seed_words: int) -> Batches:
    for batch in batches:
        words = batch["words"].flatten().to_numpy().view(np.uint64)
        offsets = arrays.lengths_to_offsets(batch["length"].to_numpy())
        ngrams, offsets = ngram_hashes(words, offsets, seed_words)
        rows = batch.select(["item", "length"]).take(arrays.parent_indices(offsets))
        rows = rows.append_column(
            "item_place", pa.array(arrays.ranges(0, np.diff(offsets)))
        )
        yield rows.append_column("gram", pa.array(ngrams.view(np.int64)))


def _find_grams(batches: Batches, wanted: Broadcast, seed_words: int) -> Batches:
    for batch in arrays.split_batches(batches):
        ngrams, offsets = ngram_hashes(*_hash_words(batch["text"]), seed_words)
        hit_indices = bloom.probe_filter(wanted.value, ngrams)
        row_indices = np.searchsorted(offsets, hit_indices, "right") - 1
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_indices),
                "place": hit_indices - offsets[row_indices],
                "gram": ngrams[hit_indices].view(np.int64),
            }
        )


def _align_pairs(batches: Batches) -> Batches:
    for batch in batches:
        pairs = zip(batch["words"], batch["passage"], strict=True)
        results = [
            align(item.values.to_numpy(), passage.values.to_numpy())
            for item, passage in pairs
        ]
        scores, starts, stops = np.array(results, np.int64).reshape(-1, 3).T
        offsets = batch["first"].to_numpy()
        input_cols = {
            name: batch[name] for name in ("doc_id", "key", "item", "item_id", "length")
        }
        alignment_cols = {
            "score": scores,
            "start": offsets + starts,
            "stop": offsets + stops,
        }
        yield pa.record_batch(input_cols | alignment_cols)

"""Score texts with an interpolated modified Kneser-Ney model from ``ngram_counting``.

Each token needs a few counts from the model's hash arrays. Usually workers memory-map those files,
so the processes on a machine share one copy and scoring is a scan without a shuffle. If the model
is too large for that, or its directory is not mounted, scoring falls back to distributed lookups:
each group of texts (a *bundle*) sends its distinct hashes to the tasks that serve each group of
shards (a *lot*) and receives the counts. This takes three shuffles and gives the same scores.
"""

import math
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm import arrays, storage
from reeltally.llm.documents import select_binary_text
from reeltally.llm.hash_arrays import HashArray
from reeltally.llm.hashing import sequence_hashes
from reeltally.llm.ngram_model import (
    CONTEXTS,
    GRAMS,
    WORDS,
    NgramModel,
    Ngrams,
    CountTable,
    hash_tokens,
)
from reeltally.operators.skew import assign_salt
from reeltally.sources.scratch import materialise
from reeltally.sources.sizing import get_shuffle_partitions
from reeltally.tasks import Batches, map_batches, ship_library

# Standard discounts for counts of 1, 2 and 3+, used when they cannot be estimated from the corpus.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Linux allows 65,530 memory mappings per process by default, including shared libraries.
MAX_MAPPED_FILES = 50_000
# Target bytes of text per bundle, and number of shards per lot.
BUNDLE_BYTES = 2**22
LOT_SHARDS = 32

_SCORES_SCHEMA = "n_tokens long, n_known long, unigram_score double, score double"


def score(
    docs: DataFrame, model: NgramModel, max_mapped_bytes: int = 32 * 2**30
) -> DataFrame:
    """Score the full text of every row.

    Returns ``doc_id``; ``n_tokens``, the word count plus one end token; ``n_known``, the number of
    tokens seen in training; ``score``, the model's log10 probability of the text; ``perplexity``;
    and as a baseline ``unigram_score``, the unigram log10 probability with add-one smoothing.
    Out-of-vocabulary words all map to one unknown token. Null text is treated as empty, so only its
    end token is scored. Null ids and duplicate rows pass through, and other columns are ignored.

    ``max_mapped_bytes`` is the largest model size that fits in every machine's page cache.
    """
    texts = select_binary_text(docs)
    num_files = sum(map(model.shard_count, _list_tables(model)))
    can_mmap = (
        model.estimated_bytes <= max_mapped_bytes and num_files <= MAX_MAPPED_FILES
    )
    if can_mmap and storage.is_mounted(model.location):
        scores = map_batches(
            texts, _score_mapped, f"doc_id long, {_SCORES_SCHEMA}", model
        )
    else:
        scores = _score_at_shards(texts, model)
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def discounts(tally: list[int]) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the counts of counts."""
    counts_of_counts = np.array(tally[1:5], float)
    if counts_of_counts.all():
        ratio = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
        estimates = (
            np.arange(1, 4)
            - np.arange(2, 5) * ratio * counts_of_counts[1:] / counts_of_counts[:-1]
        )
        if (estimates > 0).all():
            return np.array([0, *estimates])
    return np.array([0, *FALLBACK_DISCOUNTS])


def _list_tables(model: NgramModel) -> list[CountTable]:
    """List the count tables in the order that ``_interpolate`` consumes them."""
    higher_orders = [
        (CountTable(GRAMS, n + 1), CountTable(CONTEXTS, n))
        for n in range(1, model.order)
    ]
    return [
        CountTable(WORDS, 1),
        CountTable(GRAMS, 1),
        *(table for pair in higher_orders for table in pair),
    ]


class _Lookups(NamedTuple):
    """The ``shards`` and ``hashes`` to look up in one table; ``uses`` maps tokens to lookups."""

    table: CountTable
    shards: np.ndarray
    hashes: np.ndarray
    uses: np.ndarray | slice


def _build_lookups(model: NgramModel, ngrams: Ngrams) -> Iterator[_Lookups]:
    """Yield each table's lookups. Unigrams repeat often, so their lookups are deduplicated."""
    for table in _list_tables(model):
        indices = ngrams.places[: -1 if table.kind == CONTEXTS else None][
            -table.length :
        ]
        word_keys = ngrams.words if table.kind == WORDS else ngrams.codes
        is_unigram = table.length == 1
        words, lookup_indices = (
            (word_keys[None], indices[0])
            if is_unigram
            else (word_keys.take(indices), slice(None))
        )
        hashes = sequence_hashes(words)
        yield _Lookups(
            table, model.shards(table, words, hashes), hashes, lookup_indices
        )


def _interpolate(
    model: NgramModel, table_counts: Iterator[np.ndarray], offsets: np.ndarray
) -> dict:
    """Compute the ``_SCORES_SCHEMA`` columns for each text from each table's per-token counts."""
    word_counts = next(table_counts)[0]
    probabilities = np.full(len(word_counts), 1 / (model.vocabulary + 1))
    for length, tally in enumerate(model.tallies, 1):
        counts = next(table_counts)[0]
        discount = discounts(tally)
        total, n1, n2, n3_plus = (
            next(table_counts) if length > 1 else [*tally[:3], sum(tally[3:])]
        )
        # An unseen context backs off entirely to the lower-order model.
        backoff_mass = (
            discount[1] * n1 + discount[2] * n2 + discount[3] * n3_plus + (total == 0)
        )
        discounted_counts = counts - discount[np.minimum(counts, 3)]
        probabilities = (discounted_counts + backoff_mass * probabilities) / np.maximum(
            total, 1
        )
    unigram_probabilities = (word_counts + 1) / (model.tokens + model.vocabulary + 1)
    return {
        "n_tokens": np.diff(offsets),
        "n_known": np.add.reduceat(word_counts > 0, offsets[:-1], dtype=np.int64),
        "unigram_score": np.add.reduceat(np.log10(unigram_probabilities), offsets[:-1]),
        "score": np.add.reduceat(np.log10(probabilities), offsets[:-1]),
    }


def _make_count_reader(
    model: NgramModel, table: CountTable
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that looks up counts by shard and hash, caching the shards it opens."""

    @cache
    def load_shard(shard):
        return HashArray.read(model.file(table, shard))

    def look_up(shards, hashes):
        order, inverse_order = _shard_order(shards)
        shards, hashes = shards.take(order), hashes.take(order)
        shard_counts = [
            load_shard(int(shards[start])).look_up(hashes[start:stop])
            for start, stop in pairwise(arrays.run_offsets(shards).tolist())
        ]
        return np.concatenate(shard_counts, axis=1).take(inverse_order, axis=1)

    return look_up


def _shard_order(shards: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the permutation that stably sorts lookups by shard, and its inverse."""
    # Downcast because NumPy uses radix sort for small integer types.
    order = np.argsort(shards.astype(np.min_scalar_type(shards.max())), kind="stable")
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return order, inverse_order


def _score_mapped(batches: Batches, model: NgramModel) -> Batches:
    readers = {table: _make_count_reader(model, table) for table in _list_tables(model)}
    codes = HashArray.read(model.codes_file)
    for batch in arrays.split_batches(batches, 2**22):
        tokens, offsets = hash_tokens(batch["text"])
        lookups = _build_lookups(model, Ngrams.of(tokens, offsets, codes, model.order))
        table_counts = (
            readers[lookup.table](lookup.shards, lookup.hashes)[:, lookup.uses]
            for lookup in lookups
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], **_interpolate(model, table_counts, offsets)}
        )


def _score_at_shards(texts: DataFrame, model: NgramModel) -> DataFrame:
    """Score with distributed lookups, deduplicated per bundle so frequent words cause no skew.

    Counts are returned in request order. Each bundle recomputes that order from its texts, which
    avoids shuffling the mapping from tokens to lookups.
    """
    spark = texts.sparkSession
    size = F.length("text") + 1
    ship_library(spark)
    # Materialise the row ids so that each row is assigned to the same bundle on every read.
    row_id = F.monotonically_increasing_id()
    texts = materialise(texts.withColumns({"serial": row_id, "size": size}))
    min_bundles = 1 + (texts.agg(F.sum("size")).first()[0] or 0) // BUNDLE_BYTES
    bundle_id = assign_salt(
        ["serial"], F.lit(max(min_bundles, spark.sparkContext.defaultParallelism))
    )
    bundles = texts.select(bundle_id.alias("bundle"), "doc_id", "text").groupBy(
        "bundle"
    )
    num_tasks = get_shuffle_partitions(spark)
    shards_per_lot = LOT_SHARDS

    key_schema = "bundle int, table int, lot int"
    schema = f"{key_schema}, task int, shards array<int>, hashes array<long>"
    requests = bundles.applyInArrow(
        lambda rows: _build_lookup_requests(rows, model, shards_per_lot, num_tasks),
        schema,
    )
    requests = requests.repartitionById(num_tasks, "task").sortWithinPartitions(
        "table", "lot"
    )
    responses = map_batches(
        requests, _answer, f"{key_schema}, width int, counts binary", model
    )
    cogrouped = bundles.cogroup(responses.groupBy("bundle"))
    schema = f"doc_id long, {_SCORES_SCHEMA}"
    return cogrouped.applyInArrow(
        lambda rows, counts: _score_bundle(rows, counts, model), schema
    )


def _build_distinct_lookups(
    bundle: pa.Table, model: NgramModel
) -> tuple[Iterator[_Lookups], np.ndarray]:
    """Return each table's distinct lookups, sorted by shard and hash, and the text offsets."""

    def deduplicate(table, shards, hashes, lookup_indices):
        hashes, first_indices, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        order, ranks = _shard_order(shards[first_indices])
        return _Lookups(
            table,
            shards[first_indices[order]],
            hashes[order],
            ranks[inverse[lookup_indices]],
        )

    tokens, offsets = hash_tokens(bundle["text"].combine_chunks())
    ngrams = Ngrams.of(tokens, offsets, HashArray.read(model.codes_file), model.order)
    return (deduplicate(*lookups) for lookups in _build_lookups(model, ngrams)), offsets


def _build_lookup_requests(
    bundle: pa.Table, model: NgramModel, shards_per_lot: int, num_tasks: int
) -> pa.Table:
    """Build one request per lot the bundle needs, salting a small table's lots across tasks."""
    bundle_id = bundle["bundle"][0].as_py()
    batches = []
    for table_index, (table, shards, hashes, _) in enumerate(
        _build_distinct_lookups(bundle, model)[0]
    ):
        offsets = arrays.run_offsets(shards // shards_per_lot)
        lots = shards[offsets[:-1]] // shards_per_lot
        tasks_per_lot = math.ceil(
            num_tasks / math.ceil(model.shard_count(table) / shards_per_lot)
        )
        requests = {
            "bundle": np.full(len(lots), bundle_id, np.int32),
            "table": np.full(len(lots), table_index, np.int32),
            "lot": lots.astype(np.int32),
            "task": (
                (lots * tasks_per_lot + bundle_id % tasks_per_lot) % num_tasks
            ).astype(np.int32),
            "shards": arrays.to_list_array(shards.astype(np.int32), offsets),
            "hashes": arrays.to_list_array(hashes.view(np.int64), offsets),
        }
        batches.append(pa.record_batch(requests))
    return pa.Table.from_batches(batches)


def _answer(batches: Batches, model: NgramModel) -> Batches:
    """Yield each request's counts in the smallest unsigned type that fits (``width`` bytes)."""
    for (table_index, _), requests in arrays.iter_groups(batches, "table", "lot"):
        look_up = _make_count_reader(model, _list_tables(model)[table_index])
        for batch in requests:
            shards, hashes = (
                batch[name].flatten().to_numpy() for name in ("shards", "hashes")
            )
            end_offsets = np.cumsum(batch["hashes"].value_lengths())
            rows = np.split(look_up(shards, hashes.view(np.uint64)).T, end_offsets[:-1])
            rows = [counts.astype(np.min_scalar_type(counts.max())) for counts in rows]
            widths = pa.array([counts.itemsize for counts in rows], pa.int32())
            responses = batch.select(["bundle", "table", "lot"]).append_column(
                "width", widths
            )
            yield responses.append_column(
                "counts", pa.array([counts.tobytes() for counts in rows])
            )


def _score_bundle(bundle: pa.Table, responses: pa.Table, model: NgramModel) -> pa.Table:
    def decode_counts(table_index, lookups):
        rows = responses.filter(pc.field("table") == table_index).sort_by("lot")
        packed = zip(rows["counts"].to_pylist(), rows["width"].to_pylist(), strict=True)
        counts = np.concatenate(
            [np.frombuffer(buffer, f"u{width}") for buffer, width in packed]
        )
        return counts.astype(np.int64).reshape(len(lookups.hashes), -1)[lookups.uses].T

    table_lookups, offsets = _build_distinct_lookups(bundle, model)
    counts = (
        decode_counts(*indexed_lookups) for indexed_lookups in enumerate(table_lookups)
    )
    return pa.table(
        {"doc_id": bundle["doc_id"], **_interpolate(model, counts, offsets)}
    )

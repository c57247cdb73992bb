"""Train an interpolated modified Kneser-Ney model (Chen and Goodman, 1998) in Spark.

The corpus is scanned twice: for words and for highest-order n-grams. These are shuffled once, into
the shards described in ``ngram_model``. A cold shard derives its lower-order tables locally. A hot
shard emits partial counts, and each lower order needs one more, much smaller shuffle. Nothing is
pruned, and every task writes its shards directly to the model directory.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm import arrays
from reeltally.llm.documents import text_bytes
from reeltally.llm.hash_arrays import HashArray
from reeltally.llm.hashing import mix64, sequence_hashes
from reeltally.llm.ngram_model import (
    CONTEXTS,
    GRAMS,
    WORDS,
    NgramModel,
    Ngrams,
    CountTable,
    hash_tokens,
)
from reeltally.llm.packed_counts import Counts
from reeltally.sources import filesystem
from reeltally.sources.scratch import Workspace, new_scratch_location
from reeltally.sources.sizing import get_shuffle_partitions
from reeltally.tasks import Batches, map_batches

# Approximate number of n-grams a task counts at a time.
SHARD_TOKENS = 1_000_000
# Maximum number of words assigned a short code. The rest are still counted, keyed by hash.
CODED_WORDS = 2**20

# Each row holds either a block of partial counts for a shard, or a finalised shard's statistics.
_MESSAGE_SCHEMA = (
    "kind string, length int, shard long, block array<binary>, tally array<long>"
)


def train(docs: DataFrame, order: int = 3, location: str | None = None) -> NgramModel:
    """Count all n-grams of up to ``order`` tokens in the full ``text`` of every row.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended. Null
    text is treated as empty, duplicate rows are each counted, and other columns are ignored. Empty
    input produces a model that treats every token as the same unknown word.

    ``location`` must be new and accessible to all executors; it defaults to a scratch directory.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    location = filesystem.require_new_location(
        spark, location or new_scratch_location(spark, "ngram-model")
    )
    texts = docs.select(text_bytes().alias("text"))
    model = _count_words(
        texts, NgramModel(location, order, get_shuffle_partitions(spark))
    )
    with Workspace(spark, "ngrams") as workspace:
        ngram_counts = map_batches(texts, _send_ngrams, _MESSAGE_SCHEMA, model)
        shards = range(model.cold_shards + model.hot_shards)
        shuffled = _partition_by_shard(ngram_counts, [CountTable(GRAMS, order)], shards)
        messages = workspace.save(
            map_batches(shuffled, _finish_shards, _MESSAGE_SCHEMA, model)
        )
        for length in reversed(range(1, order)):
            tables = [CountTable(GRAMS, length), CountTable(CONTEXTS, length)]
            shuffled = _partition_by_shard(
                messages, tables, shards[model.cold_shards :]
            )
            messages = messages.union(
                workspace.save(
                    map_batches(shuffled, _finish_shards, _MESSAGE_SCHEMA, model)
                )
            )
        shard_stats = messages.select(
            "length", F.posexplode("tally").alias("place", "part")
        )
        count_stats = np.zeros((order, 6), np.int64)
        for length, index, total in (
            shard_stats.groupBy("length", "place").sum("part").collect()
        ):
            count_stats[length - 1, index] = total
    model = replace(model, tallies=count_stats.tolist())
    model.save()
    return model


def _count_words(texts: DataFrame, model: NgramModel) -> NgramModel:
    """Write the word counts and short codes, and use the counts to size the n-gram shards."""
    spark = texts.sparkSession
    messages = map_batches(texts, _send_words, _MESSAGE_SCHEMA, model)
    shuffled = _partition_by_shard(
        messages, [CountTable(WORDS, 1)], range(model.word_shards)
    )
    with Workspace(spark, "words") as workspace:
        words = workspace.save(
            map_batches(shuffled, _finish_words, "hash long, count long", model)
        )
        freq_bin = F.floor(4 * F.log2("count")).alias("level")
        histogram = words.groupBy(freq_bin).agg(F.count("*"), F.sum("count")).collect()
        vocab_size, token_count, min_coded_bin = 0, 0, math.inf
        for bin_id, distinct, total in sorted(histogram, reverse=True):
            vocab_size, token_count = vocab_size + distinct, token_count + total
            min_coded_bin = bin_id if vocab_size <= CODED_WORDS else min_coded_bin
        hashes, counts = (
            column.to_numpy()
            for column in words.filter(freq_bin >= min_coded_bin).toArrow()
        )

    hashes = hashes.view(np.uint64)[np.lexsort((hashes, -counts))]
    ranks = np.argsort(hashes)
    HashArray.of(hashes[ranks], ranks[None] + 1, np.uint64).write(model.codes_file)
    hot_counts = counts[counts > SHARD_TOKENS // 2]

    def get_shard_count(count):
        min_shards = min(
            spark.sparkContext.defaultParallelism, 1 + 16 * count // SHARD_TOKENS
        )
        return max(math.ceil(count / SHARD_TOKENS), min_shards)

    return replace(
        model,
        tokens=token_count,
        vocabulary=vocab_size,
        hot_words=len(hot_counts),
        cold_shards=get_shard_count(token_count - int(hot_counts.sum())),
        hot_shards=get_shard_count(int(hot_counts.sum()) + vocab_size),
    )


def _partition_by_shard(
    messages: DataFrame, tables: Sequence[CountTable], shards: range
) -> DataFrame:
    """Partition the blocks of same-length tables by shard, adding an empty block to every shard."""
    spark = messages.sparkSession
    length = tables[0].length
    empty_blocks = spark.range(shards.start, shards.stop, numPartitions=1).select(
        F.explode(F.lit([table.kind for table in tables])).alias("kind"),
        F.lit(length).alias("length"),
        F.col("id").alias("shard"),
        F.array().cast("array<binary>").alias("block"),
    )
    blocks = messages.filter(
        (F.col("length") == length) & F.col("shard").isNotNull()
    ).drop("tally")
    partitions = min(len(shards), get_shuffle_partitions(spark))
    shuffled = blocks.unionByName(empty_blocks).repartitionById(
        partitions, F.col("shard").cast("int")
    )
    return shuffled.sortWithinPartitions("shard", "kind")


def _build_message(table: CountTable, shards, blocks, tallies) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "kind": pa.repeat(table.kind, len(shards)),
            "length": np.full(len(shards), table.length, np.int32),
            "shard": pa.array(shards, pa.int64()),
            "block": blocks.cast(pa.list_(pa.binary())),
            "tally": tallies.cast(pa.list_(pa.int64())),
        }
    )


def _pack_partial_counts(
    model: NgramModel, table: CountTable, counts: Counts
) -> pa.RecordBatch:
    """Pre-aggregate partial counts and pack them into one block per shard."""
    hashes = sequence_hashes(counts.words)
    shards = model.shards(table, counts.words, hashes).view(np.uint64)
    # Clustering by one word column within each shard improves that column's compression.
    cluster_keys = mix64(counts.words[max(table.length - 2, 0)]) >> 50
    counts = counts.summed(
        np.argsort(shards << 36 | cluster_keys << 22 | hashes & (2**22 - 1))
    )
    shards, blocks = counts.packed(
        model.shards(table, counts.words, sequence_hashes(counts.words))
    )
    return _build_message(table, shards, blocks, pa.nulls(len(shards)))


def _unit_counts(words: np.ndarray) -> Counts:
    return Counts(words, np.ones((1, words.shape[1]), np.int64))


def _send_words(batches: Batches, model: NgramModel) -> Batches:
    for batch in arrays.split_batches(batches, 2**22):
        words, counts = np.unique(hash_tokens(batch["text"])[0], return_counts=True)
        yield _pack_partial_counts(
            model, CountTable(WORDS, 1), Counts(words[None], counts[None])
        )


def _send_ngrams(batches: Batches, model: NgramModel) -> Batches:
    codes = HashArray.read(model.codes_file)
    for batch in arrays.split_batches(batches, 2**21):
        ngrams = Ngrams.of(*hash_tokens(batch["text"]), codes, model.order)
        for start in range(0, ngrams.places.shape[1], SHARD_TOKENS):
            chunk = _unit_counts(
                ngrams.codes.take(ngrams.places[:, start : start + SHARD_TOKENS])
            )
            yield _pack_partial_counts(model, CountTable(GRAMS, model.order), chunk)


def _write_shard(
    model: NgramModel, table: CountTable, shard: int, counts: Counts
) -> None:
    tail_dtype = np.uint64 if table.length == 1 else np.uint32
    array = HashArray.of(sequence_hashes(counts.words), counts.numbers, tail_dtype)
    array.write(model.file(table, shard))


def _unpack_shard_counts(batches: Batches) -> Iterator[tuple[CountTable, int, Counts]]:
    for (shard, *table), blocks in arrays.iter_groups(
        batches, "shard", "kind", "length"
    ):
        table = CountTable(*table)
        yield table, shard, Counts.unpacked(blocks, table.length, table.numbers)


def _finish_words(batches: Batches, model: NgramModel) -> Batches:
    for table, shard, counts in _unpack_shard_counts(batches):
        _write_shard(model, table, shard, counts)
        hashes = sequence_hashes(counts.words).view(np.int64)
        yield pa.record_batch({"hash": hashes, "count": counts.numbers[0]})


def _finish_shards(batches: Batches, model: NgramModel) -> Batches:
    for table, shard, counts in _unpack_shard_counts(batches):
        if table.kind == GRAMS:
            yield from _finalise_ngrams(model, shard, counts)
        else:
            _write_shard(model, table, shard, counts)


def _finalise_ngrams(model: NgramModel, shard: int, ngrams: Counts) -> Batches:
    """Write a shard's final n-gram counts and derive the tables of the next lower order."""
    length = len(ngrams.words)
    counts = ngrams.numbers[0]
    _write_shard(model, CountTable(GRAMS, length), shard, ngrams)
    count_stats = [counts.sum(), *np.bincount(np.minimum(counts, 5), minlength=6)[1:]]
    yield _build_message(
        CountTable(GRAMS, length), [None], pa.nulls(1), pa.array([count_stats])
    )
    if length == 1:
        return

    is_cold = shard < model.cold_shards
    contexts = Counts(
        ngrams.words[:-1], np.stack([counts, counts == 1, counts == 2, counts > 2])
    )
    if is_cold:
        _write_shard(model, CountTable(CONTEXTS, length - 1), shard, contexts.summed())
    else:
        yield _pack_partial_counts(model, CountTable(CONTEXTS, length - 1), contexts)
    continuations = _unit_counts(ngrams.words[1:])
    if is_cold and length > 2:
        yield from _finalise_ngrams(model, shard, continuations.summed())
    else:
        yield _pack_partial_counts(model, CountTable(GRAMS, length - 1), continuations)

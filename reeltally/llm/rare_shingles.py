"""An exact search for near duplicates between classes, by prefix filtering on rare shingles.

See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). With all shingles
in order of frequency, two near duplicates meet at the rarest one that both have, and little of
either document's weight can lie on rarer ones. Most documents that meet at a shingle usually are of
one class already. Only the others, the *seekers*, are held against them, in blocks and by bounds
that need no texts, so few pairs come out that are no links.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.llm import arrays
from reeltally.llm.probminhash import compute_parity_sketches, shingle_bags
from reeltally.operators.skew import join_lookup, assign_salt
from reeltally.sources.scratch import Workspace
from reeltally.tasks import Batches, map_batches

# About how many documents of a shingle form a block.
BLOCK_DOCUMENTS = 256
_PARITY_WORDS = 32

# A document's distinct shingles and their weight, and what is left of both without the rarer ones.
_BAG_COLUMNS = ("size", "weight", "size_left", "weight_left")


def find_candidate_pairs(
    work: Workspace, docs: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Pairs of documents in different classes, among them all that reach the threshold.

    ``docs`` have ``doc_id``, ``class_id`` and ``text``. The result has ``doc_id`` and ``other``,
    and their classes, in either order, as ``class_id`` and ``other_class``.
    """
    entries = work.save(_select_prefix_shingles(work, docs, shingle_words, threshold))
    entries = _flag_probe_entries(
        entries, work.save(_find_cross_class_shingles(entries)), threshold
    )
    sought = entries.filter("is_seeker").groupBy("shingle", "count")
    sought = work.save(sought.agg(F.count("*").alias("seekers")))
    bitmaps = map_batches(
        docs, _list_parities, "doc_id long, bits array<long>", shingle_words
    )
    entries = join_lookup(
        entries.drop("count"), sought, ["shingle"], ["doc_id"], sizes="count"
    )
    entries = work.save(entries.join(bitmaps, "doc_id"))

    def blocks(rows, count, name):
        block = assign_salt(["doc_id"], F.ceil(F.col(count) / BLOCK_DOCUMENTS)).alias(
            "block"
        )
        members = F.collect_list(
            F.struct("doc_id", "class_id", *_BAG_COLUMNS, "bits")
        ).alias(name)
        return rows.groupBy("shingle", block).agg(members)

    seekers = blocks(entries.filter("is_seeker"), "seekers", "seekers").drop("block")
    holders = blocks(entries, "count", "holders")
    sizes = sought.drop("seekers")
    tiles = join_lookup(holders, seekers, ["shingle"], ["block"], sizes=sizes)
    schema = "doc_id long, other long, class_id long, other_class long"
    return map_batches(tiles, _compare_blocks, schema, threshold).distinct()


def _can_reach_threshold(p, q, threshold: float):
    """Whether bags can reach the threshold if the shares p and q of their weights are common.

    Their similarity is 1 / (1/p + 1/q - 1) at most. This works on columns and on arrays.
    """
    return p * q >= threshold * (p + q - p * q)


def _select_prefix_shingles(
    work: Workspace, docs: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """The shingles that can be the rarest which their document shares with a near duplicate."""
    schema = "doc_id long, class_id long, size int, weight int, shingle long, occurrences int"
    shingles = work.save(map_batches(docs, _list_shingles, schema, shingle_words))
    shared = work.save(shingles.groupBy("shingle").count().filter(F.col("count") > 1))
    commoner = (
        Window.partitionBy("doc_id", "size", "weight")
        .orderBy(F.desc("count"), "shingle")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        join_lookup(shingles, shared, ["shingle"], ["doc_id"], sizes="count")
        .withColumn("size_left", F.count("*").over(commoner))
        .withColumn("weight_left", F.sum("occurrences").over(commoner))
        .filter(F.col("weight_left") >= threshold * F.col("weight"))
        .select("shingle", "doc_id", "class_id", *_BAG_COLUMNS)
    )


def _find_cross_class_shingles(entries: DataFrame) -> DataFrame:
    """The shingles at which several classes meet, with the main one and the bags' extremes."""
    classes = entries.groupBy("shingle", "class_id").agg(
        F.count("*").alias("count"),
        F.min(F.col("size") / F.col("weight")).alias("least_variety"),
        F.min("weight").alias("least_weight"),
        F.max(F.col("weight_left") / F.col("weight")).alias("most_left"),
    )
    shingles = classes.groupBy("shingle").agg(
        F.count("*").alias("classes"),
        F.sum("count").alias("count"),
        F.max_by("class_id", F.struct("count", "class_id")).alias("main_class"),
        *(F.min(name).alias(name) for name in ("least_variety", "least_weight")),
        F.max("most_left").alias("most_left"),
    )
    return shingles.filter(F.col("classes") > 1)


def _flag_probe_entries(
    entries: DataFrame, shingles: DataFrame, threshold: float
) -> DataFrame:
    """Mark the entries outside their shingle's main class that its best conceivable bag matches."""
    matched = 1 - F.col("least_variety") + F.col("size_left") / F.col("least_weight")
    own = F.col("weight_left") / F.col("weight")
    best = F.least("most_left", matched)
    is_seeker = (F.col("class_id") != F.col("main_class")) & _can_reach_threshold(
        own, best, threshold
    )
    contested = join_lookup(entries, shingles, ["shingle"], ["doc_id"], sizes="count")
    return contested.select(*entries.columns, "count", is_seeker.alias("is_seeker"))


def _list_shingles(batches: Batches, shingle_words: int) -> Batches:
    for batch in arrays.split_batches(batches):
        bags = shingle_bags(batch["text"], shingle_words)
        rows = arrays.parent_indices(bags.offsets)
        weights = np.diff(arrays.lengths_to_offsets(bags.weights)[bags.offsets])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "class_id": batch["class_id"].take(rows),
                "size": np.diff(bags.offsets).astype(np.int32)[rows],
                "weight": weights.astype(np.int32)[rows],
                "shingle": bags.shingles.view(np.int64),
                "occurrences": bags.weights.astype(np.int32),
            }
        )


def _list_parities(batches: Batches, shingle_words: int) -> Batches:
    for batch in arrays.split_batches(batches, max_rows=512):
        bits = compute_parity_sketches(
            shingle_bags(batch["text"], shingle_words), _PARITY_WORDS
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "bits": arrays.matrix_to_list_array(bits)}
        )


class _Block:
    """The members of a block as arrays that lie along one ``axis`` of a matrix of pairs."""

    def __init__(self, members: pa.StructArray, axis: int):
        *numbers, bits = members.flatten()
        (
            self.ids,
            self.classes,
            self.size,
            self.weight,
            self.size_left,
            self.weight_left,
        ) = (np.expand_dims(column.to_numpy(), 1 - axis) for column in numbers)
        self.bits = bits.flatten().to_numpy().view(np.uint64).reshape(len(members), -1)

    def common_share(self, other: "_Block") -> np.ndarray:
        """The most of each bag's weight that can lie on shingles which the other bag has too."""
        unmatched = self.size - other.size_left
        return np.minimum(self.weight_left, self.weight - unmatched) / self.weight


def _max_differing_shingles(x: _Block, y: _Block, threshold: float) -> np.ndarray:
    """In how many shingles two bags can differ and still reach the threshold t.

    By ``_may_reach``, their unshared shares add up to 2 (1 - t) / (1 + t) at most. A differing
    shingle weighs at least 1, and the bags' sizes say how many of those are on either side.
    """
    surplus = (x.size - y.size) * (1 / x.weight - 1 / y.weight)
    return (4 * (1 - threshold) / (1 + threshold) - surplus) / (
        1 / x.weight + 1 / y.weight
    )


def _compare_blocks(batches: Batches, threshold: float) -> Batches:
    for batch in batches:
        for seekers, holders in zip(batch["seekers"], batch["holders"], strict=True):
            x = _Block(seekers.values, 0)
            y = _Block(holders.values, 1)
            may_reach = _can_reach_threshold(
                x.common_share(y), y.common_share(x), threshold
            )
            here, there = np.nonzero(may_reach & (x.classes != y.classes))
            differing = np.bitwise_count(x.bits[here] ^ y.bits[there]).sum(axis=1)
            is_close = (
                differing <= _max_differing_shingles(x, y, threshold)[here, there]
            )
            here, there = here[is_close], there[is_close]
            if len(here):
                ids = np.sort([x.ids[here, 0], y.ids[0, there]], axis=0)
                classes = np.sort([x.classes[here, 0], y.classes[0, there]], axis=0)
                names = ["doc_id", "other", "class_id", "other_class"]
                yield pa.record_batch([*ids, *classes], names)

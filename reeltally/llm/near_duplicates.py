"""Near-duplicate detection using ProbMinHash, LSH banding and exact verification.

1. A single scan computes each text's digest and signature bands. Exact duplicates are linked to the
   document with the lowest id and excluded from later steps.
2. Documents that share a band form a bucket. Each is verified against the bucket's most central
   document only, so a bucket of any size costs one comparison per member.
3. A bucket is resolved if all its members are now connected. Documents in the remaining buckets go
   through an exact search for edges between different classes (see ``rare_shingles``).

No bucket is capped or dropped, and no step enumerates all pairs within a duplicate class.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.llm import arrays
from reeltally.llm.documents import select_binary_text
from reeltally.llm.hashing import sequence_hashes
from reeltally.llm.probminhash import (
    probability_jaccard,
    shingle_bags,
    compute_signatures,
)
from reeltally.llm.rare_shingles import find_candidate_pairs
from reeltally.operators.components import connected_components
from reeltally.operators.skew import join_lookup
from reeltally.sources.scratch import Workspace, materialise
from reeltally.tasks import Batches, map_batches

# Prevents rounding error from rejecting a similarity exactly at the threshold.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        threshold: Minimum probability Jaccard similarity between two texts' weighted shingles.
        shingle_words: Words per shingle. Text is split on ASCII whitespace and A-Z is lowercased.
        bands, band_size: The signature shape. A pair with similarity s shares no band with
            probability (1 - s ** band_size) ** bands, by default 3 in a million at the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5


def find_duplicate_classes(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``class_id``, the lowest id in its connected component.

    A text shorter than one shingle only matches texts with the same words. Null texts and texts
    with no words match nothing. Rows that share an id are treated as one document, which can match
    on any of their texts. Rows with a null id are excluded, and other columns are ignored.
    """
    texts = select_binary_text(docs).filter(F.col("doc_id").isNotNull())
    with Workspace(docs.sparkSession, "near-duplicates") as workspace:
        schema = "doc_id long, digest binary, bands array<long>"
        sketches = workspace.save(map_batches(texts, _sketch, schema, likeness))
        exact_duplicates = workspace.save(_find_exact_duplicates(workspace, sketches))
        members = workspace.save(
            _find_bucket_members(
                workspace, sketches.join(exact_duplicates, "doc_id", "left_anti")
            )
        )
        candidates = workspace.save(members.select("doc_id").distinct())
        candidates = workspace.save(texts.join(candidates, "doc_id", "left_semi"))

        edges = _filter_similar_pairs(
            workspace.save(_pair_with_centres(members)), candidates, likeness
        )
        classes = connected_components(edges.union(exact_duplicates), "doc_id", "other")
        classes = classes.toDF("doc_id", "class_id")
        unresolved = candidates.join(
            workspace.save(_find_unresolved_docs(workspace, members, classes)), "doc_id"
        )
        relaxed_threshold = likeness.threshold - 2 * _TOLERANCE
        pairs = workspace.save(
            find_candidate_pairs(
                workspace, unresolved, likeness.shingle_words, relaxed_threshold
            )
        )
        classified = _add_class_ids(texts.select("doc_id").distinct(), classes)
        if pairs.isEmpty():
            return classified
        class_edges = _filter_similar_pairs(pairs, candidates, likeness)
        merged = connected_components(class_edges, "class_id", "other_class").toDF(
            "class_id", "united"
        )
    classified = join_lookup(classified, merged, ["class_id"], ["doc_id"], "left")
    return classified.select(
        "doc_id", F.coalesce("united", "class_id").alias("class_id")
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the lowest ``doc_id`` in each class from ``find_duplicate_classes``.

    If several rows share that id, the one whose text sorts first is kept. All null-id rows are kept.
    """
    classes = find_duplicate_classes(docs, likeness)
    ids_to_drop = materialise(
        classes.filter(F.col("doc_id") != F.col("class_id")).select("doc_id")
    )
    canonical_docs = _filter_by_doc_id(docs, ids_to_drop, "left_anti")
    duplicate_ids = materialise(
        canonical_docs.groupBy("doc_id").count().filter(F.col("count") > 1).dropna()
    )
    if duplicate_ids.isEmpty():
        return canonical_docs
    grouped = _filter_by_doc_id(canonical_docs, duplicate_ids, "left_semi").groupBy(
        "doc_id"
    )
    deduplicated = grouped.agg(
        F.min_by(F.struct("*"), F.struct("text")).alias("row")
    ).select("row.*")
    return _filter_by_doc_id(canonical_docs, duplicate_ids, "left_anti").union(
        deduplicated
    )


def _filter_by_doc_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Apply a semi or anti join on ``doc_id``, preserving column order."""
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    return rows.join(ids, "doc_id", how).select("row.*")


def _add_class_ids(rows: DataFrame, classes: DataFrame) -> DataFrame:
    joined = rows.join(classes, "doc_id", "left")
    return joined.withColumn("class_id", F.coalesce("class_id", "doc_id"))


def _find_exact_duplicates(workspace: Workspace, sketches: DataFrame) -> DataFrame:
    """Pair each exact duplicate with the lowest id that has the same text, as ``other``."""
    digests = sketches.select("doc_id", "digest")
    canonical = digests.groupBy("digest").agg(
        F.min("doc_id").alias("other"), F.count("*").alias("size")
    )
    canonical = workspace.save(canonical.filter(F.col("size") > 1))
    joined = join_lookup(digests, canonical, ["digest"], ["doc_id"], sizes="size")
    return joined.filter(F.col("doc_id") != F.col("other")).select("doc_id", "other")


def _find_bucket_members(workspace: Workspace, sketches: DataFrame) -> DataFrame:
    """Return members of shared buckets, with the sum of their bucket sizes as ``centrality``."""
    bands = sketches.select("doc_id", F.explode("bands").alias("band"))
    sizes = bands.groupBy("band").agg(F.count("*").alias("size"))
    shared_bands = workspace.save(sizes.filter(F.col("size") > 1))
    members = join_lookup(bands, shared_bands, ["band"], ["doc_id"], sizes="size")
    return members.withColumn(
        "centrality", F.sum("size").over(Window.partitionBy("doc_id"))
    )


def _pair_with_centres(members: DataFrame) -> DataFrame:
    centre = F.min_by("doc_id", F.struct(-F.col("centrality"), "doc_id"))
    centres = members.groupBy("band").agg(
        centre.alias("other"), F.count("*").alias("size")
    )
    pairs = join_lookup(
        members.drop("size"), centres, ["band"], ["doc_id"], sizes="size"
    )
    return (
        pairs.filter(F.col("doc_id") != F.col("other"))
        .select("doc_id", "other")
        .distinct()
    )


def _filter_similar_pairs(
    pairs: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Keep the (``doc_id``, ``other``) pairs whose exact similarity meets the threshold."""
    schema = pairs.schema.toNullable().toDDL()
    sizes = pairs.groupBy("other").count()
    pairs = join_lookup(pairs, texts, ["doc_id"], ["other"])
    other_texts = texts.toDF("other", "other_text")
    pairs = join_lookup(pairs, other_texts, ["other"], ["doc_id"], sizes=sizes)
    return map_batches(pairs, _verify, schema, likeness)


def _find_unresolved_docs(
    workspace: Workspace, members: DataFrame, classes: DataFrame
) -> DataFrame:
    """Return document and class ids from buckets in which two classes were never compared."""
    members = workspace.save(_add_class_ids(members.filter(F.col("size") > 2), classes))
    is_mixed = F.min("class_id") != F.max("class_id")
    buckets = members.groupBy("band").agg(
        is_mixed.alias("is_mixed"), F.count("*").alias("count")
    )
    unresolved = join_lookup(
        members, buckets.filter("is_mixed"), ["band"], ["doc_id"], sizes="count"
    )
    return unresolved.select("doc_id", "class_id").distinct()


def _sketch(batches: Batches, likeness: SimilarityConfig) -> Batches:
    band_indices = np.arange(likeness.bands, dtype=np.uint64)
    for batch in arrays.split_batches(batches, 2**18, max_rows=512):
        bags = shingle_bags(batch["text"], likeness.shingle_words)
        signatures = compute_signatures(bags, likeness.bands * likeness.band_size)
        bands = sequence_hashes(
            [band_indices, *np.hsplit(signatures, likeness.band_size)]
        )
        sketches = {
            "doc_id": batch["doc_id"],
            "digest": [
                xxhash.xxh3_128_digest(text) for text in batch["text"].to_pylist()
            ],
            "bands": arrays.matrix_to_list_array(bands.view(np.int64)),
        }
        yield pa.record_batch(sketches).filter(np.diff(bags.offsets) > 0)


def _verify(batches: Batches, likeness: SimilarityConfig) -> Batches:
    for batch in arrays.split_batches(batches):
        bags = shingle_bags(batch["text"], likeness.shingle_words)
        other_texts = batch["other_text"].dictionary_encode()
        other_bags = shingle_bags(other_texts.dictionary, likeness.shingle_words)
        similarities = [
            probability_jaccard(
                bags.of_text(row_index), other_bags.of_text(other_index)
            )
            for row_index, other_index in enumerate(other_texts.indices.to_numpy())
        ]
        is_match = np.array(similarities) >= likeness.threshold - _TOLERANCE
        yield batch.drop_columns(["text", "other_text"]).filter(is_match)

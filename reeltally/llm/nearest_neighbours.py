"""Approximate nearest neighbour search by cosine similarity, using a multi-probe LSH index.

The index is partitioned by id into *segments* of bounded size, each holding all hash tables for its
own vectors. A vector is therefore stored once rather than once per table, and a skewed bucket is
spread across all segments. Queries run against each segment in blocks: they probe their buckets,
merge the candidates from all tables, and rerank them by exact similarity. Spark then selects the
top k across all segments.
"""

import math
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.llm import arrays, storage
from reeltally.llm.documents import hash_to_uniform
from reeltally.llm.multiprobe import HashFamily, tune_hash_family
from reeltally.operators.ranking import first_per_key, top_n_per_group
from reeltally.operators.skew import explode_salts, assign_salt
from reeltally.sources import filesystem
from reeltally.sources.scratch import Workspace, materialise
from reeltally.sources.sizing import get_shuffle_partitions
from reeltally.tasks import Batches, map_batches

# Approximate number of index values (vector components plus bucket keys) that one task holds.
SEGMENT_NUMBERS = 2**22
_QUERY_BLOCK = 128


@dataclass(frozen=True)
class VectorIndex:
    """An LSH index over embedding vectors.

    Attributes:
        rows: ``vec_id``, ``embedding`` and, once hashed, one key per table in ``buckets``.
        family: The hash functions. If None, every vector is a candidate for every query.
    """

    rows: DataFrame
    dimensions: int
    segments: int
    family: HashFamily | None = None

    def save(self, location: str) -> None:
        """Write a built index to a new directory, the hash family last as a completion marker."""
        location = filesystem.require_new_location(self.rows.sparkSession, location)
        self.rows.write.parquet(f"{location}/rows")
        metadata = vars(self.family) | {"segments": self.segments}
        storage.write_arrays(f"{location}/family.npz", metadata)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Self:
        """Load a saved index."""
        location = filesystem.qualify_uri(spark, location)
        metadata = storage.read_arrays(f"{location}/family.npz")
        segments = metadata.pop("segments")
        rows = spark.read.parquet(f"{location}/rows")
        return cls(rows, len(metadata["lines"]), segments, HashFamily(**metadata))


def build_index(
    vectors: DataFrame,
    k: int = 5,
    recall: float = 0.98,
    tuning_queries: int = 200,
    tables: int = 16,
    max_probes: int = 128,
    seed: int = 0,
) -> VectorIndex:
    """Build an index from all valid rows of ``vec_id`` and ``embedding``.

    Bucket width, key length and probe count are tuned so that a sample of ``tuning_queries`` rows
    reaches the target ``recall`` on its true ``k`` nearest neighbours.

    A row is excluded if its id or vector is null, or if its vector is zero or contains a null or
    non-finite component. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the
    vector that sorts first. Other columns are ignored.
    """
    spark = vectors.sparkSession
    with Workspace(spark, "vectors") as workspace:
        rows = workspace.save(_clean_vectors(vectors))
        row_count, dimensions = rows.agg(
            F.count("*"), F.max(F.size("embedding"))
        ).first()
        dimensions = dimensions or 1
        segments_by_size = row_count * (dimensions + tables) / SEGMENT_NUMBERS
        min_segments = min(
            spark.sparkContext.defaultParallelism, 1 + int(32 * segments_by_size)
        )
        flat_index = VectorIndex(
            rows, dimensions, max(math.ceil(segments_by_size), min_segments)
        )

        random_key = hash_to_uniform(F.lit(seed), "vec_id")
        sample = (
            rows.filter(random_key * row_count < 2 * tuning_queries)
            .orderBy(random_key)
            .limit(tuning_queries)
        )
        sample = workspace.save(sample)
        ground_truth = _find_top_k(flat_index, sample, k).join(
            sample.toDF("query_id", "query"), "query_id"
        )
        pairs = (
            rows.join(F.broadcast(ground_truth), "vec_id")
            .select("query", "embedding")
            .toArrow()
        )
        tuning_vectors = (
            _unit_vectors(column.combine_chunks(), dimensions) for column in pairs
        )
        family = tune_hash_family(*tuning_vectors, recall, tables, max_probes, seed)

        schema = f"{rows.schema.toDDL()}, buckets array<int>"
        hashed = materialise(map_batches(rows, _hash_vectors, schema, family))
    return replace(flat_index, rows=hashed, family=family)


def search(index: VectorIndex, queries: DataFrame, k: int = 5) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each valid query, excluding its own id.

    Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` (double-precision cosine
    similarity). Ties go to the lower id. A query with fewer than ``k`` candidates falls back to
    brute-force search, so it only returns fewer rows if the index is too small.
    """
    queries = materialise(_clean_vectors(queries))
    results = materialise(_find_top_k(index, queries, k))
    complete_ids = results.filter(F.col("rank") == k).select("query_id")
    fallback_queries = queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti")
    if fallback_queries.isEmpty():
        return results
    exact_results = _find_top_k(replace(index, family=None), fallback_queries, k)
    return results.join(complete_ids, "query_id", "left_semi").union(exact_results)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    embedding = F.col("embedding")
    is_finite = F.forall(embedding, lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & F.exists(embedding, lambda value: value != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), embedding)
    rows = rows.filter(F.col("vec_id").isNotNull() & is_valid)
    return first_per_key(rows, ["vec_id"], ["embedding"])


def _find_top_k(index: VectorIndex, queries: DataFrame, k: int) -> DataFrame:
    segments = F.lit(index.segments)
    index_rows = index.rows.withColumn("segment", assign_salt(["vec_id"], segments))
    query_rows = queries.withColumn("segment", explode_salts(segments))
    rows = index_rows.withColumn("is_query", F.lit(False)).unionByName(
        query_rows.withColumn("is_query", F.lit(True)), allowMissingColumns=True
    )
    partitions = min(index.segments, get_shuffle_partitions(queries.sparkSession))
    rows = rows.repartitionById(partitions, "segment").sortWithinPartitions(
        "segment", "is_query"
    )
    schema = "query_id long, vec_id long, score double"
    candidates = map_batches(
        rows, _search_segments, schema, index.dimensions, index.family, k
    )
    top_k = top_n_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _unit_vectors(column: pa.Array, dimensions: int) -> np.ndarray:
    """L2-normalise the vectors and return their first ``dimensions`` components."""
    lengths = column.value_lengths().to_numpy()
    vectors = np.zeros((len(column), lengths.max(initial=dimensions)))
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = (
        column.flatten().to_numpy()
    )
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True))[:, :dimensions]


def _truncate_keys(keys: np.ndarray) -> np.ndarray:
    """Truncate keys to 32 bits, offset by table index (axis 1). Collisions only add candidates."""
    table_indices = np.arange(keys.shape[1]).reshape(-1, *[1] * (keys.ndim - 2))
    return ((keys >> 24) + table_indices).astype(np.int32)


def _hash_vectors(batches: Batches, family: HashFamily) -> Batches:
    for batch in batches:
        keys = family.keys(_unit_vectors(batch["embedding"], len(family.lines)))
        yield batch.append_column(
            "buckets", arrays.matrix_to_list_array(_truncate_keys(keys))
        )


class _Segment:
    """An in-memory index segment: vectors sorted by id, and bucket members sorted by key."""

    def __init__(self, batches: Batches, dimensions: int, family: HashFamily | None):
        rows = pa.concat_batches(list(batches)).sort_by("vec_id")
        self.family = family
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = _unit_vectors(rows["embedding"], dimensions)
        if family:
            keys = rows["buckets"].flatten().to_numpy()
            order = np.argsort(keys)
            self.offsets = arrays.run_offsets(keys[order])
            self.keys = keys[order][self.offsets[:-1]]
            self.members = order // len(family.shifts)

    def nearest(self, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Return the top ``k`` candidates for each query."""
        ids = queries["vec_id"].to_numpy()
        vectors = _unit_vectors(queries["embedding"], self.vectors.shape[1])
        results = []
        for query_id, vector, is_candidate in zip(
            ids, vectors, self._offered(vectors), strict=True
        ):
            rows = np.flatnonzero(is_candidate & (self.ids != query_id))
            # Unlike a matrix product, this scores equal vectors identically regardless of position.
            scores = np.einsum("ij,j->i", self.vectors.take(rows, axis=0), vector).clip(
                -1, 1
            )
            cutoff = np.partition(scores, -k)[-k] if len(scores) > k else -1
            top_k = np.flatnonzero(scores >= cutoff)
            top_k = top_k[np.argsort(-scores[top_k], kind="stable")[:k]]
            results.append(
                (np.full(len(top_k), query_id), self.ids[rows[top_k]], scores[top_k])
            )
        columns = [np.concatenate(parts) for parts in zip(*results, strict=True)]
        return pa.record_batch(columns, ["query_id", "vec_id", "score"])

    def _offered(self, vectors: np.ndarray):
        """Yield a candidate mask per query, marking the rows in any probed bucket of any table."""
        if not self.family:
            yield from [True] * len(vectors)
            return
        for probe_keys in _truncate_keys(self.family.probed_keys(vectors)):
            probe_keys = np.sort(probe_keys, axis=None)
            buckets = np.searchsorted(self.keys, probe_keys)
            buckets = buckets[self.keys.take(buckets, mode="clip") == probe_keys]
            starts = self.offsets[buckets]
            stops = self.offsets[buckets + 1]
            is_candidate = np.zeros(len(self.ids), bool)
            is_candidate[self.members[arrays.ranges(starts, stops - starts)]] = True
            yield is_candidate


def _search_segments(
    batches: Batches, dimensions: int, family: HashFamily | None, k: int
) -> Batches:
    loaded_segment_id = None
    for (segment_id, is_query), group_batches in arrays.iter_groups(
        batches, "segment", "is_query"
    ):
        if not is_query:
            loaded_segment_id = segment_id
            segment = _Segment(group_batches, dimensions, family)
        elif segment_id == loaded_segment_id:
            for batch in group_batches:
                for start in range(0, len(batch), _QUERY_BLOCK):
                    yield segment.nearest(batch.slice(start, _QUERY_BLOCK), k)

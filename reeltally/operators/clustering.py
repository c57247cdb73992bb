"""k-means with guarantees that MLlib alone does not provide: no empty clusters, and convergence."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

Point = Sequence[float]

# Convergence threshold: stop once at most this fraction of the rows would change cluster.
_OUTLIER_FRACTION = 0.005
_MAX_PASSES = 100
# Initialisation starts with this multiple of the requested number of clusters.
_OVERCLUSTERING_FACTOR = 5


def standardise(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Scale fields to mean 0 and population standard deviation 1; a constant field becomes 0."""
    moments = df.select(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in fields)
    ).first()
    return df.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in zip(fields, moments, strict=True)
        }
    )


def k_means(df: DataFrame, fields: Sequence[str], k: int, seed: int = 0) -> DataFrame:
    """Add each row's zero-based ``cluster`` and its Euclidean ``distance`` to the centroid.

    Produces ``k`` non-empty clusters, or fewer only if there are fewer distinct points. Identical
    points always share a cluster. ``df`` is scanned multiple times.
    """
    if df.isEmpty():
        return df.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})
    unassigned = F.lit(-1)
    # Invariant: cluster is either unassigned or the assignment whose means are the current centres.
    centres, cluster = _initialise_centres(df, fields, k, seed), unassigned
    for _ in range(_MAX_PASSES):
        sq_distances = F.array(
            *(_squared_distance(fields, centre) for centre in centres)
        )
        assignments = df.withColumns({"cluster": cluster, "squares": sq_distances})
        stats = _reassign_clusters(assignments, fields)
        if sum(c.newcomers for c in stats) <= _OUTLIER_FRACTION * sum(
            c.size for c in stats
        ):
            distance = F.sqrt(F.get("squares", F.col("cluster")))
            return assignments.withColumn("distance", distance).drop("squares")
        cluster = (
            _nearest_centre_index(sq_distances)
            if len(stats) == len(centres)
            else unassigned
        )
        centres = [c.mean for c in stats]
        if len(stats) < k and (splittable := [c for c in stats if c.varied]):
            centres.append(max(splittable, key=lambda c: c.reach).farthest)
            cluster = unassigned
    raise RuntimeError("the clusters did not settle")


def _initialise_centres(
    df: DataFrame, fields: Sequence[str], k: int, seed: int
) -> list[Point]:
    """Over-cluster, then repeatedly merge the pair of clusters that adds the least squared error.

    This is Ward's criterion. Starting from just ``k`` centres often ends in a poor local optimum.
    """
    vectors = df.select(array_to_vector(F.array(*fields)).alias("features"))
    model = KMeans(k=k * _OVERCLUSTERING_FACTOR, seed=seed, maxIter=3).fit(vectors)
    candidates = zip(model.summary.clusterSizes, model.clusterCenters(), strict=False)
    clusters = [(size, centre) for size, centre in candidates if size]

    def compute_merge_cost(pair):
        (m, a), (n, b) = (clusters[index] for index in pair)
        return m * n / (m + n) * ((a - b) ** 2).sum()

    while len(clusters) > k:
        i, j = min(combinations(range(len(clusters)), 2), key=compute_merge_cost)
        (n, b), (m, a) = clusters.pop(j), clusters.pop(i)
        clusters.append((m + n, (m * a + n * b) / (m + n)))
    return [centre.tolist() for _, centre in clusters]


def _reassign_clusters(assignments: DataFrame, fields: Sequence[str]) -> list[Row]:
    """Reassign every row to its nearest centre and return statistics for each non-empty cluster.

    If a cluster has multiple distinct points (``varied``), its ``farthest`` can seed a new cluster.
    """
    nearest = F.col("nearest")
    min_sq_distance = F.array_min("squares")
    stats = (
        assignments.withColumn("nearest", _nearest_centre_index(F.col("squares")))
        .groupBy(nearest)
        .agg(
            F.count("*").alias("size"),
            F.count_if(nearest != F.col("cluster")).alias("newcomers"),
            F.array(*map(F.avg, fields)).alias("mean"),
            (F.array(*map(F.min, fields)) != F.array(*map(F.max, fields))).alias(
                "varied"
            ),
            F.array(*(F.max_by(name, min_sq_distance) for name in fields)).alias(
                "farthest"
            ),
            F.max(min_sq_distance).alias("reach"),
        )
    )
    return sorted(stats.collect())


def _squared_distance(fields: Sequence[str], centre: Point) -> Column:
    diffs = [F.col(name) - value for name, value in zip(fields, centre, strict=True)]
    return sum(diff * diff for diff in diffs)


def _nearest_centre_index(sq_distances: Column) -> Column:
    return (F.array_position(sq_distances, F.array_min(sq_distances)) - 1).cast("int")

"""Approximate nearest neighbours by Jaccard similarity, without comparing all pairs.

This is an LSH forest (Bawa et al., 2005). Every item's features are sorted by the same few
permutations, most of them random. The first feature in a permutation is the item's MinHash, and
every prefix is a band: the longer it is, the more similar the items that share it. Band selectivity
therefore adapts to each item's neighbourhood, with only O(features * permutations) bands per item.

Among the items that share a band, those with the fewest features are the best match on that band
for all the others. Each item is compared only with these few candidates (``leaders``), however many
items share the band. Candidate selection is approximate, but the similarities are exact.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.operators.ranking import top_n_per_group
from reeltally.operators.skew import join_lookup
from reeltally.sources.scratch import Workspace, materialise
from reeltally.sources.sizing import get_shuffle_partitions


def find_nearest_neighbours(
    items: DataFrame, key: str, features: Column, k: int, num_permutations: int = 12
) -> DataFrame:
    """Find up to ``k`` approximate nearest neighbours per item, each sharing a feature with it.

    ``features`` is an array without duplicates. Returns ``key``, a 1-based ``position``,
    ``neighbour`` and ``similarity``. Ties are broken arbitrarily but deterministically.
    """
    hashed = F.transform(features, lambda feature: F.xxhash64(feature)).alias("traits")
    with Workspace(items.sparkSession, "neighbours") as workspace:
        sets = workspace.save(items.select(F.col(key).alias("item"), hashed))
        bands = workspace.save(_build_lsh_bands(sets, num_permutations))
        band_candidates = workspace.save(_select_band_candidates(bands, k + 1))
        candidates = workspace.save(
            join_lookup(bands, band_candidates, ["band"], spread=["item"])
            .groupBy("item")
            .agg(
                F.array_distinct(F.flatten(F.collect_list("leaders"))).alias(
                    "candidates"
                )
            )
            .join(sets, "item")
        )
        pairs = candidates.select(
            "item", "traits", F.explode("candidates").alias("neighbour")
        )
        pairs = pairs.filter(F.col("item") != F.col("neighbour"))
        pairs = join_lookup(
            pairs, sets.toDF("neighbour", "others"), ["neighbour"], spread=["item"]
        )
        intersection_size = F.size(F.array_intersect("traits", "others"))
        similarity = intersection_size / (
            F.size("traits") + F.size("others") - intersection_size
        )
        scored = pairs.select(
            F.col("item").alias(key), "neighbour", similarity.alias("similarity")
        )
        order = [F.desc("similarity"), "neighbour"]
        top_k = top_n_per_group(scored, [key], order, k, "position")
        return materialise(top_k.select(key, "position", "neighbour", "similarity"))


def _build_lsh_bands(sets: DataFrame, num_permutations: int) -> DataFrame:
    """Return each item's set ``size`` and a ``band`` hash for each of its features and prefixes.

    Band hashes are order-independent, so items match even if different permutations produced the
    band. A feature unique to one item counts only toward its size.
    """
    exploded = sets.select(
        "item", F.size("traits").alias("size"), F.explode("traits").alias("trait")
    )
    shared_features = exploded.groupBy("trait").count().filter(F.col("count") > 1)
    sort_keys = [F.col("count"), -F.col("count")]
    sort_keys += [F.xxhash64("trait", F.lit(seed)) for seed in range(num_permutations)]
    prefix = F.bit_xor("trait").over(
        Window.partitionBy("item", "order").orderBy("rank", "trait")
    )
    return (
        join_lookup(
            exploded, shared_features, ["trait"], spread=["item"], sizes="count"
        )
        .repartition(get_shuffle_partitions(sets.sparkSession), "item")
        .select(
            "item",
            "size",
            "trait",
            F.posexplode(F.array(*sort_keys)).alias("order", "rank"),
        )
        .withColumn("prefix", prefix)
        .select("item", "size", F.explode(F.array("prefix", "trait")).alias("band"))
        .distinct()
    )


def _select_band_candidates(bands: DataFrame, n: int) -> DataFrame:
    """Select the ``n`` items with the fewest features in each band that has multiple items.

    Ties are broken differently in every band.
    """
    smallest = top_n_per_group(
        bands, ["band"], ["size", F.xxhash64("band", "item")], n, "place"
    )
    candidates = smallest.groupBy("band").agg(F.collect_list("item").alias("leaders"))
    return candidates.filter(F.size("leaders") > 1)

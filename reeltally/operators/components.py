"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count is
logarithmic in path length, and neither step increases the edge count or collects adjacency lists.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.skew import join_lookup
from reeltally.sources.scratch import iterate, materialise


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``, which itself gets no row."""
    links = materialise(
        edges.filter(F.col(src) != F.col(dst))
        .select(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
        .distinct()
    )
    steps = cycle([_large_star, _run_small_star])
    stars = iterate(links, lambda current: next(steps)(current), until=_is_star_forest)
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(
        F.min("low").alias("lowest"), F.count("*").alias("degree")
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(links).select(
        F.col("high").alias("low"), "lowest"
    )
    joined = join_lookup(links, min_neighbours, ["low"], spread=["high"], how="left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _run_small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = join_lookup(
        links, _find_min_neighbours(links), ["high"], spread=["low"], sizes="degree"
    )
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = links.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("links") > 1)).isEmpty()

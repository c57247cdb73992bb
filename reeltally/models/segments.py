"""Segment the catalogue by age, score and popularity, e.g. classics, hits and obscure titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.clustering import k_means, standardise
from reeltally.plans.catalogue import log_count
from reeltally.sources.scratch import materialise


def assign(movies: DataFrame, num_segments: int = 8) -> DataFrame:
    """Return each movie's ``segment`` and its ``distance`` to the segment centroid.

    Year, score and both log counts are standardised so that all features have equal weight.
    """
    features = materialise(
        movies.select(
            "movie_id",
            "year",
            "rating_score",
            log_count("rating_count").alias("ratings"),
            log_count("collect_count").alias("saves"),
        )
    )
    feature_cols = features.columns[1:]
    return k_means(
        standardise(features, feature_cols), feature_cols, num_segments
    ).select("movie_id", F.col("cluster").alias("segment"), "distance")

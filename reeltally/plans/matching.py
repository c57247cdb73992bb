"""Movie similarity search and detection of duplicate listings under different ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.text import lower_ascii
from reeltally.operators.components import connected_components
from reeltally.operators.neighbours import find_nearest_neighbours
from reeltally.operators.skew import join_lookup
from reeltally.plans.catalogue import (
    LIST_FIELDS,
    POPULAR_MIN_RATINGS,
    is_popular,
    tag_features,
)
from reeltally.sources.scratch import materialise


def find_similar_movies(
    movies: DataFrame, n: int = 5, min_ratings: int = POPULAR_MIN_RATINGS
) -> DataFrame:
    """Find the ``n`` most similar popular movies for each popular movie.

    ``similarity`` is the Jaccard similarity of their genre, country and director tags.
    """
    popular_movies = movies.filter(is_popular(min_ratings))
    neighbours = find_nearest_neighbours(
        popular_movies, "movie_id", tag_features(*LIST_FIELDS), n
    )
    return neighbours.withColumnRenamed("neighbour", "similar_id")


def group_duplicate_listings(movies: DataFrame) -> DataFrame:
    """Group listings of the same film and return each movie's ``group_id`` and ``group_size``.

    Two movies from the same year match if either title (``title`` or ``original_title``) of one
    equals either title of the other, ignoring surrounding spaces and ASCII case. Groups are the
    connected components of these matches, identified by their lowest movie id. To avoid pairwise
    edges, movies that share a title link to the lowest id among them (the anchor), and only movies
    that link two anchors are used to compute the components.
    """
    movie_anchors = _find_title_anchors(movies)
    components = connected_components(movie_anchors, "anchor", "other_anchor").toDF(
        "anchor", "component"
    )
    group_members = materialise(
        join_lookup(
            movie_anchors, components, ["anchor"], spread=["movie_id"], how="left"
        ).select("movie_id", F.coalesce("component", "anchor").alias("group_id"))
    )
    group_sizes = group_members.dropna().groupBy("group_id").count()
    return join_lookup(
        group_members,
        group_sizes,
        ["group_id"],
        spread=["movie_id"],
        how="left",
        sizes="count",
    ).select(
        "movie_id",
        F.coalesce("group_id", "movie_id").alias("group_id"),
        F.coalesce("count", F.lit(1)).alias("group_size"),
    )


def _find_title_anchors(movies: DataFrame) -> DataFrame:
    """Return each movie's minimum and maximum anchor id, or nulls if it shares no title."""
    normalised_titles = F.array(
        *(lower_ascii(F.trim(field)) for field in ("title", "original_title"))
    )
    distinct_titles = F.array_except(normalised_titles, F.array(F.lit(""), F.lit(None)))
    movie_titles = materialise(
        movies.select(
            "movie_id", "year", F.explode_outer(distinct_titles).alias("name")
        )
    )
    shared_titles = (
        movie_titles.dropna()
        .groupBy("year", "name")
        .agg(F.min("movie_id").alias("anchor"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    return materialise(
        join_lookup(
            movie_titles,
            shared_titles,
            ["year", "name"],
            ["movie_id"],
            how="left",
            sizes="holders",
        )
        .groupBy("movie_id")
        .agg(F.min("anchor").alias("anchor"), F.max("anchor").alias("other_anchor"))
    )

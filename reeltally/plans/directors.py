"""Director analyses. The key can be skewed: one studio credit may cover a large share of movies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.text import DEFAULT_TAG_PARSER
from reeltally.operators.collaboration import collaboration_rank
from reeltally.operators.ordered import SlicedWindow
from reeltally.operators.tags import explode_tags
from reeltally.plans.catalogue import is_rated, rated_score


def summarise_filmographies(movies: DataFrame) -> DataFrame:
    """Return each director's movie count, active years, ratings and best movie.

    A co-directed movie counts in full for each of its directors.
    """
    sort_key = F.struct("rating_score", "rating_count", F.bitwise_not("movie_id"))
    return (
        explode_tags(movies, "directors", "director")
        .groupBy("director")
        .agg(
            F.count("*").alias("movie_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.try_sum("rating_count").alias("total_rating_count"),
            F.avg(rated_score()).alias("avg_rated"),
            F.max_by("movie_id", sort_key).alias("best_movie_id"),
        )
    )


def compute_career_trends(movies: DataFrame) -> DataFrame:
    """Compare each of a director's rated movies with all earlier ones, ordered by year and id."""
    credits = explode_tags(movies.filter(is_rated()), "directors", "director").select(
        "director", "movie_id", "year", "rating_score"
    )
    score = F.col("rating_score")
    history = SlicedWindow.of(credits, ["director"], ["year", "movie_id"]).accumulate(
        sums_before={"earlier": F.lit(1), "earlier_scores": score},
        maxima_before={"earlier_best": score},
    )
    return history.rows.select(
        *credits.columns,
        (F.col("earlier") + 1).alias("career_no"),
        F.try_divide("earlier_scores", "earlier").alias("prior_avg"),
        F.coalesce(score > F.col("earlier_best"), F.lit(True)).alias("new_best"),
    )


def compute_director_pagerank(movies: DataFrame) -> DataFrame:
    """Compute PageRank and the ``partners`` count of every director who has co-directed a movie."""
    ranks = collaboration_rank(movies, DEFAULT_TAG_PARSER.distinct("directors"))
    return ranks.withColumnsRenamed({"member": "director", "rank": "influence"})

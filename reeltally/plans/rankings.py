"""Movie rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.numbers import (
    to_decimal,
    rounded_diff_from_mean,
    rounded_ratio,
)
from reeltally.operators.ordered import SlicedWindow
from reeltally.operators.ranking import top_n, top_n_per_group
from reeltally.operators.skew import join_lookup
from reeltally.operators.tags import explode_tags
from reeltally.plans.catalogue import (
    POPULAR_MIN_RATINGS,
    ranking_order,
    decade,
    is_popular,
    is_rated,
)
from reeltally.sources.scratch import materialise, with_exchange_reuse

_RATING_COLUMNS = ("rating_score", "rating_count")


def best_overall(
    movies: DataFrame, n: int = 10, min_ratings: int = POPULAR_MIN_RATINGS
) -> DataFrame:
    """Return the ``n`` top-rated popular movies."""
    popular_movies = movies.filter(is_popular(min_ratings))
    projected = popular_movies.select(
        "movie_id", "title", "year", *_RATING_COLUMNS, "genres", "countries"
    )
    return top_n(projected, ranking_order(), n)


def best_per_decade(
    movies: DataFrame, n: int = 3, min_ratings: int = POPULAR_MIN_RATINGS
) -> DataFrame:
    """Return the ``n`` top-rated popular movies per decade, latest decade first."""
    popular_movies = movies.filter(is_popular(min_ratings)).select("*", decade())
    return (
        top_n_per_group(
            popular_movies, ["decade"], ranking_order(), n, "rank_in_decade"
        )
        .select(
            "decade", "rank_in_decade", "movie_id", "title", "year", *_RATING_COLUMNS
        )
        .orderBy(F.desc("decade"), "rank_in_decade")
    )


def get_top_per_genre(
    movies: DataFrame, n: int = 3, min_ratings: int = POPULAR_MIN_RATINGS
) -> DataFrame:
    """Return the ``n`` top-rated popular movies per genre; a movie may rank in several genres."""
    popular_movies = explode_tags(
        movies.filter(is_popular(min_ratings)), "genres", "genre"
    )
    return top_n_per_group(
        popular_movies, ["genre"], ranking_order(), n, "rank_in_genre"
    ).select("genre", "rank_in_genre", "movie_id", "title", *_RATING_COLUMNS)


def best_margins(
    movies: DataFrame, n: int = 10, min_ratings: int = POPULAR_MIN_RATINGS
) -> DataFrame:
    """Return the ``n`` popular movies with the largest margin over their decade's mean score.

    The mean covers all movies of the decade. The margin is computed from the unrounded mean, then
    rounded to two decimals before ranking.
    """
    movies = with_exchange_reuse(
        movies.select("movie_id", "title", "year", *_RATING_COLUMNS)
    )
    score_sum = F.col("decade_total")
    movie_count = F.col("decade_movies")
    decade_totals = movies.groupBy(decade()).agg(
        F.sum(to_decimal("rating_score")).alias("decade_total"),
        F.count("*").alias("decade_movies"),
    )
    margins = (
        movies.filter(is_popular(min_ratings))
        .select("*", decade())
        .join(F.broadcast(decade_totals), "decade")
        .select(
            "movie_id",
            "title",
            "year",
            "decade",
            "rating_score",
            rounded_ratio(score_sum, movie_count).alias("decade_avg_rating"),
            rounded_diff_from_mean("rating_score", score_sum, movie_count).alias(
                "rating_above_decade_avg"
            ),
            "rating_count",
        )
    )
    sort_order = [F.desc("rating_above_decade_avg"), F.desc("rating_count"), "movie_id"]
    return top_n(margins, sort_order, n)


def get_top_by_weighted_rating(
    movies: DataFrame, n: int = 100, prior_ratings: int = POPULAR_MIN_RATINGS
) -> DataFrame:
    """Return the top ``n`` movies by Bayesian average rating.

    The prior is ``prior_ratings`` votes at the global mean, so the scores of movies with few
    ratings shrink toward that mean instead of being excluded by a threshold.
    """
    projected = movies.select("movie_id", "title", *_RATING_COLUMNS)
    rated_movies = with_exchange_reuse(
        projected.filter(is_rated() & (F.col("rating_count") > 0))
    )
    global_mean = rated_movies.select(
        F.sum(to_decimal("rating_score")).cast("double") / F.count("*")
    ).scalar()
    votes = F.col("rating_count").cast("double")
    weighted_score = (votes * F.col("rating_score") + prior_ratings * global_mean) / (
        votes + prior_ratings
    )
    scored_movies = rated_movies.withColumn("weighted_score", weighted_score)
    return top_n(scored_movies, [F.desc("weighted_score"), "movie_id"], n)


def rank_movies(movies: DataFrame) -> DataFrame:
    """Rank every movie overall and within its decade. Ties share a rank and leave gaps.

    ``decade_percentile`` is the fraction of the decade's movies with the same or a worse rank.
    Ranks are computed per distinct (score, rating count) pair and joined back to the movies.
    """
    movie_ratings = materialise(movies.select("movie_id", decade(), *_RATING_COLUMNS))
    keys = ["decade", *_RATING_COLUMNS]
    # A null decade marks the catalogue-wide grouping set.
    frequencies = (
        movie_ratings.groupBy(*keys)
        .count()
        .groupingSets([keys, _RATING_COLUMNS], *keys)
        .agg(F.sum("count").alias("ties"))
    )
    cumulative_counts = SlicedWindow.of(
        frequencies, ["decade"], [F.desc(name) for name in _RATING_COLUMNS]
    ).accumulate(
        sums_before={"better": F.col("ties")}, group_sums={"total": F.col("ties")}
    )
    overall_better_count = F.max(F.when(F.col("decade").isNull(), F.col("better")))
    ranks = cumulative_counts.rows.select(
        *keys,
        (overall_better_count.over(Window.partitionBy(*_RATING_COLUMNS)) + 1).alias(
            "overall_rank"
        ),
        (F.col("better") + 1).alias("decade_rank"),
        ((F.col("total") - F.col("better")) / F.col("total")).alias(
            "decade_percentile"
        ),
    )
    return join_lookup(movie_ratings, ranks, keys, spread=["movie_id"]).select(
        "movie_id", "decade", "overall_rank", "decade_rank", "decade_percentile"
    )

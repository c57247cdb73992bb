"""Catalogue trends by year and decade."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.numbers import to_decimal, rounded_quotient, rounded_ratio
from reeltally.functions.text import DEFAULT_TAG_PARSER
from reeltally.operators import distribution
from reeltally.plans.catalogue import (
    NUMERIC_TYPES,
    POPULAR_MIN_RATINGS,
    SCORE_RANGE,
    decade,
    is_rated,
    rated_score,
)
from reeltally.sources.scratch import materialise, with_exchange_reuse

# Queries the cleaned movies view. The unpartitioned window covers one row per year, 151 at most.
YEARLY_TREND_SQL = """
    WITH years AS (
        SELECT year,
               count(*) AS movie_count,
               count_if(rating_score > 0) AS rated_count,
               sum(rating_score) AS score_sum
        FROM movies
        GROUP BY year
    )
    SELECT year,
           movie_count,
           movie_count - rated_count AS unrated_count,
           score_sum / movie_count AS avg_rating,
           try_divide(score_sum, rated_count) AS avg_rated,
           try_divide(sum(score_sum) OVER recent, sum(rated_count) OVER recent) AS avg_rated_5y
    FROM years
    WINDOW recent AS (ORDER BY year RANGE BETWEEN 4 PRECEDING AND CURRENT ROW)
"""


def per_decade(movies: DataFrame) -> DataFrame:
    """Return the movie count, mean score and mean rating count per decade, earliest first."""
    movie_count = F.count("*")
    total_ratings = F.sum(F.col("rating_count").cast("decimal(19,0)"))
    return (
        movies.groupBy(decade())
        .agg(
            movie_count.alias("movie_count"),
            rounded_ratio(F.sum(to_decimal("rating_score")), movie_count).alias(
                "avg_rating"
            ),
            rounded_quotient(total_ratings, movie_count).alias("avg_rating_count"),
        )
        .orderBy("decade")
    )


def build_score_histogram(movies: DataFrame) -> DataFrame:
    """Count movies per decade and score ``band``, including empty bands.

    Scores are rounded up, so band 0 contains only unrated movies.
    """
    bands = range(SCORE_RANGE[0], SCORE_RANGE[1] + 1)
    band_counts = F.array(*(F.count_if(F.col("band") == band) for band in bands))
    decade_window = Window.partitionBy("decade")
    total = F.sum("movie_count")
    return (
        movies.select(decade(), F.ceil("rating_score").alias("band"))
        .groupBy("decade")
        .agg(band_counts.alias("counts"))
        .select("decade", F.posexplode("counts").alias("band", "movie_count"))
        .withColumn(
            "cumulative_share",
            total.over(decade_window.orderBy("band")) / total.over(decade_window),
        )
    )


def summarise_by_country(movies: DataFrame) -> DataFrame:
    """Return movie and co-production counts, mean score and decade share per country and decade."""
    # Append a null country to every movie to get the decade totals from the same aggregation.
    country_stats = with_exchange_reuse(
        movies.withColumn(
            "countries", F.coalesce(DEFAULT_TAG_PARSER.distinct("countries"), F.array())
        )
        .withColumn("country", F.explode(F.array_append("countries", None)))
        .groupBy("country", decade())
        .agg(
            F.count("*").alias("movie_count"),
            F.count_if(F.size("countries") > 1).alias("coproductions"),
            F.avg(rated_score()).alias("avg_rated"),
        )
    )
    decade_totals = country_stats.filter(F.col("country").isNull()).select(
        "decade", F.col("movie_count").alias("decade_movies")
    )
    decade_share = F.col("movie_count") / F.col("decade_movies")
    return (
        country_stats.filter(F.col("country").isNotNull())
        .join(F.broadcast(decade_totals), "decade")
        .select(*country_stats.columns, decade_share.alias("decade_share"))
    )


def compute_rating_concentration(
    movies: DataFrame, min_ratings: int = POPULAR_MIN_RATINGS
) -> DataFrame:
    """Measure the concentration of rating counts per decade, treating negative counts as 0.

    Returns the shares of ratings for popular movies and for the top 1%, and the Gini coefficient.
    """
    rating_counts = movies.select(
        decade(), F.greatest("rating_count", F.lit(0)).alias("ratings")
    )
    weighted_count = distribution.weighted_value()
    popular_ratings = F.when(F.col("value") >= min_ratings, weighted_count).otherwise(
        0.0
    )
    total_ratings = F.sum(F.col("value").cast("decimal(19,0)") * F.col("ties"))
    return (
        distribution.build_cumulative_frequencies(rating_counts, ["decade"], "ratings")
        .groupBy("decade")
        .agg(
            F.sum("ties").alias("movie_count"),
            total_ratings.try_cast("bigint").alias("total_rating_count"),
            F.try_divide(F.sum(popular_ratings), F.sum(weighted_count)).alias(
                "popular_share"
            ),
            distribution.top_share(1).alias("top_percent_share"),
            distribution.gini().alias("gini"),
        )
    )


def compute_field_correlations(movies: DataFrame) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations of numeric fields for rated movies."""
    rated_movies = materialise(
        movies.filter(is_rated()).select("movie_id", *NUMERIC_TYPES)
    )
    correlations = distribution.compute_correlations(
        rated_movies, "movie_id", list(NUMERIC_TYPES)
    )
    return correlations.withColumnRenamed("row_count", "movie_count")

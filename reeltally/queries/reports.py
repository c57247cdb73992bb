"""Reports on the cleaned catalogue. A popular movie has at least 1,000 ratings."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.plans import catalogue, directors, genres, matching, rankings, trends
from reeltally.queries.inputs import read_cleaned_movies
from reeltally.sources.tables import read_table


def genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie count, mean score and total ratings per genre."""
    return genres.statistics(read_cleaned_movies(spark, data_dir))


def top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated popular movies."""
    return rankings.best_overall(read_cleaned_movies(spark, data_dir))


def decade_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie count, mean score and mean rating count per decade."""
    return trends.per_decade(read_cleaned_movies(spark, data_dir))


def decade_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-rated popular movies per decade."""
    return rankings.best_per_decade(read_cleaned_movies(spark, data_dir))


def above_decade_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten popular movies with the largest margin over their decade's mean score."""
    return rankings.best_margins(read_cleaned_movies(spark, data_dir))


def genre_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-rated popular movies per genre."""
    return rankings.get_top_per_genre(read_cleaned_movies(spark, data_dir))


def weighted_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 movies, shrinking scores with few ratings toward the global mean."""
    return rankings.get_top_by_weighted_rating(read_cleaned_movies(spark, data_dir))


def movie_decade_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every movie within its decade and across the whole catalogue."""
    return rankings.rank_movies(read_cleaned_movies(spark, data_dir))


def genre_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare benchmark query results under strict and lenient null and whitespace handling."""
    valid_df = catalogue.BENCHMARK_RULES.valid_rows(
        read_table(spark, data_dir, "movie_rows")
    )
    return genres.compare_parsing_rules(valid_df)


def genre_decade_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by genre and decade, with subtotals that count multi-genre movies once."""
    return genres.compute_decade_totals(read_cleaned_movies(spark, data_dir))


def above_peer_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each popular movie with rated movies of the same genre and decade."""
    return genres.compare_with_peers(read_cleaned_movies(spark, data_dir))


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which genres co-occur more often than by chance, and how those movies score."""
    return genres.compute_cooccurrence(read_cleaned_movies(spark, data_dir))


def genre_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten summary words that best characterise each genre."""
    return genres.get_top_words(read_cleaned_movies(spark, data_dir))


def approx_genre_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each genre's distinct director count, per decade and cumulatively."""
    return genres.estimate_distinct_directors(read_cleaned_movies(spark, data_dir))


def yearly_trend_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the yearly trend SQL on the ``movies`` view, treating unrated movies separately."""
    return catalogue.run_movies_sql(
        read_cleaned_movies(spark, data_dir), trends.YEARLY_TREND_SQL
    )


def decade_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a score histogram per decade, with a separate bucket for unrated movies."""
    return trends.build_score_histogram(read_cleaned_movies(spark, data_dir))


def country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise movie counts, co-productions and scores by country and decade."""
    return trends.summarise_by_country(read_cleaned_movies(spark, data_dir))


def rating_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each decade's ratings are among its most-rated movies."""
    return trends.compute_rating_concentration(read_cleaned_movies(spark, data_dir))


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute linear and rank correlations of year, score, ratings and saves for rated movies."""
    return trends.compute_field_correlations(read_cleaned_movies(spark, data_dir))


def director_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each director's movie count, active years, ratings and best movie."""
    return directors.summarise_filmographies(read_cleaned_movies(spark, data_dir))


def director_career_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each director's rated movies with their earlier work, in chronological order."""
    return directors.compute_career_trends(read_cleaned_movies(spark, data_dir))


def director_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank directors by PageRank in the co-director graph."""
    return directors.compute_director_pagerank(read_cleaned_movies(spark, data_dir))


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five movies most similar to each popular movie by genre, country and director."""
    return matching.find_similar_movies(read_cleaned_movies(spark, data_dir))

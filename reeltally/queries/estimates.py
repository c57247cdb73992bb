"""Queries that fit models to the cleaned catalogue."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.models import director_effects, main_genre, scores, segments, topics
from reeltally.queries.inputs import read_cleaned_movies
from reeltally.sources.scratch import new_scratch_location
from reeltally.sources.versions import publish_table


def score_imputation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a predicted score for every movie and print the RMSE on held-out movies."""
    imputed = scores.impute(read_cleaned_movies(spark, data_dir))
    predictions = publish_table(
        imputed, output or new_scratch_location(spark, "scores")
    )
    scores.held_out_rmse(predictions).show()
    return predictions


def genre_imputation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a genre predicted from each movie's summary and print the held-out accuracy."""
    imputed = main_genre.impute(read_cleaned_movies(spark, data_dir))
    predictions = publish_table(
        imputed, output or new_scratch_location(spark, "genres")
    )
    main_genre.held_out_accuracy(predictions).show()
    return predictions


def director_decade_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate director ratings adjusted for decade effects."""
    return director_effects.adjusted_ratings(read_cleaned_movies(spark, data_dir))


def movie_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the catalogue into eight segments by age, score and popularity."""
    return segments.assign(read_cleaned_movies(spark, data_dir))


def summary_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from movie summaries and report each topic's share by decade."""
    return topics.by_decade(read_cleaned_movies(spark, data_dir))

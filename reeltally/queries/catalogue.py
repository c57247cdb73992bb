"""Queries that build and update the cleaned catalogue."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.jobs import genre_refresh
from reeltally.jobs.catalogue_store import CatalogueStore
from reeltally.operators.sampling import stratified_sample
from reeltally.operators.tags import find_spelling_variants, build_tag_table
from reeltally.plans import catalogue, matching, updates
from reeltally.queries.inputs import read_cleaned_movies
from reeltally.sources.scratch import new_scratch_location
from reeltally.sources.tables import read_table
from reeltally.sources.versions import publish_table


def clean_movies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the analysis-ready table: typed, range-checked, null-filled and deduplicated."""
    movies = read_cleaned_movies(spark, data_dir)
    return publish_table(movies, output or new_scratch_location(spark, "movies"))


def clean_movies_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check required fields, fill in placeholders and deduplicate movies, without range checks."""
    return catalogue.clean(
        read_table(spark, data_dir, "movie_rows"), catalogue.LIGHT_RULES
    )


def dedup_most_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate movies, keeping the raw row with the most ratings instead of the first."""
    return catalogue.deduplicate_by_rating_count(
        read_table(spark, data_dir, "movie_rows")
    )


def movie_tag_bridge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish genres, countries and directors as a bridge table with one row per movie and tag."""
    tags = build_tag_table(
        read_cleaned_movies(spark, data_dir), "movie_id", catalogue.LIST_FIELDS
    )
    return publish_table(tags, output or new_scratch_location(spark, "tags"))


def tag_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List tag spelling variants, which split the statistics of a genre, country or director."""
    return find_spelling_variants(
        read_cleaned_movies(spark, data_dir), catalogue.LIST_FIELDS
    )


def relisted_movie_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group movies listed under multiple ids by transitively matching their titles."""
    return matching.group_duplicate_listings(read_cleaned_movies(spark, data_dir))


def stratified_movie_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 10% sample stratified by decade, with sampling weights."""
    movies = read_cleaned_movies(spark, data_dir)
    projected = movies.select("movie_id", catalogue.decade(), "title", "rating_score")
    return stratified_sample(projected, ["decade"], "movie_id", percent=10)


def movie_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the cleaned catalogue, upsert the fetched updates and return the merged result."""
    store = CatalogueStore(spark, output or new_scratch_location(spark, "catalogue"))
    store.initialise(read_cleaned_movies(spark, data_dir))
    store.merge(read_table(spark, data_dir, "movie_updates"))
    return store.movies().drop("original_title", "countries", "directors", "summary")


def movie_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each movie's score from its updates."""
    return updates.build_score_history(read_table(spark, data_dir, "movie_updates"))


def movie_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each field changes between a movie's consecutive updates."""
    return updates.count_field_changes(read_table(spark, data_dir, "movie_updates"))


def genre_stats_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a month-end snapshot of genre statistics for each month with movie updates."""
    return genre_refresh.run(
        read_cleaned_movies(spark, data_dir),
        read_table(spark, data_dir, "movie_updates"),
        output or new_scratch_location(spark, "genre-months"),
    )

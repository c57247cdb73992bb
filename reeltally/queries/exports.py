"""Jobs that process the catalogue's CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.jobs import analysis, cleaning, csv_profile, genre_benchmark
from reeltally.operators.cleaning import cast_numeric_fields
from reeltally.plans import exports
from reeltally.plans.catalogue import NUMERIC_TYPES
from reeltally.queries.inputs import read_cleaned_movies, read_export_files
from reeltally.sources.quoted_csv import publish_csv
from reeltally.sources.scratch import new_scratch_location
from reeltally.sources.tables import MOVIE_FIELDS, table_path


def movie_cleaning_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile and lightly clean exports; report row counts, missing values and numeric stats."""
    source_path = table_path(data_dir, "movie_files")
    return cleaning.run(
        spark, source_path, output or new_scratch_location(spark, "cleaning")
    )


def movie_analysis_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the exports once, write the five standard reports and return their summary."""
    source_path = table_path(data_dir, "movie_files")
    return analysis.run(
        spark, source_path, output or new_scratch_location(spark, "analysis")
    )


def genre_benchmark_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark the per-genre count and mean score on the exports and print the result record."""
    return genre_benchmark.run(spark, table_path(data_dir, "movie_files")).genres


def csv_profile_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile all columns found in the exports: types, missing values and numeric statistics."""
    source_path = table_path(data_dir, "movie_files")
    return csv_profile.run(
        spark, source_path, output or new_scratch_location(spark, "profile")
    )


def movie_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the exports into a raw table that retains every record and its lineage."""
    files = read_export_files(spark, data_dir)
    return exports.load(files, output or new_scratch_location(spark, "raw-movies"))


def movie_csv_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export's header and record structure, and detect duplicate files."""
    return exports.audit_files(read_export_files(spark, data_dir))


def movie_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's schema and count invalid values that force numeric columns to string."""
    return exports.infer_column_types(read_export_files(spark, data_dir))


def movie_csv_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each export's missing-value rate with the baseline to detect faulty files."""
    return exports.profile_missing_by_file(
        exports.read_exports(spark, table_path(data_dir, "movie_files"))
    )


def movie_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the cleaned catalogue as CSV and read it back as downstream jobs would."""
    movies = read_cleaned_movies(spark, data_dir)
    export_dir = publish_csv(movies, output or new_scratch_location(spark, "export"))
    return cast_numeric_fields(
        exports.read_exports(spark, export_dir), NUMERIC_TYPES
    ).select(*MOVIE_FIELDS)

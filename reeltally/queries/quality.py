"""Data quality queries that profile the raw catalogue and report on the cleaning rules."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators import cleaning, profiling
from reeltally.plans.catalogue import ANALYSIS_RULES, LIGHT_RULES, NUMERIC_TYPES, clean
from reeltally.queries.inputs import read_raw_fields
from reeltally.sources.scratch import materialise, new_scratch_location
from reeltally.sources.tables import read_table
from reeltally.sources.versions import publish_table


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and blank values of every raw field."""
    return profiling.profile_missing_values(read_raw_fields(spark, data_dir))


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which fields are missing together, to help choose between dropping and imputing."""
    return profiling.count_missing_patterns(
        read_table(spark, data_dir, "movie_rows").drop("row_no")
    )


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values of every raw field."""
    return profiling.estimate_cardinalities(read_raw_fields(spark, data_dir))


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every raw field from all its values."""
    return profiling.infer_types(read_raw_fields(spark, data_dir))


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw values of numeric fields that a cast would silently turn into null."""
    raw_df = read_table(spark, data_dir, "movie_rows")
    return profiling.find_cast_failures(raw_df, NUMERIC_TYPES, "row_no")


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate movie ids and the fields with conflicting values."""
    raw_df = read_table(spark, data_dir, "movie_rows")
    return profiling.find_duplicate_conflicts(raw_df, "movie_id", "row_no")


def clean_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows each analysis cleaning rule removes."""
    return cleaning.build_rule_report(
        read_table(spark, data_dir, "movie_rows"), ANALYSIS_RULES
    )


def rejected_movie_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine rows rejected by the analysis rules, with all columns and the rejection reason."""
    raw_df = read_table(spark, data_dir, "movie_rows")
    rejected_df = cleaning.find_rejected_rows(raw_df, ANALYSIS_RULES, "row_no")
    quarantine_df = publish_table(
        rejected_df, output or new_scratch_location(spark, "quarantine")
    )
    return quarantine_df.select("row_no", "movie_id", "title", "reason", "kept_row_no")


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the four numeric fields after light cleaning, with exact quartiles."""
    df = clean(read_table(spark, data_dir, "movie_rows"), LIGHT_RULES).select(
        *NUMERIC_TYPES
    )
    return profiling.describe_with_quartiles(materialise(df), df.columns)

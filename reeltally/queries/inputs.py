"""Input readers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.plans import catalogue
from reeltally.sources.files import read_whole_files
from reeltally.sources.tables import read_table, read_table_as_stored, table_path


def read_cleaned_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean ``movie_rows`` for analysis. Columns that a query does not need are pruned."""
    return catalogue.clean(read_table(spark, data_dir, "movie_rows"))


def read_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``movie_rows`` with its stored schema and drop the row number."""
    return read_table_as_stored(spark, data_dir, "movie_rows").drop("row_no")


def read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalogue's CSV exports, one whole file per row."""
    return read_whole_files(spark, table_path(data_dir, "movie_files"))


def read_tests_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the ``load_tests`` and ``load_requests`` tables."""
    return read_table(spark, data_dir, "load_tests"), read_table(
        spark, data_dir, "load_requests"
    )

"""Word count queries over plain text."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.jobs import word_count as word_count_job
from reeltally.plans import words
from reeltally.sources.scratch import new_scratch_location
from reeltally.sources.tables import read_table, table_path


def word_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count every space-separated word and publish all counts."""
    input_path = table_path(data_dir, "text_lines")
    return word_count_job.run(
        spark, input_path, output or new_scratch_location(spark, "words")
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent words (0.1% threshold) without counting every distinct word."""
    return words.find_frequent_words(read_table(spark, data_dir, "text_lines"))

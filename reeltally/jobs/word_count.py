"""Count word frequencies in text files."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.plans import words
from reeltally.sources.files import read_lines
from reeltally.sources.versions import publish_table


def run(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Count the words in ``source``, publish the counts to ``output`` and return them."""
    return publish_table(words.counts(read_lines(spark, source)), output)

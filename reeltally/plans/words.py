"""Tokenisation and word counts for plain text lines.

Lines are split on single spaces. Punctuation and case are preserved, and consecutive, leading or
trailing spaces produce empty words.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.text import split_on_spaces
from reeltally.operators.sketches import find_frequent_items


def explode_words(lines: DataFrame) -> DataFrame:
    """Explode each ``line_text`` into one row per ``word``."""
    return lines.withColumn("word", F.explode(split_on_spaces("line_text")))


def counts(lines: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each word, including the empty string."""
    return explode_words(lines).groupBy("word").agg(F.count("*").alias("occurrences"))


def find_frequent_words(lines: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Find words making up ``min_support`` or more of non-empty words, with estimated counts."""
    words = explode_words(lines).filter(F.col("word") != "")
    return find_frequent_items(words, "word", min_support).toDF(
        "word", "occurrences_estimate"
    )

"""Streaming word count over text lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.plans.words import explode_words
from reeltally.sources.batch_table import BatchTable
from reeltally.streaming.job import StreamJob, store_changes


class WordCounts(StreamJob):
    """Maintains each word's running count and the line number of its first occurrence.

    The state store holds the counts, and each batch appends those that changed. Counts increase
    monotonically, so a word's maximum stored count is its current one.
    """

    table = "text_lines"
    stateful = True

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self.counts = BatchTable(
            spark,
            f"{location}/counts",
            "word string, occurrences bigint, first_line_no bigint",
            lambda df: df.groupBy("word").agg(
                F.max("occurrences").alias("occurrences"),
                F.min("first_line_no").alias("first_line_no"),
            ),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            explode_words(stream_df)
            .groupBy("word")
            .agg(
                F.count("*").alias("occurrences"),
                F.min("line_no").alias("first_line_no"),
            )
        )

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        store_changes(self.counts, batch_df, batch_no)

    def result(self) -> DataFrame:
        return self.counts.read()

"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
from collections import Counter

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from reeltally.sources.scratch import materialise
from reeltally.sources.tables import table_path

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "id row key size count score copies draw class_id group identity prediction a.b".split()


def words(rng: random.Random, count: int) -> list[str]:
    """Generate random six-letter words that are unlikely to repeat."""
    return ["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(count)]


def generate_prose(rng: random.Random, count: int) -> str:
    """Generate a text of ``count`` space-separated random words."""
    return " ".join(words(rng, count))


def split_ascii_words(text: str | None) -> list[str]:
    """Tokenise text on ASCII whitespace, lowercasing only A-Z."""
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def table(spark, rows, schema):
    """Materialise null-padded rows in three files, adding all ``CONFLICTING_COLUMN_NAMES``."""
    num_columns = schema.count(", ") + 1
    padded_rows = [(*row, *[None] * (num_columns - len(row))) for row in rows]
    df = spark.createDataFrame(spark.sparkContext.parallelize(padded_rows, 3), schema)
    return materialise(
        df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))
    )


def make_documents_df(spark, rows):
    """Build a documents DataFrame using ``table`` and ``DOCUMENT_SCHEMA``."""
    return table(spark, rows, DOCUMENT_SCHEMA)


def max_task_share(df) -> float:
    """Return the largest fraction of rows produced by a single task in the final stage."""
    rows_per_task = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(rows_per_task.values()) / rows_per_task.total()


def read_sample_rows(data_dir, name) -> list[dict]:
    """Read the rows of a sample table as dictionaries."""
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def query_sample_table(data_dir, name, sql) -> list[tuple]:
    """Run SQL against one sample table in DuckDB and return the sorted rows."""
    with duckdb.connect() as connection:
        connection.register(name, pq.read_table(table_path(data_dir, name)))
        return sorted(connection.sql(sql).fetchall())

"""Column expressions shared by the document operators.

A document table has an integer ``doc_id`` column, a ``text`` column and any additional columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.columns import ColumnOrName


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def select_binary_text(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, with ``text`` cast to non-null binary."""
    return docs_df.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))


def valid_text() -> Column:
    """Return ``text`` with malformed UTF-8 replaced by U+FFFD, treating null as empty."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def select_unicode_text(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, with ``text`` as a non-null string that Python can decode."""
    return docs_df.select(F.col("doc_id").cast("long"), valid_text().alias("text"))


def hash_to_uniform(*columns: ColumnOrName) -> Column:
    """Hash the columns to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(2**52)

"""Explode and aggregate the tags of a multi-valued text column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.text import DEFAULT_TAG_PARSER, TagParser, strip_white_space


def explode_tags(
    rows: DataFrame, source: str, tag: str, tags: TagParser = DEFAULT_TAG_PARSER
) -> DataFrame:
    """Return one row per input row and distinct tag, dropping rows without tags."""
    return rows.withColumn(tag, F.explode(tags.distinct(source)))


def explode_mentions(
    rows: DataFrame, source: str, tag: str, tags: TagParser = DEFAULT_TAG_PARSER
) -> DataFrame:
    """Return one row per tag occurrence, including duplicates.

    ``first_mention`` is true once per input row and tag. Counting it gives a tag's distinct row
    count without the extra shuffle of ``count_distinct``.
    """
    return (
        rows.withColumn("_mentions", tags.mentions(source))
        .select("*", F.posexplode_outer("_mentions").alias("_index", tag))
        .filter(F.col(tag).isNotNull())
        .withColumn(
            "first_mention", F.array_position("_mentions", F.col(tag)) > F.col("_index")
        )
        .drop("_mentions", "_index")
    )


def build_tag_table(
    rows: DataFrame,
    key: str,
    sources: Sequence[str],
    tags: TagParser = DEFAULT_TAG_PARSER,
) -> DataFrame:
    """Normalise list columns to one row per key, ``field`` and distinct ``tag``.

    ``first_position`` is 1-based and counts all list elements, including those that are not tags.
    """
    return (
        rows.unpivot(key, list(sources), "field", "text")
        .select(key, "field", F.posexplode(tags.pieces("text")).alias("index", "tag"))
        .filter(tags.is_tag(F.col("tag")))
        .groupBy(key, "field", "tag")
        .agg(
            (F.min("index") + 1).alias("first_position"),
            F.count("*").cast("int").alias("mentions"),
        )
    )


def find_spelling_variants(
    rows: DataFrame, sources: Sequence[str], tags: TagParser = DEFAULT_TAG_PARSER
) -> DataFrame:
    """Find tags that differ from a more frequent one only in case, outer whitespace or Unicode form.

    Each row has the variant's ``field`` and ``uses``, plus the most frequent spelling
    (``usual_tag``) and its count (``usual_uses``).
    """
    # This collation treats composed and decomposed characters as equal, but is accent-sensitive.
    normalised_tag = F.collate(strip_white_space(F.col("tag")), "UNICODE_CI")
    window = Window.partitionBy("field", normalised_tag).orderBy(F.desc("uses"), "tag")
    return (
        explode_tags(
            rows.unpivot([], list(sources), "field", "text"), "text", "tag", tags
        )
        .groupBy("field", "tag")
        .agg(F.count("*").alias("uses"))
        .withColumns(
            {f"usual_{name}": F.first(name).over(window) for name in ("tag", "uses")}
        )
        .filter(F.col("tag") != F.col("usual_tag"))
    )

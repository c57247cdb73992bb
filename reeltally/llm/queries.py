"""The corpus operators as named queries, each a function of ``(spark, data_dir)``.

The data directory contains these Parquet tables: ``documents`` (doc_id, text, lang, source),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings``
(vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.llm import language_id, nearest_neighbours, ngram_counting, perplexity
from reeltally.llm.decontamination import flag_leaks
from reeltally.llm.documents import text_bytes
from reeltally.llm.mixing import plan_mix
from reeltally.llm.near_duplicates import find_duplicate_classes
from reeltally.llm.repeated_spans import remove_repeated_spans
from reeltally.llm.sharding import assign_shards, shard_for_key
from reeltally.llm.token_counts import MergeTable, count_tokens
from reeltally.llm.web_archive import WebArchive
from reeltally.operators.ordered import with_global_row_number
from reeltally.sources.scratch import new_scratch_location
from reeltally.sources.sizing import repartition_for_parallelism
from reeltally.sources.tables import read_table_as_stored

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
SHARD_WEIGHTS = (1.0,) * 8
TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents for text processing, repartitioning if there are too few files per core."""
    return repartition_for_parallelism(
        read_table_as_stored(spark, data_dir, "documents"), "doc_id"
    )


def source_weights(docs: DataFrame) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``SOURCE_WEIGHTS``; the null source sorts last."""
    sources = docs.select(
        "source", F.col("source").isNull().alias("is_unnamed")
    ).distinct()
    weight_index = (F.col("position") - 1) % len(SOURCE_WEIGHTS)
    weight = F.lit(list(SOURCE_WEIGHTS))[weight_index].alias("weight")
    return with_global_row_number(sources, ["is_unnamed", "source"]).select(
        "source", weight
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix of up to three epochs."""
    weights = source_weights(read_table_as_stored(spark, data_dir, "documents"))
    plan = plan_mix(read_texts(spark, data_dir), weights)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of 200+ bytes; return per-document stats and a cleaned-text digest."""
    cleaned = remove_repeated_spans(read_texts(spark, data_dir), min_bytes=200)
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six sevenths of the corpus."""
    docs = read_texts(spark, data_dir)
    held_out = _is_held_out(7)
    model = ngram_counting.train(docs.filter(~held_out), order=3)
    return perplexity.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the corpus from training."""
    docs = read_texts(spark, data_dir)
    held_out = _is_held_out(4)
    predictions = language_id.identify_languages(
        docs, language_id.train(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to near-duplicate classes, flagging all but each class's first member."""
    classes = find_duplicate_classes(read_texts(spark, data_dir))
    return classes.withColumn("is_duplicate", F.col("doc_id") != F.col("class_id"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains an exact or edited copy of a benchmark item."""
    benchmark = read_table_as_stored(spark, data_dir, "benchmark")
    return flag_leaks(read_texts(spark, data_dir), benchmark)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's assignment among eight shards, and its shard after adding a ninth."""
    docs = read_table_as_stored(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes()).cast("long") + 1).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    rebalanced_shard = shard_for_key("doc_id", [*SHARD_WEIGHTS, 1.0])
    return assign_shards(docs, SHARD_WEIGHTS).withColumn(
        "grown_shard", rebalanced_shard
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document and flag those that exceed ``CONTEXT_TOKENS``."""
    counts = count_tokens(
        read_texts(spark, data_dir), MergeTable.load(TOKENIZER, tokenizer_dir)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def archive_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive all pages, read each back via the capture index, and return its record metadata."""
    pages = read_table_as_stored(spark, data_dir, "pages")
    location = output or new_scratch_location(spark, "web-archive")
    records = WebArchive.write(
        repartition_for_parallelism(pages, "page_id"), location
    ).read_pages(pages)
    payload_bytes = F.length("payload").cast("long").alias("payload_bytes")
    return records.select(
        "page_id", payload_bytes, "payload_digest", "record_type", "refers_to"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each whose id is divisible by 50."""
    vectors = read_table_as_stored(spark, data_dir, "embeddings")
    index = nearest_neighbours.build_index(vectors, k=5)
    return nearest_neighbours.search(
        index, vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def _is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the held-out fold of a ``num_folds``-way split."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(2)

"""Impute the main genre from the summary for movies that have no genre."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.text import DEFAULT_TAG_PARSER, split_on_spaces, terms
from reeltally.models.holdout import TEST, TRAIN, has_role, assign_role
from reeltally.operators.skew import join_lookup
from reeltally.sources.scratch import Workspace, materialise
from reeltally.tasks import ship_library

# Dirichlet smoothing: pseudo-counts added to each genre, in proportion to corpus term frequencies.
_BLENDED_OCCURRENCES = 5000
# Fixed-point scale for summing lifts, so that identical summaries get exactly equal sums.
_PRECISION = 2**20
# Target size of the bucket each task scores. A movie's size is its terms plus a fixed overhead.
_BUNDLE_BYTES = 32 * 2**20
_MOVIE_BYTES = 16
# Approximate number of lifts and sums that a task processes per chunk.
_NUMBERS_AT_ONCE = 2**16


def impute(movies: DataFrame) -> DataFrame:
    """Return every movie with its ``role``, its first ``genre`` and a ``predicted_genre``.

    The model is naive Bayes over the distinct terms of each full summary, with Dirichlet smoothing
    (Zhai and Lafferty, 2001), fitted on the training set only. It is stored as a table with one row
    per term, listing the genres it occurs in, so neither terms nor genres need to be capped.
    Summaries with no in-vocabulary terms fall back to the most frequent genre.
    """
    spark = movies.sparkSession
    genre = DEFAULT_TAG_PARSER.first("genres")
    with Workspace(spark, "genre-model") as workspace:
        examples = workspace.save(
            movies.select(
                "movie_id",
                assign_role(genre.isNotNull(), "unlabelled"),
                genre.alias("genre"),
                # Terms never contain spaces, and a string is smaller to shuffle than an array.
                F.array_join(F.array_distinct(terms("summary")), " ").alias("terms"),
            ),
            compression="zstd",
        )
        train = examples.filter(has_role(TRAIN))
        counts = workspace.save(
            _mentions(train, "genre").groupBy("genre", "term").count()
        )
        genres = workspace.save(_compute_genre_params(train, counts))
        scored = workspace.save(
            _predict_labels(
                workspace,
                examples,
                workspace.save(_compute_term_lifts(counts, genres)),
                genres,
            )
        )
        genre_names = genres.select("label", F.col("genre").alias("predicted_genre"))
        predictions = join_lookup(
            scored, genre_names, ["label"], spread=["movie_id"], how="left"
        )
        fallback_genre = _most_frequent_genre(examples)
        predicted_genre = F.coalesce("predicted_genre", fallback_genre).alias(
            "predicted_genre"
        )
        return materialise(
            predictions.select("movie_id", "role", "genre", predicted_genre)
        )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the test accuracy of the model and of a majority-class baseline."""
    baseline_genre = _most_frequent_genre(predictions)
    matches = predictions.filter(has_role(TEST)).select(
        (F.col("genre") == F.col("predicted_genre")).alias("model_accuracy"),
        (F.col("genre") == baseline_genre).alias("commonest_genre_accuracy"),
    )
    return matches.select(
        F.count("*").alias("test_movies"),
        *(F.avg(F.col(name).cast("int")).alias(name) for name in matches.columns),
    )


def _most_frequent_genre(examples: DataFrame) -> Column:
    counts = examples.filter(has_role(TRAIN)).groupBy("genre").count()
    return counts.orderBy(F.desc("count"), "genre").limit(1).select("genre").scalar()


def _mentions(examples: DataFrame, by: str) -> DataFrame:
    with_terms = examples.filter(F.col("terms") != "")
    return with_terms.select(by, F.explode(split_on_spaces("terms")).alias("term"))


def _compute_genre_params(train: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute each genre's log ``prior``, ``dilution`` (penalty per known term) and ``label``.

    Labels are zero-based indices ordered by genre name.
    """
    genre_totals = counts.groupBy("genre").agg(F.sum("count").alias("occurrences"))
    return genre_totals.join(train.groupBy("genre").count(), "genre").select(
        "genre",
        "occurrences",
        (F.row_number().over(Window.orderBy("genre")) - 1).alias("label"),
        F.log("count").alias("prior"),
        F.log1p(F.col("occurrences") / _BLENDED_OCCURRENCES).alias("dilution"),
    )


def _compute_term_lifts(counts: DataFrame, genres: DataFrame) -> DataFrame:
    """Compute the log-likelihood gain over a zero count for each ``term`` and its ``labels``."""
    pseudo_count = _BLENDED_OCCURRENCES * F.col("total") / F.col("occurrences")

    def compute_lift(count):
        return (F.log1p(count / pseudo_count) * _PRECISION).cast("int")

    return (
        join_lookup(counts, genres.select("genre", "label"), ["genre"], spread=["term"])
        .groupBy("term")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "label"))).alias("uses"),
            F.sum("count").alias("total"),
        )
        .withColumn("occurrences", genres.select(F.sum("occurrences")).scalar())
        .withColumns(
            {
                "labels": F.col("uses.label"),
                "lifts": F.transform("uses.count", compute_lift),
            }
        )
        .select("term", "labels", "lifts")
    )


def _predict_labels(
    workspace: Workspace, examples: DataFrame, lifts: DataFrame, genres: DataFrame
) -> DataFrame:
    """Predict each movie's ``label`` from the genres that share at least one term with it.

    Common terms occur in nearly every genre, so joining individual movies to the model would
    produce a row per movie and genre. Instead, movies are hashed into buckets, each bucket looks up
    its distinct terms once, and the sums stay local to the scoring task.
    """
    ship_library(examples.sparkSession)
    total_bytes = (
        examples.select(F.sum(F.octet_length("terms") + _MOVIE_BYTES)).first()[0] or 0
    )
    num_buckets = 1 + total_bytes // _BUNDLE_BYTES
    bucketed = examples.withColumn(
        "bundle", F.pmod(F.hash("movie_id"), F.lit(num_buckets))
    )
    bucket_terms = workspace.save(
        _mentions(bucketed, "bundle").distinct(), compression="zstd"
    )
    bucket_lifts = bucket_terms.join(lifts.hint("merge"), "term")
    priors, penalties = map(
        np.array, genres.orderBy("label").select("prior", "dilution").toArrow().columns
    )

    def score_bucket(movies, model):
        labels = _argmax_labels(movies["terms"], model, priors, penalties)
        return movies.select(["movie_id", "role", "genre"]).append_column(
            "label", labels
        )

    def group_by_bucket(df):
        return df.repartitionById(num_buckets, "bundle").groupBy("bundle")

    cogrouped = group_by_bucket(bucketed).cogroup(group_by_bucket(bucket_lifts))
    return cogrouped.applyInArrow(
        score_bucket, "movie_id bigint, role string, genre string, label int"
    )


def _argmax_labels(
    texts: pa.ChunkedArray, model: pa.Table, priors: np.ndarray, penalties: np.ndarray
) -> pa.Array:
    """Return each text's top-scoring label (the lowest on ties), or null if no term is known."""
    tokens = pc.split_pattern(texts, " ")
    term_ids = pc.index_in(pc.list_flatten(tokens), value_set=model["term"])
    text_ids = pc.list_parent_indices(tokens).filter(term_ids.is_valid()).to_numpy()
    term_ids = term_ids.drop_null().to_numpy()
    if not len(term_ids):
        return pa.nulls(len(texts), pa.int32())
    labels, lifts = (
        pc.list_flatten(model[name]).to_numpy() for name in ("labels", "lifts")
    )
    list_lengths = pc.list_value_length(model["labels"]).to_numpy()
    list_ends = np.cumsum(list_lengths)

    offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
    num_known_terms = np.diff(offsets)
    cumulative_sizes = np.cumsum(
        np.bincount(text_ids, list_lengths[term_ids], len(texts)) + len(priors)
    )
    chunk_starts = np.unique(cumulative_sizes // _NUMBERS_AT_ONCE, return_index=True)[1]
    best_labels = np.empty(len(texts), np.int32)
    for start, stop in pairwise([*chunk_starts, len(texts)]):
        chunk = slice(offsets[start], offsets[stop])
        lengths = list_lengths[term_ids[chunk]]
        entries = np.repeat(
            list_ends[term_ids[chunk]] - np.cumsum(lengths), lengths
        ) + np.arange(lengths.sum())
        bins = (
            np.repeat((text_ids[chunk] - start) * len(priors), lengths)
            + labels[entries]
        )
        lift_sums = np.bincount(bins, lifts[entries], (stop - start) * len(priors))
        lift_sums = lift_sums.reshape(-1, len(priors))
        scores = (
            priors
            + lift_sums / _PRECISION
            - num_known_terms[start:stop, None] * penalties
        )
        # Lifts are strictly positive, so a zero sum means the genre has none of the text's terms.
        best_labels[start:stop] = np.where(lift_sums > 0, scores, -np.inf).argmax(
            axis=1
        )
    return pa.array(best_labels, mask=num_known_terms == 0)

"""Language identification using logistic regression on TF-IDF weighted character n-grams.

Spark computes document frequencies over all labelled texts and draws a bounded sample of them. A
single task trains online on that sample (see ``ftrl``), and the model is broadcast so inference
needs no shuffle. Model size depends only on the number of hashed features and languages.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.llm import arrays, storage
from reeltally.llm.documents import hash_to_uniform, valid_text
from reeltally.llm.ftrl import Ftrl, Vector, fit_temperature, softmax
from reeltally.sources import filesystem
from reeltally.tasks import Batches, map_batches, ship_library

UNDETERMINED = "und"

LONGEST_NGRAM = 3
_FEATURE_BITS = 18
# Index of the constant bias feature, which follows the hashed n-gram features.
_CONSTANT = 2**_FEATURE_BITS
_MULTIPLIER = np.uint32(0x9E3779B1)
# Chunk size, in characters, for hashing long texts.
_STRETCH = 2**20

# Every nth sampled row of each language is held out for calibration.
_CALIBRATE_EVERY = 5
_EPOCHS = 2


@dataclass(frozen=True)
class LanguageClassifier:
    """A trained language identification model.

    Attributes:
        languages: Class labels, in sorted order.
        idf: Inverse document frequency per feature; 0 for features not seen in any labelled text.
        weights: Weight matrix with one row per feature and one column per language; mostly zeros.
        temperature: Divisor applied to the logits so that scores are calibrated probabilities.
    """

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the model to a new file for reuse on unlabelled corpora."""
        storage.write_arrays(
            filesystem.require_new_location(spark, location), vars(self)
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Self:
        """Load a saved model."""
        fields = storage.read_arrays(filesystem.qualify_uri(spark, location))
        return cls(**fields | {"languages": fields["languages"].tolist()})


def train(
    docs_df: DataFrame, max_training_rows: int = 8_000, optimiser: Ftrl = Ftrl()
) -> LanguageClassifier:
    """Train a classifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    ``max_training_rows`` caps the number of full texts used to fit the weights and temperature. The
    sample is stratified by language, in proportion to the square root of each row count, so that
    rare languages are represented. ``doc_id`` is used only for sampling, and rows are not
    deduplicated. If there are no usable rows, the model has no languages.
    """
    labelled_df = docs_df.filter(F.col("lang").isNotNull()).select(
        hash_to_uniform("doc_id").alias("draw"),
        F.col("lang").cast("string"),
        valid_text().alias("text"),
    )
    valid_df = labelled_df.filter(_has_letter())
    idf = _compute_idf(valid_df)
    sample_df = _sample(
        valid_df, dict(labelled_df.groupBy("lang").count().collect()), max_training_rows
    )
    schema = "draw double, lang string, features array<int>, values array<float>"
    vectors_df = map_batches(sample_df, _vectorise, schema, idf)
    sorted_df = vectors_df.repartition(1).sortWithinPartitions("draw", "lang")
    schema = "language string, temperature double, weights binary"
    model_rows = map_batches(sorted_df, _fit, schema, optimiser).collect()
    if not model_rows:
        return LanguageClassifier([], idf, np.zeros((len(idf), 0)), 1.0)
    weights = np.column_stack(
        [np.frombuffer(row.weights, np.float32) for row in model_rows]
    )
    languages = [row.language for row in model_rows]
    return LanguageClassifier(languages, idf, weights, model_rows[0].temperature)


def identify_languages(docs_df: DataFrame, model: LanguageClassifier) -> DataFrame:
    """Return ``doc_id``, the most likely language ``lang_pred`` and its probability ``score``.

    The full text is the only model input, and ties go to the first language. Texts that are null or
    have no letters get ``UNDETERMINED`` and a score of 0, as do all texts if the model has no
    languages. Null ids and duplicate rows are preserved, and other columns are ignored.
    """
    prediction = _prediction_column(docs_df.sparkSession, model).alias("prediction")
    return docs_df.select("doc_id", prediction).select("doc_id", "prediction.*")


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageClassifier,
    min_score: float = 0.65,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep rows that ``identify_languages`` assigns to one of ``languages`` (default: any).

    The score must be at least ``min_score``. All columns are preserved. If the model has no
    languages and ``languages`` is None, only texts without letters are dropped.
    """
    if not model.languages and languages is None:
        return docs_df.filter(_has_letter())
    prediction = _prediction_column(docs_df.sparkSession, model).alias("prediction")
    is_allowed = F.col("prediction.lang_pred").isin(languages or model.languages)
    scored_df = docs_df.filter(_has_letter()).select(
        F.struct("*").alias("row"), prediction
    )
    return scored_df.filter(
        is_allowed & (F.col("prediction.score") >= min_score)
    ).select("row.*")


def ngram_counts(text: str) -> Vector:
    """Return the hashed character n-grams of the lowercased, space-padded text, with counts."""
    text = f" {text.lower()} "
    if len(text) <= _STRETCH:
        return np.unique(_hash_ngrams(text, 0), return_counts=True)
    chunk_features = (
        _hash_ngrams(text, start) for start in range(0, len(text), _STRETCH)
    )
    counts = sum(
        np.bincount(features, minlength=_CONSTANT) for features in chunk_features
    )
    return np.flatnonzero(counts), counts[counts > 0]


def _hash_ngrams(text: str, start: int) -> np.ndarray:
    """Return the feature indices of the n-grams that begin in the chunk at ``start``."""
    chunk = text[start : start + _STRETCH + LONGEST_NGRAM - 1]
    code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
    hashes = np.ones(len(code_points) + 1, np.uint32)
    features = []
    for i in range(LONGEST_NGRAM):
        hashes = (hashes[:-1] + code_points[i:]) * _MULTIPLIER
        features.append(hashes[:_STRETCH])
    return np.concatenate(features) >> (32 - _FEATURE_BITS)


def _tf_idf(text: str, idf: np.ndarray) -> Vector:
    """Return the L2-normalised sublinear TF-IDF vector, with the bias feature appended."""
    features, counts = ngram_counts(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    values /= math.sqrt(values @ values) or 1
    return np.append(features, _CONSTANT), np.append(values, np.float32(0.1))


def _logits(vectors: list[Vector], weights: np.ndarray) -> np.ndarray:
    rows = [values @ weights.take(features, axis=0) for features, values in vectors]
    return np.array(rows, float).reshape(len(vectors), weights.shape[1])


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _compute_idf(docs_df: DataFrame) -> np.ndarray:
    partial_counts_df = map_batches(
        docs_df.select("text"), _count_documents, "feature long, documents long"
    )
    features, counts = partial_counts_df.groupBy("feature").sum("documents").toArrow()
    doc_freq = np.zeros(_CONSTANT + 1)
    doc_freq[features.to_numpy()] = counts.to_numpy()
    idf = 1 + np.log((1 + doc_freq[_CONSTANT]) / (1 + doc_freq))
    return np.where(doc_freq > 0, idf, 0).astype(np.float32)


def _count_documents(batches: Batches) -> Batches:
    doc_freq = np.zeros(_CONSTANT + 1, np.int64)
    for batch in arrays.split_batches(batches):
        features = [ngram_counts(text)[0] for text in batch["text"].to_pylist()]
        doc_freq += np.bincount(np.concatenate(features), minlength=_CONSTANT + 1)
        doc_freq[_CONSTANT] += len(batch)
    features = np.flatnonzero(doc_freq)
    yield pa.record_batch({"feature": features, "documents": doc_freq[features]})


def _sample(
    docs_df: DataFrame, language_counts: dict[str, int], max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` rows, rescaling ``draw`` so its order interleaves languages."""
    rates = []
    budget = max_rows
    total_weight = sum(map(math.sqrt, language_counts.values()))
    # Quota that a rare language cannot fill is redistributed to the more common ones.
    for language, num_rows in sorted(
        language_counts.items(), key=lambda item: item[::-1]
    ):
        quota = min(num_rows, budget * math.sqrt(num_rows) / total_weight)
        budget = budget - quota
        total_weight = total_weight - math.sqrt(num_rows)
        rates += [F.lit(language), F.lit(quota / num_rows)]
    rate = F.create_map(*rates).cast("map<string, double>")[F.col("lang")]
    sample_df = docs_df.filter(F.col("draw") < rate).withColumn(
        "draw", F.col("draw") / rate
    )
    num_partitions = docs_df.sparkSession.sparkContext.defaultParallelism
    return (
        sample_df.orderBy("draw", "lang", "text")
        .limit(max_rows)
        .repartition(num_partitions, "draw")
    )


def _vectorise(batches: Batches, idf: np.ndarray) -> Batches:
    for batch in arrays.split_batches(batches):
        features, values = zip(
            *(_tf_idf(text, idf) for text in batch["text"].to_pylist())
        )
        yield pa.record_batch(
            {
                "draw": batch["draw"],
                "lang": batch["lang"],
                "features": pa.array(
                    [indices.astype(np.int32) for indices in features]
                ),
                "values": pa.array(values, pa.list_(pa.float32())),
            }
        )


def _fit(batches: Batches, optimiser: Ftrl) -> Batches:
    """Fit the model on the full sample in a single task and yield each language's weights."""
    label_names, vectors = [], []
    for batch in batches:
        label_names += batch["lang"].to_pylist()
        pairs = zip(batch["features"], batch["values"], strict=True)
        vectors += [tuple(part.values.to_numpy() for part in pair) for pair in pairs]
    languages, labels = np.unique(np.array(label_names, object), return_inverse=True)
    training = []
    held_out = []
    label_counts = np.zeros(len(languages), int)
    for vector, label in zip(vectors, labels, strict=True):
        label_counts[label] += 1
        (training if label_counts[label] % _CALIBRATE_EVERY else held_out).append(
            (vector, label)
        )
    weights = optimiser.fit(training * _EPOCHS, _CONSTANT + 1, len(languages))
    logits = _logits([vector for vector, _ in held_out], weights)
    temperature = fit_temperature(logits, np.array([label for _, label in held_out]))
    for language, column in zip(languages, weights.T, strict=True):
        row = {
            "language": language,
            "temperature": temperature,
            "weights": column.tobytes(),
        }
        yield pa.RecordBatch.from_pylist([row])


def _prediction_column(spark: SparkSession, model: LanguageClassifier) -> Column:
    """Build a struct column of ``lang_pred`` and ``score`` predicted from ``text``."""
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if not model.languages:
        return undetermined
    ship_library(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        batches = arrays.split_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [_predict(batch["text"], broadcast_model) for batch in batches]
        )

    # Mark the UDF nondeterministic so Spark does not duplicate it in every filter on its result.
    return F.when(_has_letter(), predict.asNondeterministic()(valid_text())).otherwise(
        undetermined
    )


def _predict(texts: pa.Array, shared: Broadcast) -> pa.Array:
    model = shared.value
    logits = _logits(
        [_tf_idf(text, model.idf) for text in texts.to_pylist()], model.weights
    )
    probs = softmax(logits / model.temperature)
    languages = pa.array(model.languages).take(probs.argmax(axis=1))
    return pa.StructArray.from_arrays(
        [languages, probs.max(axis=1)], ["lang_pred", "score"]
    )

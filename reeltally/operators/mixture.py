"""Document clustering with a multinomial mixture model fitted by expectation maximisation (EM).

See Nigam et al., "Text Classification from Labeled and Unlabeled Documents using EM" (2000). One
cluster per document suits short texts better than the topic mixture that LDA assumes. Every pass
scans all documents, and tasks emit only partial sums. No terms are pruned: they are hashed into a
fixed number of features, so the model size is independent of the vocabulary.

Each document belongs to a *group*, such as its script, and each group has its own clusters.
"""

import warnings
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.tasks import Batches, map_batches, ship_library

# Number of features per group. The first is a bias feature present in all of the group's documents.
FEATURES = 2**17

_SMOOTHING = 0.1
# A term gets half weight if it occurs in this many other documents. A term unique to one document
# would only reinforce that document's current cluster assignment.
_SHRINKAGE_STRENGTH = 4
# Responsibilities are rounded to this step so their sums are exact regardless of partitioning.
_QUANTISATION_STEP = 2.0**-16


def build_features(terms: Column, group_id: Column) -> Column:
    """Hash a document's array of terms into distinct feature indices, offset by its group."""
    hashed = F.transform(
        terms, lambda term: 1 + F.pmod(F.xxhash64(term), F.lit(FEATURES - 1))
    )
    local_indices = F.array_prepend(F.array_distinct(hashed), F.lit(0).cast("bigint"))
    return F.transform(
        local_indices, lambda feature: (group_id * FEATURES + feature).cast("int")
    )


class Mixture(NamedTuple):
    """Expected document counts by cluster, group and feature; ``settled`` indicates convergence."""

    counts: np.ndarray
    settled: bool = False

    def cluster_of(self, spark: SparkSession, features_col: str) -> Column:
        """Predict the index of each document's most likely cluster within its group."""
        ship_library(spark)
        evidence = spark.sparkContext.broadcast(self.evidence())

        def predict_cluster(documents: pa.Array) -> pa.Array:
            return pa.array(
                _compute_responsibilities(documents, evidence.value).argmax(axis=0),
                pa.int32(),
            )

        return F.arrow_udf(predict_cluster, "int")(features_col)

    def evidence(self) -> np.ndarray:
        """Return each feature's contribution to a document's log likelihood, per cluster."""
        term_counts = self.counts[..., 1:]
        doc_freq = term_counts.sum(axis=0)
        smoothed = term_counts + _SMOOTHING
        totals = (
            np.sum(smoothed, axis=-1, where=doc_freq > 0, keepdims=True) + _SMOOTHING
        )
        other_docs = np.maximum(doc_freq - 1, 0)
        weighted = np.log(smoothed / totals) * (
            other_docs / (other_docs + _SHRINKAGE_STRENGTH)
        )
        evidence = np.concatenate([np.log1p(self.counts[..., :1]), weighted], axis=-1)
        return evidence.reshape(len(evidence), -1).astype(np.float32)


def fit_mixture(
    documents: DataFrame,
    groups: int,
    clusters: int,
    seed: int = 0,
    tolerance: float = 0.02,
    max_passes: int = 100,
) -> Mixture:
    """Fit ``clusters`` clusters per group to a one-column DataFrame of ``build_features`` output.

    The fit converges when a pass reassigns at most ``tolerance`` of each group's term occurrences
    to other clusters. If it reaches ``max_passes`` first, it warns and ``settled`` is false.
    """
    mixture = Mixture(
        np.random.default_rng(seed).gamma(10.0, size=(clusters, groups, FEATURES))
    )
    for _ in range(max_passes):
        previous = mixture
        mixture = _run_em_step(mixture, documents)
        reassigned = np.abs(mixture.counts - previous.counts).sum(axis=(0, 2)) / 2
        if np.all(reassigned <= tolerance * mixture.counts.sum(axis=(0, 2))):
            return mixture._replace(settled=True)
    warnings.warn(
        f"the mixture has not settled in {max_passes} passes", RuntimeWarning, 2
    )
    return mixture


def _run_em_step(mixture: Mixture, documents: DataFrame) -> Mixture:
    clusters = len(mixture.counts)
    evidence = documents.sparkSession.sparkContext.broadcast(mixture.evidence())
    schema = ", ".join(
        ["feature bigint", *(f"cluster_{n} double" for n in range(clusters))]
    )
    totals = map_batches(documents, _task_totals, schema, evidence)
    features, *sums = totals.groupBy("feature").sum(*totals.columns[1:]).toArrow()
    evidence.destroy()
    counts = np.zeros((clusters, mixture.counts[0].size))
    counts[:, features.to_numpy()] = [column.to_numpy() for column in sums]
    return Mixture(counts.reshape(mixture.counts.shape))


def _task_totals(batches: Batches, evidence: Broadcast) -> Batches:
    totals = np.zeros(evidence.value.shape)
    for batch in batches:
        row_ids, features = map(
            np.asarray, (batch[0].value_parent_indices(), batch[0].flatten())
        )
        for total, weights in zip(
            totals, _compute_responsibilities(batch[0], evidence.value), strict=True
        ):
            total += np.bincount(features, weights[row_ids], len(total))
    features = np.flatnonzero(totals.any(axis=0))
    columns = {f"cluster_{n}": total[features] for n, total in enumerate(totals)}
    yield pa.record_batch({"feature": features, **columns})


def _compute_responsibilities(
    documents: pa.ListArray, evidence: np.ndarray
) -> np.ndarray:
    """Return the posterior membership probabilities, indexed by cluster and document."""
    row_ids, features = map(
        np.asarray, (documents.value_parent_indices(), documents.flatten())
    )
    scores = np.array([np.bincount(row_ids, weights[features]) for weights in evidence])
    exp_scores = np.exp(scores - scores.max(axis=0))
    return (
        np.round(exp_scores / exp_scores.sum(axis=0) / _QUANTISATION_STEP)
        * _QUANTISATION_STEP
    )

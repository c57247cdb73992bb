"""Deterministic train/test split of labelled movies."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN, TEST = "train", "test"

_TEST_EVERY = 5


def assign_role(is_labelled: Column, unlabelled_role: str) -> Column:
    """Assign labelled movies to ``test`` if their id is divisible by five, otherwise to ``train``.

    The split depends only on the id, so a movie keeps its role as the catalogue grows.
    """
    is_test = F.col("movie_id") % _TEST_EVERY == 0
    return (
        F.when(~is_labelled, unlabelled_role)
        .when(is_test, TEST)
        .otherwise(TRAIN)
        .alias("role")
    )


def has_role(role: str) -> Column:
    """Return a predicate that matches movies with the given role."""
    return F.col("role") == role

"""Impute scores for unrated movies, whose zero scores would otherwise bias averages."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.numbers import clamp
from reeltally.functions.text import DEFAULT_TAG_PARSER
from reeltally.models.holdout import TEST, TRAIN, has_role, assign_role
from reeltally.operators.skew import join_lookup
from reeltally.plans.catalogue import LIST_FIELDS, SCORE_RANGE, is_rated, log_count
from reeltally.sources.scratch import Workspace, materialise

# A tag's effect is the mean residual of its movies, shrunk towards zero by this pseudo-count.
_SHRINKAGE = 4
# Genres are fitted twice, as each of a movie's genres absorbs only part of its residual per pass.
_FITTING_ORDER = ("genres", "countries", "genres", "directors")


def impute(movies: DataFrame) -> DataFrame:
    """Return every movie with its ``role`` and a ``predicted_score``.

    The model is additive and is fitted in stages on the training set only. A ridge regression on
    year and popularity comes first, then genre, country and director effects are fitted to the
    remaining residuals. The effects are joined as lookup tables, so their cardinality is unlimited.
    """
    numeric_features = {
        "year": F.col("year"),
        "ratings": log_count("rating_count"),
        "saves": log_count("collect_count"),
    }
    output_cols = ["movie_id", "role", "rating_score"]
    with Workspace(movies.sparkSession, "score-model") as workspace:
        examples = workspace.save(
            movies.select(
                "movie_id",
                assign_role(is_rated(), "unrated"),
                "rating_score",
                *(expr.alias(name) for name, expr in numeric_features.items()),
                *(
                    DEFAULT_TAG_PARSER.distinct(field).alias(field)
                    for field in LIST_FIELDS
                ),
            )
        )
        train = examples.filter(has_role(TRAIN))
        if train.isEmpty():
            predictions = examples.withColumn("prediction", F.lit(sum(SCORE_RANGE) / 2))
        else:
            model = _build_regression_pipeline(list(numeric_features)).fit(train)
            predictions = model.transform(examples).select(
                *output_cols, *LIST_FIELDS, "prediction"
            )
            for field in _FITTING_ORDER:
                predictions = _add_tag_effects(
                    workspace, workspace.save(predictions), field
                )
        predicted_score = clamp(F.col("prediction"), *SCORE_RANGE).alias(
            "predicted_score"
        )
        return materialise(predictions.select(*output_cols, predicted_score))


def held_out_rmse(predictions: DataFrame) -> DataFrame:
    """Return one row with the test RMSE of the model and of a training-mean baseline."""
    score = F.col("rating_score")
    train_mean = predictions.filter(has_role(TRAIN)).select(F.avg(score)).scalar()
    errors = predictions.filter(has_role(TEST)).select(
        (F.col("predicted_score") - score).alias("model_rmse"),
        (train_mean - score).alias("train_mean_rmse"),
    )
    return errors.select(
        F.count("*").alias("test_movies"),
        *(F.sqrt(F.avg(F.col(name) ** 2)).alias(name) for name in errors.columns),
    )


def _build_regression_pipeline(feature_cols: list[str]) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            LinearRegression(labelCol="rating_score", solver="normal", regParam=0.05),
        ]
    )


def _add_tag_effects(
    workspace: Workspace, predictions: DataFrame, field: str
) -> DataFrame:
    """Add the mean effect of each movie's tags in ``field`` to its ``prediction``."""
    weight = F.col("share")
    residual = F.col("rating_score") - F.col("prediction")
    movie_tags = predictions.withColumn("tag", F.explode(field)).withColumn(
        "share", 1 / F.size(field)
    )
    effect = F.sum(weight * residual) / (F.sum(weight) + _SHRINKAGE)
    tag_effects = workspace.save(
        movie_tags.filter(has_role(TRAIN)).groupBy("tag").agg(effect.alias("effect"))
    )
    adjustments = (
        join_lookup(
            movie_tags.select("movie_id", "tag", weight),
            tag_effects,
            ["tag"],
            spread=["movie_id"],
        )
        .groupBy("movie_id")
        .agg(F.sum(weight * F.col("effect")).alias("added"))
    )
    adjusted = F.col("prediction") + F.zeroifnull("added")
    return (
        predictions.join(adjustments, "movie_id", "left")
        .withColumn("prediction", adjusted)
        .drop("added")
    )

"""Director ratings adjusted for decade effects."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.text import DEFAULT_TAG_PARSER
from reeltally.plans.catalogue import decade, is_rated
from reeltally.sources.scratch import checkpoint_rows


def adjusted_ratings(movies: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Return the rated movie count, mean score and ``adjusted_rating`` per first-listed director.

    Scores are modelled as a decade effect plus a director effect, fitted by least squares with an
    L2 ``penalty`` on the director effects. The adjusted rating is the director effect plus the
    overall mean score.

    The solution is closed-form. Given the decade effects, each director effect is a shrunken mean
    residual; substituting it leaves one linear equation per decade (at most 16).
    """
    director_window = Window.partitionBy("director")
    director_decades = checkpoint_rows(
        movies.filter(is_rated())
        .groupBy(DEFAULT_TAG_PARSER.first("directors").alias("director"), decade())
        .agg(F.count("*").alias("movies"), F.sum("rating_score").alias("scores"))
        .filter(F.col("director").isNotNull())
        .withColumns(
            {
                "pull": F.col("movies")
                / (F.sum("movies").over(director_window) + penalty),
                "career": F.collect_list(F.struct("decade", "movies", "scores")).over(
                    director_window
                ),
            }
        )
    )
    effects = _solve_decade_effects(director_decades)
    decade_effect = F.map_from_arrays(
        F.lit(list(effects)).cast("array<int>"),
        F.lit(list(effects.values())).cast("array<double>"),
    )[F.col("decade")]
    mean_score = F.sum("scores") / F.sum("movies")
    residual_sum = F.sum(F.col("scores") - F.col("movies") * decade_effect)
    return (
        director_decades.groupBy("director")
        .agg(
            F.sum("movies").alias("movie_count"),
            mean_score.alias("avg_rated"),
            (residual_sum / (F.sum("movies") + penalty)).alias("adjusted_rating"),
        )
        .withColumn(
            "adjusted_rating",
            F.col("adjusted_rating") + director_decades.select(mean_score).scalar(),
        )
    )


def _solve_decade_effects(director_decades: DataFrame) -> dict[int, float]:
    """Aggregate the coefficients (at most 16 x 16) in Spark and solve for the decade effects."""
    weight = (F.col("decade") == F.col("other.decade")).cast("int") - F.col("pull")
    coefficients = (
        director_decades.select("decade", "pull", F.explode("career").alias("other"))
        .groupBy("decade", F.col("other.decade").alias("other_decade"))
        .agg(
            F.sum(weight * F.col("other.movies")).alias("movies"),
            F.sum(weight * F.col("other.scores")).alias("scores"),
        )
        .collect()
    )
    decades = sorted({row.decade for row in coefficients})
    matrix = np.zeros((len(decades), len(decades)))
    rhs = np.zeros(len(decades))
    for row in coefficients:
        matrix[decades.index(row.decade), decades.index(row.other_decade)] = row.movies
        rhs[decades.index(row.decade)] += row.scores
    return dict(zip(decades, np.linalg.solve(matrix, rhs).tolist(), strict=True))

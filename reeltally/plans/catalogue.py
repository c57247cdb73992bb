"""Cleaning rules for the movie catalogue and column expressions shared by all analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.numbers import bucket_start
from reeltally.functions.text import DEFAULT_TAG_PARSER, UNKNOWN
from reeltally.operators.cleaning import (
    ANY_NUMBER,
    CleaningRules,
    cast_numeric_fields,
    require,
)
from reeltally.sources.tables import MOVIE_FIELDS

NUMERIC_TYPES = {
    "year": "int",
    "rating_score": "double",
    "rating_count": "bigint",
    "collect_count": "bigint",
}
LIST_FIELDS = ("genres", "countries", "directors")
FIELD_TYPES = {
    **dict.fromkeys(MOVIE_FIELDS, "string"),
    "movie_id": "bigint",
    **NUMERIC_TYPES,
}
MOVIE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in FIELD_TYPES.items()
)

# This range spans only 16 decades, so a table with one row per decade is safe to broadcast.
YEAR_RANGE = (1880, 2030)
SCORE_RANGE = (0, 10)
# Minimum rating count for a movie to be popular and for its score to be trusted in rankings.
POPULAR_MIN_RATINGS = 1000

VIEW_NAME = "movies"

# For analysis: every row has a plausible year and score, and counts are never null.
ANALYSIS_RULES = CleaningRules(
    required=("movie_id", "title", "year", "rating_score"),
    numbers=NUMERIC_TYPES,
    ranges={"year": YEAR_RANGE, "rating_score": SCORE_RANGE},
    fills={
        **dict.fromkeys(LIST_FIELDS, UNKNOWN),
        "rating_count": 0,
        "collect_count": 0,
    },
    key="movie_id",
    labels={"rating_score": "score"},
)

# For browsing: no range checks. The placeholders are Chinese for "unknown" and "no summary".
LIGHT_RULES = CleaningRules(
    required=ANALYSIS_RULES.required,
    numbers=NUMERIC_TYPES,
    ranges={},
    fills={
        **dict.fromkeys(("original_title", *LIST_FIELDS), "未知"),
        "summary": "暂无简介",
    },
    key="movie_id",
)

# For the genre benchmark, which reads only three fields.
BENCHMARK_RULES = CleaningRules(
    required=("movie_id", "rating_score", "genres"),
    numbers={"rating_score": "double"},
    ranges={"rating_score": ANY_NUMBER},
    fills={},
    key="movie_id",
)


def decade() -> Column:
    """Return the year rounded down to the start of its decade."""
    return bucket_start("year", 10).alias("decade")


def is_popular(min_ratings: int = POPULAR_MIN_RATINGS) -> Column:
    """Return whether the movie has enough ratings for its score to be reliable."""
    return F.col("rating_count") >= min_ratings


def is_rated() -> Column:
    """Return whether the movie has a score; the catalogue stores 0 for unrated movies."""
    return F.col("rating_score") > 0


def rated_score() -> Column:
    """Return the score, or null for an unrated movie so that aggregates skip it."""
    return F.when(is_rated(), F.col("rating_score"))


def log_count(field: str) -> Column:
    """Apply ``log1p`` to a long-tailed count, clamping negative values to 0."""
    return F.log1p(F.greatest(field, F.lit(0)))


def tag_features(*fields: str) -> Column:
    """Return the distinct tags of list fields, prefixed with the field name to avoid collisions."""

    def prefix_tags(field):
        tags = F.coalesce(DEFAULT_TAG_PARSER.distinct(field), F.array())
        return F.transform(tags, lambda tag: F.concat(F.lit(f"{field}:"), tag))

    return F.concat(*map(prefix_tags, fields))


def ranking_order() -> list[Column]:
    """Return the sort order for all rankings: score, then rating count, then id to break ties."""
    return [F.desc("rating_score"), F.desc("rating_count"), F.asc("movie_id")]


def clean(raw_movies: DataFrame, rules: CleaningRules = ANALYSIS_RULES) -> DataFrame:
    """Return the eleven movie fields of each movie's valid row with the lowest ``row_no``."""
    return rules.clean(raw_movies, ["row_no"]).select(*MOVIE_FIELDS)


def deduplicate_by_rating_count(raw_movies: DataFrame) -> DataFrame:
    """Keep each movie's raw row with the most ratings, and count its input rows as ``versions``.

    Unparseable rating counts rank last; ties are broken by the lowest ``row_no``.
    """
    version = F.struct("row_no", "title", "rating_score", "rating_count")
    sort_key = F.struct("rating_count", F.bitwise_not("row_no"))
    return (
        cast_numeric_fields(require(raw_movies, ["movie_id"]), NUMERIC_TYPES)
        .groupBy("movie_id")
        .agg(F.max_by(version, sort_key).alias("best"), F.count("*").alias("versions"))
        .select("movie_id", "best.*", "versions")
    )


def run_movies_sql(movies: DataFrame, query: str) -> DataFrame:
    """Register the movies as the temporary view ``movies`` and run the SQL query."""
    movies.createOrReplaceTempView(VIEW_NAME)
    return movies.sparkSession.sql(query)

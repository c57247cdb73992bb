"""Genre analyses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.numbers import (
    to_decimal,
    rounded_diff_from_mean,
    rounded_ratio,
)
from reeltally.functions.text import DEFAULT_TAG_PARSER, TagParser, extract_letter_runs
from reeltally.operators.ordered import with_global_row_number
from reeltally.operators.ranking import top_n_per_group
from reeltally.operators.sketches import distinct_sketch
from reeltally.operators.skew import join_lookup
from reeltally.operators.tags import explode_mentions, explode_tags
from reeltally.plans.catalogue import (
    POPULAR_MIN_RATINGS,
    decade,
    is_popular,
    is_rated,
    rated_score,
)
from reeltally.sources.scratch import materialise, with_exchange_reuse

# Strings that single-machine DataFrame libraries commonly parse as missing values.
NULL_SPELLINGS = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan")


def statistics(movies: DataFrame) -> DataFrame:
    """Compute movie count, mean score and total ratings per genre.

    ``position`` ranks genres by descending movie count. A genre that a movie lists twice counts
    once in ``movie_count``, but twice in the other two metrics.
    """
    totals = (
        explode_mentions(
            movies.withColumn("score", to_decimal("rating_score")), "genres", "genre"
        )
        .groupBy("genre")
        .agg(
            F.count_if("first_mention").alias("movie_count"),
            rounded_ratio(F.sum("score"), F.count("*")).alias("avg_rating"),
            F.try_sum("rating_count").alias("total_rating_count"),
        )
    )
    return with_global_row_number(
        totals, [F.desc("movie_count"), F.desc("avg_rating"), "genre"]
    )


def compute_counts_and_means(
    movies: DataFrame, parser: TagParser = DEFAULT_TAG_PARSER
) -> DataFrame:
    """Compute each genre's distinct movie count and unrounded mean score over all its mentions.

    This is the benchmark query.
    """
    return (
        explode_mentions(movies, "genres", "genre", parser)
        .groupBy("genre")
        .agg(
            F.count_if("first_mention").alias("movie_count"),
            F.avg("rating_score").alias("avg_rating"),
        )
    )


def compare_parsing_rules(valid_rows: DataFrame) -> DataFrame:
    """Compare the benchmark query's results under strict and lenient parsing of the same rows.

    Lenient parsing treats ``NULL_SPELLINGS`` as a missing genre list and trims all whitespace from
    tags, which explains why two engines can disagree on one file. ``valid_rows`` still contains
    duplicate ids; a single shuffle finds each movie's first row for both modes.
    """
    filters = {"strict": F.lit(True), "lenient": ~F.col("genres").isin(*NULL_SPELLINGS)}
    version = F.struct("genres", "rating_score")
    first_rows = valid_rows.groupBy("movie_id").agg(
        *(
            F.min_by(version, F.when(cond, F.col("row_no"))).alias(m)
            for m, cond in filters.items()
        )
    )
    trimmed = F.array_join(
        TagParser(all_white_space=True).mentions("movie.genres"),
        DEFAULT_TAG_PARSER.delimiter,
    )
    genres = F.when(F.col("reading") == "lenient", trimmed).otherwise(
        F.col("movie.genres")
    )
    movies_by_mode = first_rows.unpivot([], list(filters), "reading", "movie").select(
        "reading", "movie.rating_score", genres.alias("genres")
    )
    is_mode = {mode: F.col("reading") == mode for mode in filters}
    return (
        explode_mentions(movies_by_mode, "genres", "genre")
        .groupBy("genre")
        .agg(
            *(
                F.count_if(is_mode[m] & F.col("first_mention")).alias(f"{m}_movies")
                for m in is_mode
            ),
            *(
                F.avg(F.when(is_mode[m], F.col("rating_score"))).alias(f"{m}_avg")
                for m in is_mode
            ),
        )
    )


def compute_decade_totals(movies: DataFrame) -> DataFrame:
    """Aggregate by genre and decade with subtotals, where null means all genres or all decades.

    A cube over exploded genres would count a movie once per genre in the totals. Instead, every
    movie gets an extra null genre, and only the aggregated rows are rolled up over decades.
    """
    genres = F.array_append(
        F.coalesce(DEFAULT_TAG_PARSER.distinct("genres"), F.array()), None
    )
    totals = (
        movies.withColumn("genre", F.explode(genres))
        .groupBy("genre", decade())
        .agg(
            F.count("*").alias("movies"),
            F.sum("rating_score").alias("scores"),
            F.sum(F.col("rating_count").cast("decimal(19,0)")).alias("ratings"),
        )
    )
    return totals.groupingSets([["genre", "decade"], ["genre"]], "genre", "decade").agg(
        F.sum("movies").alias("movie_count"),
        (F.sum("scores") / F.sum("movies")).alias("avg_rating"),
        F.sum("ratings").try_cast("bigint").alias("total_rating_count"),
    )


def compare_with_peers(
    movies: DataFrame, min_ratings: int = POPULAR_MIN_RATINGS
) -> DataFrame:
    """Compute each popular rated movie's ``margin`` over the mean score of its peers.

    Peers are all rated movies of the same genre and decade.
    """
    projected = movies.select(
        "movie_id", decade(), "rating_score", "rating_count", "genres"
    )
    rated = explode_tags(
        with_exchange_reuse(projected.filter(is_rated())), "genres", "genre"
    )
    peers = (
        rated.groupBy("genre", "decade")
        .agg(
            F.count("*").alias("peer_count"),
            F.sum(to_decimal("rating_score")).alias("peer_total"),
            F.count_if(is_popular(min_ratings)).alias("popular"),
        )
        .filter(F.col("popular") > 0)
    )
    total = F.col("peer_total")
    count = F.col("peer_count")
    popular = rated.filter(is_popular(min_ratings))
    return join_lookup(
        popular, peers, ["genre", "decade"], ["movie_id"], sizes="popular"
    ).select(
        "movie_id",
        "genre",
        "decade",
        "rating_score",
        "peer_count",
        (total.cast("double") / count).alias("peer_avg"),
        rounded_diff_from_mean("rating_score", total, count).alias("margin"),
    )


def compute_cooccurrence(movies: DataFrame) -> DataFrame:
    """Find co-occurring genre pairs. ``lift`` is above 1 if a pair is more frequent than by chance.

    Movies are pre-aggregated by distinct genre set, so each set is exploded into pairs only once,
    regardless of how many movies have it.
    """
    genre_sets = with_exchange_reuse(
        movies.groupBy(
            F.sort_array(DEFAULT_TAG_PARSER.distinct("genres")).alias("genres")
        ).agg(
            F.count("*").alias("movies"),
            F.count(rated_score()).alias("rated"),
            F.sum(rated_score()).alias("scores"),
        )
    )
    remaining_genres = F.slice("genres", F.col("index") + 2, F.size("genres"))
    pair_stats = (
        genre_sets.select("*", F.posexplode("genres").alias("index", "genre_a"))
        .withColumn("genre_b", F.explode(remaining_genres))
        .groupBy("genre_a", "genre_b")
        .agg(
            F.sum("movies").alias("movie_count"),
            F.try_divide(F.sum("scores"), F.sum("rated")).alias("avg_rated"),
        )
    )
    genre_counts = (
        genre_sets.select(F.explode("genres").alias("genre"), "movies")
        .groupBy("genre")
        .sum("movies")
    )
    tagged_count = (
        genre_sets.filter(F.size("genres") > 0).select(F.sum("movies")).scalar()
    )
    lift = (F.col("movie_count") / F.col("movies_a")) * (
        tagged_count / F.col("movies_b")
    )
    pairs = pair_stats
    for genre_col, count_col in (("genre_a", "movies_a"), ("genre_b", "movies_b")):
        totals = genre_counts.toDF(genre_col, count_col)
        sizes = pair_stats.groupBy(genre_col).count()
        pairs = join_lookup(
            pairs, totals, [genre_col], ["genre_a", "genre_b"], sizes=sizes
        )
    return pairs.select(*pair_stats.columns, lift.alias("lift"))


def get_top_words(movies: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` summary words with the highest TF-IDF ``weight`` in each genre.

    A word counts once per movie. Every movie gets a null sentinel genre and word, so a single pass
    over the summaries also yields each word's document frequency and the total movie count.
    """

    def explode_with_null(values):
        return F.explode(F.array_append(F.coalesce(values, F.array()), None))

    counts = materialise(
        movies.select(
            DEFAULT_TAG_PARSER.distinct("genres").alias("genres"),
            F.array_distinct(extract_letter_runs("summary")).alias("words"),
        )
        .withColumn("genre", explode_with_null("genres"))
        .withColumn("word", explode_with_null("words"))
        .groupBy("genre", "word")
        .agg(F.count("*").alias("movie_count"))
    )
    overall_count = F.max(F.when(F.col("genre").isNull(), F.col("movie_count")))
    total_movies = counts.filter(F.col("word").isNull()).select(overall_count).scalar()
    weighted = (
        counts.withColumn("with_word", overall_count.over(Window.partitionBy("word")))
        .dropna(subset=["genre", "word"])
        .withColumn(
            "weight", F.col("movie_count") * F.log(total_movies / F.col("with_word"))
        )
    )
    return top_n_per_group(
        weighted, ["genre"], [F.desc("weight"), "word"], n, "position"
    ).select("genre", "position", "word", "movie_count", "weight")


def estimate_distinct_directors(movies: DataFrame) -> DataFrame:
    """Estimate distinct directors per genre, both per decade and cumulatively through that decade.

    The cumulative estimate merges at most 16 HLL sketches, so director names are never shuffled.
    """
    sketches = (
        explode_tags(movies, "genres", "genre")
        .select(
            "*",
            F.posexplode_outer(DEFAULT_TAG_PARSER.mentions("directors")).alias(
                "credit", "director"
            ),
        )
        .groupBy("genre", decade())
        .agg(
            F.count_if(F.coalesce("credit", F.lit(0)) == 0).alias("movie_count"),
            distinct_sketch("director").alias("sketch"),
        )
    )
    running_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("genre").orderBy("decade")
    )
    return sketches.select(
        "genre",
        "decade",
        "movie_count",
        F.hll_sketch_estimate("sketch").alias("directors_estimate"),
        F.hll_sketch_estimate(running_sketch).alias("directors_to_date_estimate"),
    )

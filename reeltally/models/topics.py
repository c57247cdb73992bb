"""Unsupervised topic modelling of movie summaries. Genre tags are not used for fitting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.columns import evaluate_once
from reeltally.functions.text import DEFAULT_TAG_PARSER, is_han, terms
from reeltally.operators.mixture import build_features, fit_mixture
from reeltally.operators.ranking import first_per_key, top_n_per_group
from reeltally.plans.catalogue import decade
from reeltally.sources.scratch import Workspace, materialise

_NUM_TOP_TERMS = 8


def by_decade(movies: DataFrame, num_topics: int = 10, seed: int = 0) -> DataFrame:
    """Return one row per ``topic`` and decade, with up to ``num_topics`` topics per script.

    Han and non-Han scripts share no terms, so a joint model would only separate the scripts. Each
    movie is assigned to the topic that best explains its full summary, and ``decade_share`` is the
    topic's share of the decade's movies. Movies with no terms get a null topic. ``top_terms``
    describe a topic. ``main_genre`` is the most frequent first genre of its movies; a low
    ``main_genre_share`` indicates a topic that the genre tags do not capture.
    """
    spark = movies.sparkSession
    script = F.col("script")
    has_terms = F.size("terms") > 0
    with Workspace(spark, "topics") as workspace:
        documents = workspace.save(_prepare_documents(movies))
        mixture = fit_mixture(
            documents.filter(has_terms).select("features"), 2, num_topics, seed
        )
        topic = F.when(
            has_terms, script * num_topics + mixture.cluster_of(spark, "features")
        )
        assignments = workspace.save(
            documents.withColumn("topic", topic).drop("features")
        )

        decade_total, topic_total = (
            F.sum("movie_count").over(Window.partitionBy(name))
            for name in ("decade", "topic")
        )
        return materialise(
            assignments.groupBy("topic", "decade")
            .agg(F.count("*").alias("movie_count"))
            .join(F.broadcast(_top_terms(assignments)), "topic", "left")
            .join(F.broadcast(_main_genres(assignments)), "topic", "left")
            .select(
                "topic",
                "decade",
                "movie_count",
                (F.col("movie_count") / decade_total).alias("decade_share"),
                "top_terms",
                "main_genre",
                (F.col("genre_movies") / topic_total).alias("main_genre_share"),
            )
        )


def _prepare_documents(movies: DataFrame) -> DataFrame:
    """Extract each movie's distinct ``terms``, ``features`` and ``script`` (1 if mostly Han)."""
    distinct_terms = evaluate_once(F.array_distinct(terms("summary"))).alias("terms")
    is_mostly_han = 2 * F.size(F.filter("terms", is_han)) > F.size("terms")
    return (
        movies.select(
            decade(), DEFAULT_TAG_PARSER.first("genres").alias("genre"), distinct_terms
        )
        .withColumn("script", evaluate_once(is_mostly_han.cast("int")))
        .withColumn("features", build_features(F.col("terms"), F.col("script")))
    )


def _top_terms(assignments: DataFrame) -> DataFrame:
    """Return the terms that contribute most to each topic's divergence from its script's corpus.

    IDF weighting suppresses stop words, which would otherwise dominate through frequency alone.
    """
    aggs = {"size": F.sum(F.size("terms")), "movies": F.count("*")}
    sizes = assignments.groupBy("script", "topic").agg(
        *(aggs[name].alias(name) for name in aggs)
    )
    script_window = Window.partitionBy("script")
    sizes = sizes.withColumns(
        {f"script_{name}": F.sum(name).over(script_window) for name in aggs}
    )
    idf = F.log(F.col("script_movies") / F.col("in_script"))
    topic_freq = F.col("count") / F.col("size")
    script_freq = F.col("in_script") / F.col("script_size")
    term_scores = (
        assignments.select("script", "topic", F.explode("terms").alias("term"))
        .groupBy("script", "topic", "term")
        .count()
        .withColumn(
            "in_script", F.sum("count").over(Window.partitionBy("script", "term"))
        )
        .join(F.broadcast(sizes), ["script", "topic"])
        .withColumn("weight", idf * topic_freq)
        .withColumn("divergence", F.col("weight") * F.log(topic_freq / script_freq))
    )
    # Divergence is zero when a script has only one topic, so fall back to the TF-IDF weight.
    order_by = [F.desc("divergence"), F.desc("weight"), "term"]
    top_terms = top_n_per_group(
        term_scores, ["topic"], order_by, _NUM_TOP_TERMS, "place"
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("place", "term")))["term"]
    return top_terms.groupBy("topic").agg(
        F.array_join(sorted_terms, " ").alias("top_terms")
    )


def _main_genres(assignments: DataFrame) -> DataFrame:
    """Return each topic's most frequent genre and the number of its movies with that genre."""
    genre_counts = (
        assignments.filter(F.col("genre").isNotNull())
        .groupBy("topic", F.col("genre").alias("main_genre"))
        .agg(F.count("*").alias("genre_movies"))
    )
    return first_per_key(
        genre_counts, ["topic"], [F.desc("genre_movies"), "main_genre"]
    )

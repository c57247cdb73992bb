"""Tests for column expressions and cleaning steps against manually verified values."""

import random
import unicodedata
from collections import Counter
from dataclasses import replace
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from reeltally.functions import numbers
from reeltally.functions.text import DEFAULT_TAG_PARSER, TagParser, is_missing, terms
from reeltally.operators.cleaning import fill_nulls
from reeltally.plans.catalogue import ANALYSIS_RULES, LIST_FIELDS
from reeltally.queries.catalogue import tag_spelling_variants
from tests.support import (
    clean_movies_with_sql,
    make_movie,
    collect_sorted_rows,
    settings,
    parse_tags,
    write_catalogue,
)


def assert_column_outputs(spark, column_fn, cases):
    """Assert that ``column_fn`` maps each input string in ``cases`` to its expected value."""
    input_df = spark.createDataFrame(zip(cases), "text string")
    assert dict(input_df.select("text", column_fn(F.col("text"))).collect()) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_number_is_consistent_across_ansi_modes(spark, ansi):
    def cast_to_numeric_types(text):
        return F.struct(
            *(numbers.to_number(text, dtype) for dtype in ("int", "bigint", "double"))
        )

    invalid_inputs = [
        None,
        "",
        "NA",
        "1e3",
        "7d",
        "NaN",
        "\t7",
        "7\n",
        ".5",
        "5.",
        "7,4",
        "9" * 400,
    ]
    cases = {
        " +1994.0 ": (1994, 1994, 1994.0),
        "-1500.7": (-1500, -1500, -1500.7),
        "2147483648": (None, 2**31, 2.0**31),
        "9223372036854775807.9": (None, 2**63 - 1, 2.0**63),
        "9223372036854775808": (None, None, 2.0**63),
        **dict.fromkeys(invalid_inputs, (None, None, None)),
    }
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_column_outputs(spark, cast_to_numeric_types, cases)


def test_mean_rounding_matches_decimal_arithmetic(spark):
    rng = random.Random(0)
    groups = [
        [Decimal(rng.randrange(-100, 101)) / 10 for _ in range(4)] for _ in range(300)
    ]
    rows = [
        (group_id, float(value))
        for group_id, group in enumerate(groups)
        for value in group
    ]
    mean = numbers.rounded_ratio(F.sum(numbers.to_decimal("score")), F.count("*"))
    actual_df = (
        spark.createDataFrame(rows, "number int, score double")
        .groupBy("number")
        .agg(mean)
    )
    expected = [
        (sum(group) / 4).quantize(Decimal("0.01"), ROUND_HALF_UP) for group in groups
    ]
    assert collect_sorted_rows(actual_df) == list(enumerate(map(float, expected)))


def test_only_null_and_spaces_are_missing(spark):
    non_missing_cases = dict.fromkeys(
        ["\t", "\n", "\u3000", "NA", "Unknown", "0"], False
    )
    assert_column_outputs(
        spark, is_missing, {None: True, "": True, "  ": True, **non_missing_cases}
    )


def test_parses_tag_lists(spark):
    padded = "\tA/B\u00a0/\u3000Unknown"
    cases = {None: None, " /Unknown/": [], "A / b c//A": ["A", "b c", "A"]}
    assert_column_outputs(
        spark, DEFAULT_TAG_PARSER.mentions, {**cases, padded: padded.split("/")}
    )
    assert_column_outputs(
        spark, TagParser(all_white_space=True).mentions, {**cases, padded: ["A", "B"]}
    )
    assert_column_outputs(
        spark, TagParser("|", "-").distinct, {"a/b| - |Unknown|a/b": ["a/b", "Unknown"]}
    )


def test_terms_are_words_or_cjk_bigrams(spark):
    cases = {None: [], "The 3rd Été, 山水画": ["the", "rd", "été", "山水", "水画"]}
    assert_column_outputs(spark, terms, cases)


def test_spelling_variants_map_to_most_frequent_spelling(spark, tmp_path):
    genre_lists = ["Épic"] * 3 + ["épic/épic", "E\u0301pic", "\tÉpic\u3000"]
    genre_lists += ["Epic", None, "b/B", "Unknown"]
    movies = [make_movie(n, genres=genres) for n, genres in enumerate(genre_lists)]
    movies += [make_movie(0, genres="ÉPIC"), make_movie(99, countries="éPIC")]
    assert collect_sorted_rows(
        tag_spelling_variants(spark, write_catalogue(tmp_path, movies))
    ) == [
        ("genres", "\tÉpic\u3000", 1, "Épic", 3),
        ("genres", "E\u0301pic", 1, "Épic", 3),
        ("genres", "b", 1, "B", 1),
        ("genres", "épic", 1, "Épic", 3),
    ]


def test_spelling_variants_on_edge_case_tables(spark, awkward_dir):
    cleaned = clean_movies_with_sql(awkward_dir)
    tag_counts = Counter(
        (name, tag)
        for m in cleaned
        for name in LIST_FIELDS
        for tag in parse_tags(m[name])
    )
    canonical, expected = {}, []
    for (field, tag), count in sorted(
        tag_counts.items(), key=lambda item: (-item[1], item[0])
    ):
        normalised_key = field, unicodedata.normalize("NFC", tag.strip().lower())
        if canonical.setdefault(normalised_key, (tag, count)) != (tag, count):
            expected.append((field, tag, count, *canonical[normalised_key]))
    assert expected
    assert collect_sorted_rows(tag_spelling_variants(spark, awkward_dir)) == sorted(
        expected
    )


def test_rejects_inconsistent_cleaning_rules(spark):
    with pytest.raises(ValueError, match="numeric type"):
        replace(ANALYSIS_RULES, ranges={"title": (0, 1)})
    with pytest.raises(ValueError, match="required"):
        replace(ANALYSIS_RULES, key="summary")
    with pytest.raises(TypeError, match="cannot fill"):
        fill_nulls(spark.range(1), {"id": "Unknown"})

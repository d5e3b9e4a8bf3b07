"""Tests for column expressions against hand-computed expected values."""

import math

import pytest
from pyspark.sql.functions import expr

from starcast.functions import profiles, ratings, tags, vectors
from starcast.layout import (
    INPUT_GROUPS,
    NON_CATEGORY_INPUTS,
    PROFILE_INPUTS,
    RATING_INPUTS,
)


def evaluate_function(spark, func, *sql_exprs: str):
    return spark.range(1).select(func(*map(expr, sql_exprs))).first()[0]


def test_input_groups_match_layout_order():
    assert (len(NON_CATEGORY_INPUTS), len(PROFILE_INPUTS), len(set(RATING_INPUTS))) == (
        31,
        81,
        85,
    )
    assert sum(INPUT_GROUPS.values(), ()) == RATING_INPUTS


@pytest.mark.parametrize(
    "slots, total, average",
    [
        ("map('a', 3, 'b', 4)", 7, 3.5),
        ("map('a', 3, 'b', NULL)", 3, 1.5),
        ("map()", 0, None),
        ("NULL", None, None),
    ],
)
def test_checkin_total_and_average(spark, slots, total, average):
    slots = f"CAST({slots} AS map<string,bigint>)"
    assert evaluate_function(spark, profiles.checkin_total, slots) == total
    assert evaluate_function(spark, profiles.checkin_average, slots) == average


@pytest.mark.parametrize(
    "text, characters, entries",
    [
        ("'None'", 0, 0),
        ("'none'", 4, 1),
        ("''", 0, 0),
        ("'2016, 2017'", 10, 2),
        ("'a b,a b, '", 9, 2),
        ("'\U0001f600'", 1, 1),
        ("repeat('abc, ', 50000)", 250_000, 50_000),
        ("string(NULL)", None, None),
    ],
)
def test_list_character_and_entry_counts(spark, text, characters, entries):
    assert evaluate_function(spark, profiles.list_characters, text) == characters
    assert evaluate_function(spark, profiles.list_entries, text) == entries


@pytest.mark.parametrize(
    "categories, expected",
    [
        ("'Hot Dogs, Bars'", ["HotDogs", "Bars"]),
        ("'a,,b,'", ["a", "", "b", ""]),
        (r"'\tA, a'", ["\tA", "a"]),
        ("''", [""]),
        ("string(NULL)", []),
    ],
)
def test_split_tags(spark, categories, expected):
    assert evaluate_function(spark, tags.split_tags, categories) == expected


def test_clamp_stars_preserves_null_and_nan(spark):
    scores = ("0D", "3.25D", "7D", "double(NULL)")
    assert [
        evaluate_function(spark, ratings.clamp_stars, score) for score in scores
    ] == [1, 3.25, 5, None]
    assert math.isnan(evaluate_function(spark, ratings.clamp_stars, "double('NaN')"))


def test_half_stars_rounds_ties_up(spark):
    stars = ("3.24D", "3.25D", "3.75D")
    assert [evaluate_function(spark, ratings.half_stars, value) for value in stars] == [
        3.0,
        3.5,
        4.0,
    ]


def test_fill_missing(spark):
    def fill(vector):
        return vectors.fill_missing(vector, 3)

    assert evaluate_function(spark, fill, "array(1D, NULL, double('NaN'))") == [1, 0, 0]
    assert evaluate_function(spark, fill, "CAST(NULL AS array<double>)") == [0, 0, 0]


def test_literal_vector_preserves_precision(spark):
    values = [1 / 3, -1e-300, 12345678.901234567]
    assert evaluate_function(spark, lambda: vectors.literal_vector(values)) == values


@pytest.mark.parametrize(
    "user, business", [("'u'", "string(id)"), ("string(id)", "'b'")]
)
def test_folds_and_holdout_are_independent_for_single_user_or_business(
    spark, user, business
):
    num_rows = 20_000
    pairs_df = spark.range(num_rows).selectExpr(
        f"{user} user_id", f"{business} business_id"
    )
    counts = pairs_df.groupBy(ratings.fold(), ratings.is_holdout()).count().collect()
    assert len(counts) == 6
    for fold, is_holdout, count in counts:
        fraction = (0.6 if fold == "train" else 0.2) * (0.2 if is_holdout else 0.8)
        assert abs(count - num_rows * fraction) < 4 * math.sqrt(
            num_rows * fraction * (1 - fraction)
        )
    assert (
        pairs_df.filter(ratings.fold(seed=1) != ratings.fold(seed=2)).count()
        > num_rows / 2
    )

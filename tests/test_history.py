"""Tests for cumulative aggregates and as-of joins, with hot keys split into slices."""

import random

import pytest
from pyspark.sql.functions import col

from starcast.operators.features import user_features
from starcast.operators.history import with_point_in_time_stats, join_version_as_of
from starcast.operators.ordered import (
    accumulate_preceding,
    top_n_per_group,
    max_measure,
    sum_measure,
)
from starcast.operators.pairs import select_labelled
from starcast.operators.statistics import compute_drift
from starcast.plans import sql
from starcast.plans.assets import load_business_features
from starcast.sources.tables import Tables
from tests.comparison import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    run_sql,
)
from tests.samples import make_timestamp


@pytest.mark.parametrize("slice_rows", [3, 40, 10_000])
def test_accumulate_preceding_matches_brute_force(spark, slice_rows):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaabbc"), rng.randint(-40, 39), rng.randrange(9))
        for _ in range(400)
    ]
    rows += [("a", 5, 1)] * 200 + [("d", 0, None), ("d", 1, 2), ("e", 3, 3)]
    df = spark.createDataFrame(rows, "key string, time bigint, value int")
    measures = {"sum": sum_measure(col("value")), "max": max_measure(col("value"))}

    expected = []
    for key, time, value in rows:
        preceding = [v for k, t, v in rows if k == key and t < time and v is not None]
        expected.append(
            (
                key,
                time,
                value,
                *((sum(preceding), max(preceding)) if preceding else (None, None)),
            )
        )
    actual = accumulate_preceding(df, "key", "time", measures, slice_rows=slice_rows)
    assert collect_sorted_rows(actual) == sorted(expected, key=repr)


def test_sliced_point_in_time_averages_match_sql(spark, awkward_dir, no_broadcast):
    ratings_df = select_labelled(Tables(spark, awkward_dir)["ratings"], "rated_at")
    expected = run_sql(sql.load_statements()["point_in_time_averages"], awkward_dir)
    assert_same_rows(with_point_in_time_stats(ratings_df, slice_rows=6), expected)


def test_sliced_drift_matches_sql(spark, small_dir):
    tables = Tables(spark, small_dir)
    pair_dfs = select_labelled(tables["ratings"]), tables["score_requests"]
    feature_dfs = load_business_features(tables), user_features(tables["user_profiles"])
    expected = run_sql(sql.load_statements()["feature_drift"], small_dir)
    assert_same_rows(compute_drift(*pair_dfs, *feature_dfs, slice_rows=7), expected)


@pytest.mark.parametrize("slice_rows", [2, 1000])
def test_as_of_join_is_inclusive_and_breaks_ties_by_arrival_order(spark, slice_rows):
    versions_df = spark.createDataFrame(
        [
            ("u", make_timestamp(90), 1),
            ("u", make_timestamp(90), 2),
            ("u", make_timestamp(10), 3),
            ("u", make_timestamp(140), 4),
            ("v", make_timestamp(0), 5),
        ],
        "user_id string, exported_at timestamp_ntz, line_id bigint",
    )
    lookups = [
        ("u", 9),
        ("u", 10),
        ("u", 89),
        ("u", 90),
        ("u", 130),
        ("w", 500),
        (None, 500),
    ]
    events_df = spark.createDataFrame(
        [
            (i, user_id, make_timestamp(minute))
            for i, (user_id, minute) in enumerate(lookups)
        ],
        "number int, user_id string, asked_at timestamp_ntz",
    )
    actual = join_version_as_of(
        events_df, versions_df, "user_id", "asked_at", slice_rows
    ).orderBy("number")
    assert [row.line_id for row in actual.collect()] == [None, 3, 3, 2, 2, None, None]


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 1000, 1, 4).selectExpr("id % 2 AS key", "id")
    assert "row_number(), 3, Partial" in get_executed_plan(
        top_n_per_group(df, ["key"], ["id"], 3)
    )

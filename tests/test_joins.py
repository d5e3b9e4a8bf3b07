"""Tests that skew-safe joins match standard joins and spread hot keys across partitions."""

import pytest
from pyspark.sql.functions import desc, lit, spark_partition_id

from starcast.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    Dimension,
    attach,
    full_outer_join,
    estimate_key_usage,
    require_unique_key,
    filter_by_dimension,
    row_salt,
)
from tests.comparison import assert_same_rows, get_executed_plan


def compute_max_partition_fraction(df) -> float:
    partition_sizes = (
        df.select(spark_partition_id().alias("part")).toPandas().part.value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows share a hot key and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN '7' WHEN 1 THEN string(id) END AS key"
    return spark.range(0, 6000, 1, 8).selectExpr(key_expr, "id")


@pytest.fixture
def details(spark):
    return spark.range(5000).selectExpr(
        "string(id) AS key", "array(double(id), 1D) AS detail"
    )


def test_small_dimension_is_broadcast(facts, details):
    joined_df = attach(facts, Dimension.stored(details, "key"))
    assert "BroadcastHashJoin" in get_executed_plan(joined_df)
    assert_same_rows(joined_df, facts.join(details, "key", "left"))


def test_dimension_over_the_limit_is_never_broadcast(spark, facts, details):
    dimension = Dimension.stored(details, "key")
    spark.conf.set(BROADCAST_LIMIT_SETTING, dimension.size_bytes - 1)
    try:
        assert "Broadcast" not in get_executed_plan(attach(facts, dimension))
    finally:
        spark.conf.unset(BROADCAST_LIMIT_SETTING)


def test_small_fact_table_prefilters_large_dimension_before_shuffle(
    spark, facts, details
):
    small_facts_df = facts.where("id < 30")
    spark.conf.set(BROADCAST_LIMIT_SETTING, 1000)
    try:
        joined_df = attach(small_facts_df, Dimension.stored(details, "key"))
    finally:
        spark.conf.unset(BROADCAST_LIMIT_SETTING)
    assert "LeftSemi, BuildRight" in get_executed_plan(joined_df)
    assert_same_rows(joined_df, small_facts_df.join(details, "key", "left"))


def test_size_estimate_includes_long_strings_and_nested_values(spark):
    long_string = "repeat('x', 1000)"
    df = spark.range(10).selectExpr(
        f"{long_string} a",
        f"array(struct({long_string})) b",
        f"map(1, {long_string}) c",
    )
    assert Dimension.stored(df, "a").size_bytes > 30_000


def test_salted_join_spreads_hot_and_null_keys(spark, facts, details, no_broadcast):
    joined_df = attach(facts, Dimension.stored(details, "key"))
    assert_same_rows(joined_df, facts.join(details, "key", "left"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert (
            compute_max_partition_fraction(joined_df)
            < 0.25
            < compute_max_partition_fraction(facts.join(details, "key", "left"))
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_prepartitioned_facts_are_not_reshuffled(facts, details, no_broadcast):
    dimension = Dimension.stored(details, "key")
    key_usage = estimate_key_usage(facts, dimension.keys)[dimension.keys]
    partitioned_df = key_usage.settle(facts)
    try:
        joined_df = dimension.join_onto(partitioned_df, key_usage)
        plan_above_scan = get_executed_plan(joined_df).split("InMemoryTableScan")[0]
        assert "SortMergeJoin" in plan_above_scan and "Exchange" not in plan_above_scan
        assert_same_rows(joined_df, facts.join(details, "key", "left"))
    finally:
        partitioned_df.unpersist()


def test_salt_is_stable_when_rows_are_recomputed_in_different_order(facts):
    def compute_salts(df):
        return df.select("id", row_salt(df, 50).alias("salt"))

    recomputed_df = facts.sortWithinPartitions(desc("id")).withColumn(
        "sum", lit(0.1 + 0.2)
    )
    assert_same_rows(
        compute_salts(recomputed_df), compute_salts(facts.withColumn("sum", lit(0.3)))
    )


def test_filter_by_dimension_matches_semi_join(facts, details, no_broadcast):
    expected = facts.join(details, "key", "semi")
    assert_same_rows(
        filter_by_dimension(facts, Dimension.stored(details, "key")), expected
    )


def test_full_outer_join_splits_hot_keys(spark):
    def make_skewed_df(value_column: str, **key_counts: int):
        rows = [(key, 1) for key, count in key_counts.items() for _ in range(count)] + [
            (None, 2)
        ] * 30
        return spark.createDataFrame(rows, f"key string, {value_column} int")

    left_df = make_skewed_df(
        "a", both=200, mostly_left=90, only_left=50, few=2, lone_left=1
    )
    right_df = make_skewed_df(
        "b", both=150, mostly_left=1, only_right=40, few=3, lone_right=1
    )
    joined_df = full_outer_join(left_df, right_df, ["key"], slice_rows=20)
    assert_same_rows(joined_df, left_df.join(right_df, "key", "full"))
    assert compute_max_partition_fraction(joined_df) < 0.2


@pytest.mark.parametrize("keys", [["a", "b", "a"], ["a", None]])
def test_require_unique_key_rejects_duplicates_and_nulls(spark, keys):
    with pytest.raises(ValueError, match="unique"):
        require_unique_key(
            spark.createDataFrame([(key,) for key in keys], "id string"), "id", "it"
        )


@pytest.mark.parametrize("limit", ["-1", "20000"], ids=["salted", "prefiltered"])
def test_expensive_fact_table_is_computed_once(spark, no_broadcast, limit):
    spark.conf.set(BROADCAST_LIMIT_SETTING, limit)
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    facts_df = spark.range(300).mapInArrow(count_rows, "id bigint")
    large_dimension = Dimension.stored(
        spark.range(50_000).selectExpr("id", "-id AS value"), "id"
    )
    assert sorted(attach(facts_df, large_dimension).collect()) == [
        (n, -n) for n in range(300)
    ]
    assert row_counter.value == 300

"""Tests for how shuffle, broadcast and memory usage scale with input size during training."""

import threading

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, lit

from starcast import runtime
from starcast.functions.vectors import fill_missing
from starcast.layout import PROFILE_VECTOR_SIZES, TARGETS
from starcast.models import boosting, word_vectors
from starcast.models.boosting import BoostedTrees, BoostingSettings
from starcast.models.factors import fit_biases
from starcast.models.network_training import NetworkSettings, train_network
from starcast.operators import batches, joins
from starcast.operators.joins import BROADCAST_LIMIT_SETTING
from starcast.operators.pairs import Profiles
from starcast.plans import experiments, training
from starcast.plans.assets import Workspace
from tests import samples
from tests.comparison import assert_same_rows, get_shuffle_write_bytes


def test_task_count_grows_sublinearly_with_bounded_rows_per_task():
    for num_rows in (0, 1, 25_000, 70_000):
        assert runtime.sublinear_task_count(num_rows) == runtime.task_count(num_rows)
    assert runtime.sublinear_task_count(
        24_000_000
    ) == 10 * runtime.sublinear_task_count(240_000)
    assert 10**10 / runtime.sublinear_task_count(10**10) <= runtime.MAX_TASK_ROWS


def test_large_gbt_fit_limits_partitions_to_reduce_histogram_shuffle(
    spark, monkeypatch
):
    def raise_with_task_count(_, df):
        raise InterruptedError(df.rdd.getNumPartitions())

    monkeypatch.setattr(boosting.GBTRegressor, "fit", raise_with_task_count)
    examples_df = spark.range(9).selectExpr(
        "array_repeat(1D, 19) user_inputs", "double(id) true_star"
    )
    for settings, expected_tasks in (
        (BoostingSettings(), 25),
        (BoostingSettings(tasks=3), 3),
    ):
        with pytest.raises(InterruptedError, match=f"^{expected_tasks}$"):
            BoostedTrees.fit(examples_df, ["fans"], settings, rows=1_000_000)


def test_broadcast_limit_is_cumulative_across_sweeps(spark, no_broadcast, monkeypatch):
    ratings_df = spark.range(600).selectExpr(
        "string(id % 200) user_id",
        "string(id % 7) business_id",
        "double(1 + id % 3) true_star",
    )
    spark.conf.set(BROADCAST_LIMIT_SETTING, 1_000_000)
    expected = fit_biases(ratings_df, sweeps=3)

    broadcast_keys = set()
    original_broadcast = broadcast
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_keys.add(df.columns[0]) or original_broadcast(df),
    )
    spark.conf.set(BROADCAST_LIMIT_SETTING, 10_000)
    assert_same_rows(fit_biases(ratings_df, sweeps=3), expected)
    assert broadcast_keys == {"business_id"}


@pytest.fixture
def fitting_threads(monkeypatch):
    """Record the IDs of threads that fit trees, simulating a cluster with memory for only one fit."""
    thread_ids, original_fit = set(), BoostedTrees.fit

    def spy_fit(*args, **kwargs):
        thread_ids.add(threading.get_ident())
        return original_fit(*args, **kwargs)

    monkeypatch.setattr(BoostedTrees, "fit", spy_fit)
    monkeypatch.setattr(boosting, "CACHED_ROWS_PER_CORE", 0)
    return thread_ids


def test_only_small_fits_run_concurrently(spark):
    assert (
        boosting.max_concurrent_fits(spark, 0)
        >= boosting.max_concurrent_fits(spark, 100_000)
        >= 4
    )
    assert boosting.max_concurrent_fits(spark, 10**10) == 1


def test_large_embedding_trials_run_sequentially(spark, small_dir, fitting_threads):
    tree_settings = BoostingSettings(tree_count=1)
    report_df = experiments.tune_category_embedding(
        spark, small_dir, sizes=[4], trees=tree_settings
    )
    assert report_df.count() == 2 and len(fitting_threads) == 1


def test_large_feature_ablation_fits_run_sequentially(
    spark, small_dir, fitting_threads
):
    tree_settings = BoostingSettings(tree_count=1)
    report_df = experiments.retrain_feature_ablation(
        spark, small_dir, trees=tree_settings
    )
    assert report_df.count() == 4 and len(fitting_threads) == 1


def test_large_tree_depth_trials_run_sequentially(spark, small_dir, fitting_threads):
    report_df = experiments.tune_rating_model(spark, small_dir, tree_counts=[1])
    assert report_df.count() == 2 and len(fitting_threads) == 1


def test_large_word2vec_fit_limits_partitions_to_reduce_vector_shuffle(
    spark, monkeypatch
):
    def raise_with_task_count(estimator, _):
        raise InterruptedError(estimator.getNumPartitions())

    monkeypatch.setattr(word_vectors.Word2Vec, "fit", raise_with_task_count)
    businesses_df = spark.range(250_000).selectExpr(
        "string(id) business_id", "'A,B,C,D' categories"
    )
    with pytest.raises(InterruptedError, match="^25$"):
        word_vectors.learn_tag_vectors(businesses_df)


def test_fill_missing_only_transforms_vectors_with_missing_values(spark, monkeypatch):
    vectors = [[1.0, 2.0], [1.0, None], [float("nan"), 2.0], [None, float("nan")], None]
    df = spark.createDataFrame(
        enumerate(vectors), "id int, vector array<double>"
    ).orderBy("id")

    def collect_filled_vectors() -> list:
        return [
            vector for (vector,) in df.select(fill_missing("vector", 2, 9)).collect()
        ]

    assert collect_filled_vectors() == [[1, 2], [1, 9], [9, 2], [9, 9], [9, 9]]
    monkeypatch.setattr(F, "transform", lambda *_: array(lit(-1.0)))
    assert collect_filled_vectors() == [[1, 2], [-1], [-1], [-1], [-1]]


@pytest.mark.parametrize("slice_rows", [1000, 3])
def test_full_outer_join_does_not_shuffle_unmatched_rows(
    spark, monkeypatch, slice_rows
):
    monkeypatch.setattr(joins, "MIN_SPARED_ROWS", 1000, raising=False)
    text_expr = "concat_ws('', transform(sequence(1, 20), n -> sha(concat(id, '-', n)))) AS text"
    left_df = spark.range(3000).selectExpr(
        "string(nullif(id DIV 2, 7)) AS key", text_expr
    )
    right_df = spark.range(-90, 90).selectExpr(
        "string(nullif(id DIV 3, 9)) AS key", "id"
    )
    bytes_before = get_shuffle_write_bytes(spark)
    joined_df = runtime.materialize(
        joins.full_outer_join(left_df, right_df, ["key"], slice_rows)
    )
    assert get_shuffle_write_bytes(spark) - bytes_before < 3000 * 800 / 4
    assert joined_df.columns == ["key", "text", "id"]
    assert_same_rows(joined_df, left_df.join(right_df, "key", "full"))


def test_full_outer_join_matches_keys_of_different_types(spark, monkeypatch):
    monkeypatch.setattr(joins, "MIN_SPARED_ROWS", 0, raising=False)
    left_df = spark.range(9).selectExpr("int(id) AS key", "id AS first")
    right_df = spark.range(5, 14).selectExpr("id AS key", "id AS second")
    assert_same_rows(
        joins.full_outer_join(left_df, right_df, ["key"]),
        left_df.join(right_df, "key", "full"),
    )


def test_attach_all_matches_separate_joins_without_extra_shuffle(spark, no_broadcast):
    def make_profile(entity: str) -> joins.Dimension:
        columns = (
            f"string(id) AS {entity}_id",
            f"array(id / 7, NULL) AS {entity}_inputs",
        )
        return joins.Dimension.stored(
            spark.range(40).selectExpr(*columns), f"{entity}_id"
        )

    profiles = Profiles(make_profile("business"), make_profile("user"))
    pairs_df = spark.range(900).selectExpr(
        "string(nullif(id % 50, 3)) AS user_id",
        "string(if(id < 600, 1, nullif(id % 45, 4))) AS business_id",
    )
    input_dfs = (
        pairs_df,
        pairs_df.selectExpr("*", "2L AS weight"),
        pairs_df.filter("false"),
    )
    joined_dfs = profiles.attach_all(*input_dfs)
    bytes_before = get_shuffle_write_bytes(spark)
    actual_tables = [df.toArrow() for df in joined_dfs]
    assert get_shuffle_write_bytes(spark) == bytes_before
    for actual, input_df in zip(actual_tables, input_dfs, strict=True):
        assert_same_rows(actual, profiles.attach(input_df))


def test_training_and_scoring_share_one_join_with_large_profiles(
    spark, small_dir, tmp_path, no_broadcast, monkeypatch
):
    export_dir = samples.write_jsonl_export(tmp_path, small_dir)
    workspace = Workspace(spark)
    settings = {
        "network": NetworkSettings(max_rounds=1),
        "trees": BoostingSettings(tree_count=2),
    }
    joined_columns = []
    original_attach = Profiles.attach

    def spy_attach(profiles, pairs):
        joined_columns.extend(pairs.columns)
        return original_attach(profiles, pairs)

    def train_and_predict(file_name: str):
        ratings_file = samples.write_pair_file(
            tmp_path / file_name, small_dir, "ratings", "stars"
        )
        training.train_and_evaluate(
            spark, export_dir, workspace.folder, ratings_file, **settings
        )
        return workspace["rated_predictions"].read()

    monkeypatch.setattr(Profiles, "attach", spy_attach)
    shared_join_df = train_and_predict("first.csv")
    assert joined_columns.count("true_star") == 1
    spark.conf.set(BROADCAST_LIMIT_SETTING, joins.DEFAULT_BROADCAST_LIMIT)
    assert_same_rows(shared_join_df, train_and_predict("second.csv"))
    assert workspace["recommender"].current().number == 2


def test_worker_consumes_all_input_before_yielding_examples(spark, monkeypatch):
    vector_exprs = (
        f"array_repeat(id / 7, {size}) AS {name}"
        for name, size in PROFILE_VECTOR_SIZES.items()
    )
    target_exprs = (f"id % 3 AS {name}" for name in TARGETS)
    examples_df = spark.range(0, 25_000, 1, 1).selectExpr(
        *vector_exprs, *target_exprs, "id % 5 = 0 is_holdout"
    )
    checked_schemas = []
    original_map_in_arrow = type(examples_df).mapInArrow

    def strict_map_in_arrow(df, func, schema):
        def require_input_consumed(input_batches):
            for batch in func(input_batches):
                if next(input_batches, None) is not None:
                    raise ConnectionError("sent a result while input was waiting")
                yield batch

        checked_schemas.append(schema)
        return original_map_in_arrow(df, require_input_consumed, schema)

    monkeypatch.setattr(type(examples_df), "mapInArrow", strict_map_in_arrow)
    assert len(train_network(examples_df, NetworkSettings(max_rounds=1)).curve) == 1
    assert sum("block binary" in schema for schema in checked_schemas) == 2


def test_worker_consumes_all_input_before_yielding_compacted_vectors(monkeypatch):
    input_batches = iter([pa.array([[1.0, 2.0]]), pa.array([[3.0, 4.0], [5.0, 6.0]])])
    monkeypatch.setattr(F, "arrow_udf", lambda func, _: lambda _: func(input_batches))
    output_batches = batches.compacted("vector", 2)
    assert batches.to_matrix(next(output_batches), 2).tolist() == [[1, 2]]
    assert next(input_batches, None) is None
    assert [batches.to_matrix(batch, 2).tolist() for batch in output_batches] == [
        [[3, 4], [5, 6]]
    ]


@pytest.mark.parametrize("count", [0, 1, 50])
def test_spool_batches_preserves_data_with_bounded_memory(count):
    def generate_batches():
        for i in range(count):
            yield pa.record_batch(
                {"value": pa.array(np.arange(100_000) + i).cast("double")}
            )

    bytes_before = pa.total_allocated_bytes()
    for actual, expected in zip(
        batches.spool_batches(generate_batches()), generate_batches(), strict=True
    ):
        assert actual.equals(expected)
        assert pa.total_allocated_bytes() - bytes_before < 10 * expected.nbytes

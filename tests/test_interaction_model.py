"""Tests for interaction network training, early stopping and persistence."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from starcast import runtime
from starcast.layout import PAIR_KEYS, TARGETS
from starcast.models import network_training
from starcast.models.network import load_network, network_from_table
from starcast.models.network_training import (
    NetworkSettings,
    next_round_metrics,
    should_stop,
    train_network,
)
from starcast.models.recommender import build_interaction_examples
from starcast.models.scaler import Scaler
from starcast.operators.batches import BATCH_BYTES_SETTING, reduce_partitions
from starcast.operators.interactions import interaction_targets
from starcast.operators.scoring import with_interactions
from starcast.plans import datasets, sql, training
from starcast.plans.assets import Workspace, load_pretrained_profiles
from starcast.sources.tables import Tables
from tests.comparison import assert_same_rows, run_sql, get_shuffle_write_bytes


@pytest.fixture
def curved_examples(spark):
    """Return examples with nonlinear targets that a linear model cannot fit."""
    points_df = spark.range(0, 12_000, 1, 4).selectExpr(
        "4 * rand(1) - 2 x", "4 * rand(2) - 2 y", "id"
    )
    return points_df.selectExpr(
        "concat(array(x), array_repeat(double(NULL), 61)) AS business_inputs",
        "concat(array(y), array_repeat(7D, 18)) AS user_inputs",
        "1000 * abs(x) AS useful_review",
        "1000 * abs(y) AS funny_review",
        "1000 * x * y AS cool_review",
        "3 AS likes",
        "id % 5 = 0 AS is_holdout",
    )


def test_early_stopping_triggers_five_rounds_after_best_loss():
    curve = []
    for loss in (5, 4, 4, 4.5, 4.2, 4.1, 4.3, 1):
        curve.append(next_round_metrics(curve, 0, loss))
        if should_stop(curve[-1], NetworkSettings()):
            break
    assert (curve[-1].round, curve[-1].best_round) == (7, 2)


def test_sharded_training_fits_nonlinear_targets_and_supports_warm_start(
    curved_examples,
):
    variance = np.var(curved_examples.select(*TARGETS).collect(), axis=0).mean()
    initial_run = train_network(curved_examples, NetworkSettings(max_rounds=2))
    resumed_run = train_network(
        curved_examples, NetworkSettings(max_rounds=6), start=initial_run.network
    )
    assert len(initial_run.curve) == 2
    assert resumed_run.curve[0].holdout_mse < initial_run.curve[-1].holdout_mse
    assert resumed_run.curve[-1].holdout_mse < 0.05 * variance


def test_packing_shards_into_fewer_tasks_preserves_loss_curve(
    curved_examples, monkeypatch
):
    task_counts = []

    def spy_reduce_partitions(shards_df, *args, **kwargs):
        task_counts.append(shards_df.rdd.getNumPartitions())
        return reduce_partitions(shards_df, *args, **kwargs)

    monkeypatch.setattr(network_training, "reduce_partitions", spy_reduce_partitions)
    monkeypatch.setattr(runtime, "TASK_ROWS", 400)
    packed_run = train_network(curved_examples, NetworkSettings(max_rounds=2))
    task_per_shard_run = train_network(
        curved_examples, NetworkSettings(max_rounds=2, tasks=24)
    )
    assert task_counts == [12] * 3 + [24] * 3
    assert np.array(packed_run.curve) == pytest.approx(
        np.array(task_per_shard_run.curve)
    )


def test_scattered_mode_uses_all_examples_without_shuffle(
    spark, curved_examples, monkeypatch
):
    row_counts = []

    def spy_reduce_partitions(*args, **kwargs):
        summary = reduce_partitions(*args, **kwargs)
        row_counts.append(list(summary[0]))
        return summary

    monkeypatch.setattr(network_training, "reduce_partitions", spy_reduce_partitions)
    examples_df = curved_examples.withColumn("copy", expr("explode(sequence(1, 15))"))
    settings = NetworkSettings(max_rounds=6)
    bytes_before = get_shuffle_write_bytes(spark)
    unshuffled_run = train_network(examples_df, settings, scattered=True)
    assert get_shuffle_write_bytes(spark) - bytes_before < 10_000
    assert row_counts == [[144_000, 36_000]] * 7
    shuffled_run = train_network(examples_df, settings)
    assert unshuffled_run.curve[-1].holdout_mse == pytest.approx(
        shuffled_run.curve[-1].holdout_mse, rel=0.2
    )


def test_large_partition_is_sent_to_python_in_small_batches(
    spark, curved_examples, monkeypatch
):
    max_batch_bytes = []
    original_setting = spark.conf.get(BATCH_BYTES_SETTING)

    def spy_reduce_partitions(shards_df, *args, **kwargs):
        max_batch_bytes.extend(
            reduce_partitions(
                shards_df, lambda batches: ((b.nbytes,) for b in batches), max
            )
        )
        return reduce_partitions(shards_df, *args, **kwargs)

    monkeypatch.setattr(network_training, "reduce_partitions", spy_reduce_partitions)
    examples_df = curved_examples.withColumn("copy", expr("explode(sequence(1, 8))"))
    train_network(examples_df, NetworkSettings(max_rounds=1, tasks=1))
    assert max(max_batch_bytes) < 12 * 1024 * 1024
    assert spark.conf.get(BATCH_BYTES_SETTING) == original_setting


def test_cached_examples_have_bounded_block_and_batch_sizes(
    curved_examples, monkeypatch
):
    def raise_with_sizes(shards_df, *_, **__):
        max_block_bytes, total_bytes = shards_df.selectExpr(
            "max(length(block))", "sum(length(block))"
        ).first()
        (max_batch_bytes,) = reduce_partitions(
            shards_df, lambda batches: ((b.nbytes,) for b in batches), max
        )
        raise InterruptedError((max_block_bytes, max_batch_bytes, total_bytes))

    monkeypatch.setattr(network_training, "reduce_partitions", raise_with_sizes)
    with pytest.raises(InterruptedError) as exc_info:
        train_network(curved_examples)
    max_block_bytes, max_batch_bytes, total_bytes = exc_info.value.args[0]
    assert (
        max_block_bytes < 128 * 1024
        and max_batch_bytes < 1280 * 1024
        and total_bytes == 12_000 * 86 * 4
    )


def test_compact_profiles_train_the_same_network(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    targets_df = runtime.materialize(
        interaction_targets(tables["reviews"], tables["tips"])
    )
    profiles = load_pretrained_profiles(tables)
    baseline_network, compact_network = (
        train_network(
            build_interaction_examples(targets_df, variant),
            NetworkSettings(max_rounds=1),
        ).network
        for variant in (profiles, profiles.compact())
    )
    for expected, actual in zip(
        baseline_network.layers, compact_network.layers, strict=True
    ):
        assert np.array_equal(expected.weights, actual.weights) and np.array_equal(
            expected.bias, actual.bias
        )


def test_holdout_targets_do_not_leak_into_training(curved_examples):
    corrupted_df = curved_examples.withColumn(
        "likes", expr("if(is_holdout, 9999, likes)")
    )
    run = train_network(corrupted_df, NetworkSettings(max_rounds=4))
    mean_prediction_df = with_interactions(corrupted_df, run.network).selectExpr(
        "avg(interaction_inputs[3])"
    )
    assert abs(mean_prediction_df.first()[0]) < 100


@pytest.mark.parametrize("tasks", [0, 16])
def test_trained_model_beats_mean_baseline_on_holdout(spark, medium_dir, tasks):
    settings = NetworkSettings(tasks=tasks)
    result_df = training.train_interaction_model(spark, medium_dir, network=settings)
    expected_targets = run_sql(sql.load_statements()["interaction_targets"], medium_dir)
    assert_same_rows(result_df.select(*PAIR_KEYS, *TARGETS), expected_targets)

    result_pdf = result_df.toPandas()
    prediction_columns = [f"predicted_{name}" for name in TARGETS]
    by_pair = result_pdf.groupby(list(PAIR_KEYS))
    assert by_pair[["is_holdout", *prediction_columns]].nunique().max().max() == 1
    assert 0.17 < by_pair.is_holdout.first().mean() < 0.23
    holdout_pdf = result_pdf[result_pdf.is_holdout]
    train_pdf = result_pdf[~result_pdf.is_holdout]
    y_true = holdout_pdf[list(TARGETS)].to_numpy()
    baseline_mse = np.square(y_true - train_pdf[list(TARGETS)].mean().to_numpy()).mean()
    assert (
        np.square(y_true - holdout_pdf[prediction_columns].to_numpy()).mean()
        < 0.95 * baseline_mse
    )


def test_final_holdout_loss_matches_saved_model(spark, medium_dir):
    workspace = Workspace(spark)
    curve = training.interaction_early_stopping(
        spark, medium_dir, workspace.folder
    ).toPandas()
    losses = curve.holdout_mse.to_numpy()
    last_round = curve.iloc[-1]
    assert list(curve["round"]) == list(range(1, len(curve) + 1))
    assert list(curve.best_round) == [losses[:n].argmin() + 1 for n in curve["round"]]
    expected_is_last = (curve["round"] - curve.best_round == 5) | (curve["round"] == 50)
    assert list(curve.is_last) == list(expected_is_last) and last_round.is_last
    assert last_round.fit_mse < curve.fit_mse[0]

    holdout_df = (
        workspace["interaction_targets"]
        .read()
        .join(workspace["held_out_pairs"].read(), [*PAIR_KEYS])
    )
    network = load_network(spark, workspace.path("interaction_model"))
    scored_pdf = with_interactions(
        build_interaction_examples(holdout_df, workspace.profiles()), network
    ).toPandas()
    mse = np.square(
        np.stack(scored_pdf.interaction_inputs) - scored_pdf[list(TARGETS)].to_numpy()
    ).mean()
    assert mse == pytest.approx(last_round.holdout_mse, rel=1e-5)


def test_training_set_is_zero_filled(spark, awkward_dir):
    examples_df = datasets.interaction_training_set(spark, awkward_dir)
    expected = run_sql(sql.load_statements()["zero_filled_examples"], awkward_dir)
    assert_same_rows(examples_df.drop("is_holdout"), expected)


def test_saved_scaler_matches_training_statistics(spark, awkward_dir):
    workspace = Workspace(spark)
    datasets.standardize_features(spark, awkward_dir, workspace.folder)
    scaler = Scaler.load(spark, workspace.path("scaler"))
    stars = run_sql(sql.load_statements()["zero_filled_examples"], awkward_dir)[
        "stars"
    ].to_numpy()
    assert (scaler.mean[0], scaler.variance[0]) == pytest.approx(
        (stars.mean(), stars.var())
    )


@pytest.mark.parametrize("kept_layer, complaint", [(1, "8 outputs"), (2, "81 inputs")])
def test_network_from_table_rejects_shape_mismatch(
    spark, empty_dir, kept_layer, complaint
):
    layers_df = Tables(spark, empty_dir)["interaction_net"].where(
        col("layer_no") == kept_layer
    )
    with pytest.raises(ValueError, match=complaint):
        network_from_table(layers_df)

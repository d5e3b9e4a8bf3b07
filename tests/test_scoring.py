"""Tests for scoring with pretrained and custom models."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.feature import SQLTransformer
from pyspark.sql.functions import array, expr

from starcast.layout import PAIR_KEYS, RATING_INPUTS, TARGETS
from starcast.models.network_training import NetworkSettings
from starcast.models.symmetric_trees import trees_from_table
from starcast.operators.batches import BATCH_BYTES_SETTING, reduce_partitions
from starcast.operators.scoring import with_ratings
from starcast.plans import scoring
from starcast.plans.assets import saved_scorer
from starcast.runtime import create_small_dataframe
from starcast.sources.csv_files import read_predictions
from starcast.sources.tables import Tables, get_table_schema
from tests import samples
from tests.comparison import assert_same_rows, get_executed_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def scorer(spark, small_dir):
    return saved_scorer(Tables(spark, small_dir))


@pytest.fixture
def requests(spark, small_dir):
    return Tables(spark, small_dir)["score_requests"].select(*PAIR_KEYS)


def test_scoring_plan_has_one_python_eval_and_no_shuffle(scorer, requests):
    plan = get_executed_plan(
        scorer.score(requests).filter("prediction > 2").select("prediction")
    )
    assert plan.count("ArrowEvalPython") == 1
    assert "hashpartitioning" not in plan


def test_duplicate_pairs_get_identical_scores_across_batches(scorer, requests):
    duplicated_df = requests.withColumn(
        "copy", expr("explode(sequence(1, 37))")
    ).repartition(5)
    scores_df = scorer.score(duplicated_df).select(*PAIR_KEYS, "raw_score").distinct()
    assert scores_df.count() == requests.distinct().count()


def test_nan_never_exceeds_split_threshold_and_tree_depths_can_differ(spark):
    rows = [(1, ["stars", "fans"], [-1, 0], [1, 2, 3, 4]), (2, ["fans"], [5], [0, 10])]
    trees = trees_from_table(
        create_small_dataframe(spark, rows, get_table_schema("rating_trees"))
    )
    inputs = np.repeat([[np.nan], [0], [5], [6]], len(RATING_INPUTS), axis=1)
    assert list(trees.predict(inputs)) == [1, 2, 4, 14]


def test_trees_reject_unknown_features(spark):
    trees_df = create_small_dataframe(
        spark, [(1, ["shoe_size"], [1], [0, 1])], get_table_schema("rating_trees")
    )
    with pytest.raises(ValueError, match="shoe_size"):
        trees_from_table(trees_df)


def test_scorer_accepts_custom_numpy_models_and_transformers(scorer, requests):
    class StubInteractionModel:
        def predict(self, inputs):
            return inputs[:, [0, 0, 0, 0]]

    class StubRatingModel:
        def predict(self, inputs):
            return inputs[:, 3] + 1

    def make_transformer(*columns: str) -> SQLTransformer:
        return SQLTransformer(statement=f"SELECT *, {', '.join(columns)} FROM __THIS__")

    interaction_models = StubInteractionModel(), make_transformer(
        *(f"coalesce(stars, 0) {t}" for t in TARGETS)
    )
    rating_models = StubRatingModel(), make_transformer("likes + 1 AS raw_score")
    expected_df = scorer.profiles.attach(requests).selectExpr(
        *PAIR_KEYS, "least(coalesce(business_inputs[0], 0) + 1, 5D) AS prediction"
    )
    for interaction_model in interaction_models:
        for rating_model in rating_models:
            scored_df = replace(
                scorer, interaction_model=interaction_model, rating_model=rating_model
            ).score(requests)
            assert_same_rows(scored_df.select(*expected_df.columns), expected_df)


def test_score_pairs_passes_new_interaction_predictions_to_saved_trees(
    spark, small_dir, scorer, tmp_path
):
    pair_file = samples.write_pair_file(
        tmp_path / "pairs.csv", small_dir, "ratings", "stars"
    )
    scored_df = scoring.score_pairs(spark, small_dir, pair_file, str(tmp_path / "out"))
    assert_same_rows(
        scored_df.select(*PAIR_KEYS),
        Tables(spark, small_dir)["ratings"].select(*PAIR_KEYS),
    )

    interactions_df = scored_df.select(
        *PAIR_KEYS, array(*TARGETS).alias("interaction_inputs")
    )
    expected_df = with_ratings(
        scorer.profiles.attach(interactions_df), scorer.rating_model
    )
    written_df = read_predictions(spark, str(tmp_path / "out"))
    assert collect_sorted_rows(written_df) == collect_sorted_rows(
        scored_df.drop(*TARGETS)
    )
    assert_same_rows(written_df, expected_df.select(*written_df.columns))


def test_score_pairs_uses_one_python_worker_per_task(
    spark, small_dir, tmp_path, monkeypatch
):
    def raise_with_worker_count(pairs_df, model):
        raise InterruptedError(
            get_executed_plan(with_ratings(pairs_df, model)).count("ArrowEvalPython")
        )

    monkeypatch.setattr(scoring, "with_ratings", raise_with_worker_count)
    pair_file = samples.write_pair_file(
        tmp_path / "pairs.csv", small_dir, "ratings", "stars"
    )
    settings = NetworkSettings(max_rounds=1)
    with pytest.raises(InterruptedError, match="^1$"):
        scoring.score_pairs(
            spark, small_dir, pair_file, str(tmp_path / "out"), network=settings
        )


def test_score_pairs_limits_arrow_batch_size(spark, small_dir, tmp_path, monkeypatch):
    def raise_with_max_batch_bytes(pairs_df, _):
        replicated_df = pairs_df.crossJoin(spark.range(20)).coalesce(1)
        (max_bytes,) = reduce_partitions(
            replicated_df, lambda batches: ((b.nbytes,) for b in batches), max
        )
        raise InterruptedError(max_bytes)

    monkeypatch.setattr(scoring, "with_ratings", raise_with_max_batch_bytes)
    pair_file = samples.write_pair_file(
        tmp_path / "pairs.csv", small_dir, "ratings", "stars"
    )
    settings = NetworkSettings(max_rounds=1)
    original_limit = spark.conf.get(BATCH_BYTES_SETTING)
    with pytest.raises(InterruptedError) as exc_info:
        scoring.score_pairs(
            spark, small_dir, pair_file, str(tmp_path / "out"), network=settings
        )
    assert exc_info.value.args[0] < 1280 * 1024
    assert spark.conf.get(BATCH_BYTES_SETTING) == original_limit

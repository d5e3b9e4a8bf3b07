"""Tests for rating model holdout accuracy and persistence."""

from collections import defaultdict
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from starcast.functions.ratings import fold
from starcast.layout import PAIR_KEYS, RATING_INPUTS
from starcast.models.boosting import BoostedTrees, BoostingSettings
from starcast.models.embedder import CategoryEmbedder, EmbeddingSettings
from starcast.models.factors import FactorModel, FactorSettings
from starcast.models.recommender import Recommender
from starcast.operators.pairs import select_labelled
from starcast.operators.scoring import with_ratings
from starcast.plans import evaluation, experiments, scoring, tags, training
from starcast.plans.assets import Workspace, with_pretrained_inputs
from starcast.runtime import materialize
from starcast.sources.csv_files import write_csv
from starcast.sources.store import COMMIT_MARKER
from starcast.sources.tables import COLUMNS, Tables
from tests import samples
from tests.comparison import assert_same_rows, collect_sorted_rows


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def compute_relative_error(scored_df) -> float:
    """Validate the predictions and return test RMSE relative to the training-mean baseline."""
    pdf = scored_df.toPandas()
    assert pdf.prediction.between(1, 5).all()
    assert (
        pdf.groupby(list(PAIR_KEYS))[["fold", "prediction"]].nunique().max().max() == 1
    )
    test_pdf = pdf[pdf.fold == "test"]
    train_mean = pdf[pdf.fold == "train"].true_star.mean()
    return rmse(test_pdf.prediction - test_pdf.true_star) / rmse(
        train_mean - test_pdf.true_star
    )


@pytest.fixture
def fan_examples(spark):
    """Return examples whose rating depends only on whether `fans` is null, zero or positive."""
    fans_df = spark.range(600).selectExpr("double(nullif(id % 3, 2)) AS fans")
    return fans_df.selectExpr(
        "array_repeat(fans, 19) AS user_inputs",
        "coalesce(1 + 2 * fans, 5D) AS true_star",
    )


def test_trees_distinguish_null_from_zero(fan_examples):
    model = BoostedTrees.fit(fan_examples, ["fans"], BoostingSettings(tree_count=2))
    scores_df = (
        model.transform(fan_examples).select("true_star", "raw_score").distinct()
    )
    assert collect_sorted_rows(scores_df) == [(1, 1), (3, 3), (5, 5)]


def test_trees_distinguish_rare_nulls_from_rare_zeros(spark):
    train_df = spark.range(8000).selectExpr(
        "id",
        "array_repeat(double(nullif(id % 100, 99)), 19) AS user_inputs",
        "CASE id % 100 WHEN 99 THEN 5D WHEN 0 THEN 1D ELSE 3D END AS true_star",
    )
    model = BoostedTrees.fit(
        train_df, ["fans", "num_elite"], BoostingSettings(tree_count=2)
    )
    scores = dict(
        model.transform(train_df).groupBy("true_star").avg("raw_score").collect()
    )
    assert scores[5] == pytest.approx(5) and scores[1] < 3
    assert model.flagged == (0,)


def test_min_leaf_size_is_enforced_on_small_datasets(fan_examples):
    settings = BoostingSettings(tree_count=1, min_leaf_rows=301)
    scored_df = BoostedTrees.fit(fan_examples, ["fans"], settings).transform(
        fan_examples
    )
    assert collect_sorted_rows(scored_df.select("raw_score").distinct()) == [(3,)]


def test_truncated_ensemble_matches_model_fit_with_fewer_trees(
    spark, fan_examples, tmp_path
):
    large_model, small_model = (
        BoostedTrees.fit(
            fan_examples, ["fans"], BoostingSettings(tree_count, max_depth=1)
        )
        for tree_count in (6, 3)
    )
    large_model.first(3).save(spark, str(tmp_path))
    loaded_model = BoostedTrees.load(spark, str(tmp_path))
    assert_same_rows(
        loaded_model.transform(fan_examples), small_model.transform(fan_examples)
    )


@pytest.fixture(scope="module")
def trained(spark, medium_dir, tmp_path_factory):
    """Run the training job once and return its input file, predictions and model path."""
    run_dir = tmp_path_factory.mktemp("trained")
    ratings_file = samples.write_pair_file(
        run_dir / "r.csv", medium_dir, "ratings", "stars"
    )
    scored_df = materialize(
        training.train_rating_model(spark, medium_dir, ratings_file, str(run_dir))
    )
    return SimpleNamespace(
        ratings_file=ratings_file, scored=scored_df, model=f"{run_dir}/rating_model"
    )


def test_rating_model_beats_mean_baseline_and_is_saved(spark, medium_dir, trained):
    scored_df = trained.scored
    tables = Tables(spark, medium_dir)
    assert compute_relative_error(scored_df) < 0.94

    model = BoostedTrees.load(spark, trained.model)
    rescored_df = with_ratings(
        with_pretrained_inputs(tables, select_labelled(tables["ratings"])), model
    )
    assert model.inputs == RATING_INPUTS
    assert_same_rows(
        rescored_df.select(*PAIR_KEYS, "true_star", "prediction"),
        scored_df.drop("fold"),
    )


def test_fit_is_independent_of_row_order_and_test_labels(
    spark, medium_dir, trained, tmp_path
):
    ratings_df = select_labelled(Tables(spark, medium_dir)["ratings"])
    perturbed_path = str(tmp_path / "spoilt")
    perturbed_stars = when(fold() == "test", 1.0).otherwise(col("true_star"))
    write_csv(
        ratings_df.withColumn("true_star", perturbed_stars).repartition(5),
        perturbed_path,
    )
    rescored_df = training.train_rating_model(spark, medium_dir, perturbed_path)
    assert_same_rows(rescored_df.drop("true_star"), trained.scored.drop("true_star"))


def test_parallel_training_preserves_accuracy(spark, medium_dir, trained):
    settings = BoostingSettings(tasks=24)
    scored_df = training.train_rating_model(
        spark, medium_dir, trained.ratings_file, trees=settings
    )
    assert compute_relative_error(scored_df) < 0.94


def test_scoring_jobs_use_saved_model(spark, medium_dir, trained, tmp_path):
    paths = trained.model, trained.ratings_file, str(tmp_path / "scores"), str(tmp_path)
    served_df = scoring.score_with_trained_model(spark, medium_dir, *paths)
    assert_same_rows(served_df.dropna(subset="true_star"), trained.scored.drop("fold"))
    frozen_df = scoring.score_pairs_frozen(
        spark, medium_dir, str(tmp_path), trained.model
    )
    joined_pdf = frozen_df.join(
        served_df.withColumnRenamed("prediction", "served"), list(PAIR_KEYS)
    ).toPandas()
    assert len(joined_pdf) and (joined_pdf.prediction == joined_pdf.served).all()


def test_end_to_end_training_resumes_after_interruption(
    spark, medium_dir, tmp_path, monkeypatch
):
    export_dir = samples.write_jsonl_export(tmp_path, medium_dir)
    workspace = Workspace(spark)
    ratings_file = samples.write_pair_file(
        tmp_path / "ratings.csv", medium_dir, "ratings", "stars"
    )

    def interrupt(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BoostedTrees, "save", interrupt)
        training.train_and_evaluate(spark, export_dir, workspace.folder)
    assert not workspace["recommender"].exists()
    for completed_stage in ("learn_tag_vectors", "train_network"):
        monkeypatch.setattr(training, completed_stage, interrupt)
    report = training.train_and_evaluate(spark, export_dir, workspace.folder).collect()

    stored_df = workspace["rated_predictions"].read()
    assert (
        stored_df.count()
        == select_labelled(Tables(spark, medium_dir)["ratings"]).count()
    )
    assert compute_relative_error(stored_df) < 0.94
    pdf = stored_df.toPandas()
    for fold_name, row_count, model_rmse, baseline_rmse, *error_histogram in report:
        labels = pdf.true_star[pdf.fold == fold_name]
        errors = pdf.prediction - pdf.true_star
        assert row_count == len(labels)
        assert model_rmse == pytest.approx(rmse(errors[labels.index]))
        assert baseline_rmse == pytest.approx(
            rmse(labels - pdf.true_star[pdf.fold == "train"].mean())
        )
        assert error_histogram == list(
            np.bincount(errors[labels.index].abs().astype(int), minlength=5)
        )

    served_df = scoring.score_with_recommender(
        spark, workspace.folder, ratings_file, f"{export_dir}/out"
    )
    assert stored_df.select(*PAIR_KEYS, "prediction").subtract(served_df).isEmpty()
    metrics = evaluation.rating_rmse(
        spark, medium_dir, workspace.path("recommender")
    ).first()
    assert metrics.rmse == pytest.approx(rmse(pdf.prediction - pdf.true_star))


def test_model_bundle_round_trips_and_fails_to_load_if_incomplete(
    spark, awkward_dir, tmp_path
):
    settings = BoostingSettings(min_leaf_rows=4)
    output_dir = str(tmp_path)
    pdf = training.save_and_reload_models(
        spark, awkward_dir, output_dir, trees=settings
    ).toPandas()
    assert len(pdf) == len(samples.read_rows(awkward_dir, "score_requests"))
    assert (pdf.prediction_before == pdf.prediction_after).all()
    assert (
        pdf.prediction_after.between(1, 5).all() and pdf.prediction_after.nunique() > 1
    )

    path = str(tmp_path / "recommender")
    Recommender.load(spark, path).save(spark, path)
    Path(path, "v000002", "rating_model", "v000001", COMMIT_MARKER).unlink()
    with pytest.raises(ValueError, match="lacks rating_model"):
        Recommender.load(spark, path)


def test_tuning_metrics_match_stored_predictions_and_best_model_is_saved(
    spark, medium_dir
):
    workspace = Workspace(spark)
    grid_pdf = experiments.tune_rating_model(
        spark, medium_dir, workspace.folder
    ).toPandas()
    (best,) = grid_pdf[grid_pdf.chosen].itertuples()
    assert len(grid_pdf) == 6 and list(grid_pdf.test_rmse.notna()) == list(
        grid_pdf.chosen
    )
    assert (
        best.validation_rmse
        == grid_pdf.validation_rmse.min()
        < 0.94 * best.baseline_rmse
    )
    assert (grid_pdf.groupby("max_depth").train_rmse.diff().dropna() < 0).all()

    pdf = workspace["tuning_predictions"].read().toPandas()
    errors_by_trial = (pdf.prediction - pdf.true_star).groupby(
        [pdf.max_depth, pdf.tree_count]
    )
    assert list(errors_by_trial.apply(rmse)) == pytest.approx(
        list(grid_pdf.validation_rmse)
    )
    best_model = BoostedTrees.load(spark, workspace.path("rating_model")).ensemble
    assert best_model.getNumTrees == best.tree_count


def test_every_feature_set_beats_mean_baseline(spark, medium_dir):
    report_pdf = experiments.retrain_feature_ablation(spark, medium_dir).toPandas()
    feature_counts = {
        "plain": 31,
        "with_category": 81,
        "with_interaction": 35,
        "all": 85,
    }
    assert dict(zip(report_pdf.feature_set, report_pdf.input_count)) == feature_counts
    assert report_pdf.validation_count.nunique() == 1
    assert (report_pdf.rmse < 0.94 * report_pdf.baseline_rmse).all()


def test_backtest_predicts_the_last_year(spark, medium_dir):
    ratings_pdf = select_labelled(
        Tables(spark, medium_dir)["ratings"], "rated_at"
    ).toPandas()
    is_last_year = ratings_pdf.rated_at.dt.year == ratings_pdf.rated_at.max().year
    scored_pdf = experiments.backtest_rating_model(spark, medium_dir).toPandas()
    assert len(scored_pdf) == is_last_year.sum()
    baseline_rmse = rmse(
        scored_pdf.true_star - ratings_pdf.true_star[~is_last_year].mean()
    )
    assert rmse(scored_pdf.prediction - scored_pdf.true_star) < 0.98 * baseline_rmse


def test_backtest_does_not_leak_current_or_future_labels(spark, small_dir, tmp_path):
    settings = BoostingSettings(tree_count=4, max_depth=6, min_leaf_rows=1)
    original_df = experiments.backtest_rating_model(spark, small_dir, settings).drop(
        "true_star"
    )
    cutoff = sorted(row.rated_at for row in original_df.collect())[
        original_df.count() // 3
    ]
    tables = {name: samples.read_rows(small_dir, name) for name in COLUMNS}
    for row in tables["ratings"]:
        if row["stars"] and row["rated_at"] >= cutoff:
            row["stars"] = 6 - row["stars"]
    perturbed_dir = samples.write_tables(tmp_path, **tables)
    perturbed_df = experiments.backtest_rating_model(
        spark, perturbed_dir, settings
    ).drop("true_star")
    cutoff_filter = f"rated_at <= TIMESTAMP_NTZ '{cutoff}'"
    assert collect_sorted_rows(
        perturbed_df.where(cutoff_filter)
    ) == collect_sorted_rows(original_df.where(cutoff_filter))
    assert collect_sorted_rows(perturbed_df) != collect_sorted_rows(original_df)


def test_embedding_tuning_saves_all_trials_and_best_model(spark, medium_dir, empty_dir):
    workspace = Workspace(spark)
    rows = experiments.tune_category_embedding(
        spark, medium_dir, workspace.folder
    ).collect()
    counts = np.array(
        [row[1] for row in tags.tag_vocabulary(spark, medium_dir).collect()]
    )
    assert {row[:3] for row in rows} == {
        (n, a, 31 + n) for n in (32, 50) for a in (1e-3, 0.1)
    }
    for size, smoothing, _, mean_weight, validation_rmse, baseline_rmse, _ in rows:
        trial = Workspace(spark, workspace.path(f"embedding_trials/{size}_{smoothing}"))
        stored_pdf = trial["validation_predictions"].read().toPandas()
        assert validation_rmse == pytest.approx(
            rmse(stored_pdf.prediction - stored_pdf.true_star)
        )
        assert validation_rmse < 0.94 * baseline_rmse
        assert mean_weight == pytest.approx(
            np.mean(smoothing / (smoothing + counts / len(counts)))
        )
        assert len(trial["embedded_businesses"].read().columns) == 13 + size
    (best,) = (row for row in rows if row.chosen)
    assert best.validation_rmse == min(row.validation_rmse for row in rows)
    embedder = CategoryEmbedder.load(spark, workspace.path("chosen_embedder"))
    assert embedder.settings == EmbeddingSettings(*best[:2])
    assert experiments.tune_category_embedding(spark, empty_dir).collect() == []


@pytest.mark.parametrize("shuffled", [False, True])
def test_biases_match_reference_implementation(spark, awkward_dir, request, shuffled):
    if shuffled:
        request.getfixturevalue("no_broadcast")
    ratings = [row for row in samples.read_rows(awkward_dir, "ratings") if row["stars"]]
    mean = np.mean([row["stars"] for row in ratings])
    bias = defaultdict(float)
    expected = {}
    for entity_type, other_type in [("business", "user"), ("user", "business")] * 10:
        residuals = defaultdict(list)
        for row in ratings:
            residual = row["stars"] - mean - bias[other_type, row[f"{other_type}_id"]]
            residuals[entity_type, row[f"{entity_type}_id"]].append(residual)
        for entity, values in residuals.items():
            bias[entity] = sum(values) / (len(values) + 5)
            expected[(*entity, len(values))] = mean + bias[entity]
    actual = experiments.fit_rating_biases(spark, awkward_dir).collect()
    assert {row[:3]: row.adjusted_stars for row in actual} == pytest.approx(
        expected, rel=1e-12
    )


def test_factor_model_beats_mean_baseline_and_is_saved(spark, medium_dir):
    workspace = Workspace(spark)
    scored_df = experiments.rating_factor_baseline(spark, medium_dir, workspace.folder)
    assert compute_relative_error(scored_df) < 0.98
    model = FactorModel.load(spark, workspace.path("factor_model"))
    assert_same_rows(model.transform(scored_df.drop("prediction")), scored_df)
    cold_start_row = model.transform(
        spark.sql("SELECT 'nobody' user_id, 'nowhere' business_id")
    ).first()
    train_mean = (
        scored_df.where("fold = 'train'").selectExpr("avg(true_star)").first()[0]
    )
    assert cold_start_row.prediction == pytest.approx(train_mean)


def test_latent_factors_capture_preferences_that_biases_cannot(spark):
    ratings_df = spark.range(3600).selectExpr(
        "string(id DIV 60) AS user_id",
        "string(id % 60) AS business_id",
        "if(id DIV 60 % 2 = id % 2, 5D, 1D) AS true_star",
    )
    model = FactorModel.fit(ratings_df, FactorSettings(factor_damping=2.0))
    pdf = model.transform(ratings_df).toPandas()
    assert rmse(pdf.prediction - pdf.true_star) < 0.2


@pytest.mark.parametrize(
    "job",
    [
        training.train_interaction_model,
        training.interaction_early_stopping,
        training.save_and_reload_models,
        experiments.tune_rating_model,
        experiments.retrain_feature_ablation,
        experiments.backtest_rating_model,
        experiments.fit_rating_biases,
        experiments.rating_factor_baseline,
    ],
)
def test_empty_training_data_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []

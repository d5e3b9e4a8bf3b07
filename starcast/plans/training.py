"""Jobs that train and save the models.

`seed` controls the fold and holdout assignment of each pair. `network` and `trees` hold the
hyperparameters of the interaction model and the rating model. `multiline` allows line breaks in
quoted CSV ids, but limits parallelism to one task per file.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starcast.functions.ratings import SEED, fold, is_holdout
from starcast.functions.vectors import unpack_vector
from starcast.layout import PAIR_KEYS, TARGETS
from starcast.models.boosting import BoostedTrees, BoostingSettings
from starcast.models.embedder import CategoryEmbedder, drop_descriptive_columns
from starcast.models.network import Network, load_network, save_network
from starcast.models.network_training import NetworkSettings, TrainingRun, train_network
from starcast.models.recommender import (
    Recommender,
    as_rating_examples,
    build_interaction_examples,
    build_training_pairs,
)
from starcast.models.word_vectors import learn_tag_vectors
from starcast.operators.features import user_features
from starcast.operators.interactions import interaction_targets, select_targets
from starcast.operators.metrics import build_fold_report
from starcast.operators.pairs import Profiles, select_labelled
from starcast.operators.scoring import Scorer, with_interactions, with_ratings
from starcast.plans.assets import (
    Workspace,
    load_business_features,
    load_profiles_and_network,
)
from starcast.plans.features import store_export
from starcast.runtime import materialize, create_small_dataframe, run_concurrently
from starcast.sources import files
from starcast.sources.csv_files import read_pairs
from starcast.sources.json_lines import JsonExport
from starcast.sources.tables import Tables


def _fit_network(
    targets: DataFrame, profiles: Profiles, network: NetworkSettings, seed: int
) -> TrainingRun:
    examples = build_interaction_examples(targets, profiles.compact(), seed)
    return train_network(examples, network, scattered=not profiles.are_small)


def _fit_trees(
    ratings: DataFrame,
    profiles: Profiles,
    network: Network,
    trees: BoostingSettings,
    seed: int,
    to_score: Sequence[DataFrame] = (),
) -> tuple[BoostedTrees, list[DataFrame]]:
    """Fit the rating model, reusing its join to add profile vectors to the `to_score` tables."""
    pairs = build_training_pairs(ratings, seed)
    training_df, *enriched_dfs = profiles.attach_all(pairs, *to_score)
    examples = as_rating_examples(training_df, network, seed)
    return BoostedTrees.fit(examples, settings=trees, rows=pairs.count()), enriched_dfs


def _read_labelled_pairs(
    spark: SparkSession, ratings_file: str, multiline: bool
) -> DataFrame:
    pairs = read_pairs(spark, ratings_file, multiline)
    if "true_star" not in pairs.columns:
        raise ValueError(f"{ratings_file} has no column of stars to learn from")
    return pairs.filter("true_star IS NOT NULL")


def store_interaction_model(
    tables: Tables, workspace: Workspace, settings: NetworkSettings, seed: int
) -> tuple[TrainingRun, DataFrame, Profiles]:
    """Train the network on the stored tables, save it, and return the run, targets and profiles."""
    workspace.provide(
        tables, "embedded_businesses", "user_features", "interaction_targets"
    )
    targets = workspace["interaction_targets"].read().select(*PAIR_KEYS, *TARGETS)
    profiles = workspace.profiles()
    run = _fit_network(targets, profiles, settings, seed)
    save_network(
        tables.spark,
        run.network,
        workspace.path("interaction_model"),
        **asdict(settings),
    )
    return run, targets, profiles


def train_interaction_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    network: NetworkSettings = NetworkSettings(),
) -> DataFrame:
    """Train and save the model that predicts votes and likes for any user-business pair.

    Returns every target row with its holdout flag and the model's four predictions.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    run, targets, profiles = store_interaction_model(tables, workspace, network, seed)
    scored_df = with_interactions(
        build_interaction_examples(targets, profiles, seed), run.network
    )
    prediction_cols = unpack_vector(
        "interaction_inputs", (f"predicted_{name}" for name in TARGETS)
    )
    return scored_df.select(*targets.columns, "is_holdout", *prediction_cols)


def interaction_early_stopping(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    network: NetworkSettings = NetworkSettings(cooling=1.0, min_gain=0.0),
) -> DataFrame:
    """Train the interaction model with early stopping and return its loss curve.

    By default the learning rate does not decay, and any decrease in holdout error counts as an
    improvement. Saves the final model and the holdout pairs.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    run, targets, _ = store_interaction_model(tables, workspace, network, seed)
    workspace["held_out_pairs"].write(
        targets.filter(is_holdout(seed)).select(*PAIR_KEYS).distinct()
    )
    evaluated_steps = [step for step in run.curve if not math.isnan(step.holdout_mse)]
    rows = [(*step, step.round == len(run.curve)) for step in evaluated_steps]
    schema = (
        "round int, fit_mse double, holdout_mse double, best_round int, is_last boolean"
    )
    return create_small_dataframe(spark, rows, schema)


def train_rating_model(
    spark: SparkSession,
    data_dir: str,
    ratings_file: str,
    output_dir: str | None = None,
    seed: int = SEED,
    trees: BoostingSettings = BoostingSettings(),
    multiline: bool = False,
) -> DataFrame:
    """Train and save the rating model on a CSV of rated pairs, and score all three folds.

    Features are derived from the supplied tag vectors and interaction model.
    """
    ratings, (profiles, network) = run_concurrently(
        spark,
        lambda: _read_labelled_pairs(spark, ratings_file, multiline),
        lambda: load_profiles_and_network(Tables(spark, data_dir)),
    )
    model, (enriched_df,) = _fit_trees(
        ratings, profiles, network, trees, seed, to_score=[ratings]
    )
    model.save(
        spark, Workspace(spark, output_dir).path("rating_model"), **asdict(trees)
    )
    examples = as_rating_examples(enriched_df, network, seed)
    return with_ratings(examples, model).select(
        *PAIR_KEYS, "true_star", "fold", "prediction"
    )


def train_and_evaluate(
    spark: SparkSession,
    export_dir: str,
    output_dir: str,
    ratings_file: str | None = None,
    seed: int = SEED,
    network: NetworkSettings = NetworkSettings(),
    trees: BoostingSettings = BoostingSettings(),
    multiline: bool = False,
) -> DataFrame:
    """Train a recommender from raw files, save it and its predictions, and return fold metrics.

    `export_dir` contains the six JSON Lines sources and, unless `ratings_file` is given,
    `ratings.csv`. Each stage records a fingerprint of its inputs, so a resumed run skips completed
    stages, and changing files or settings reruns only the affected stages.
    """
    export = JsonExport(spark, export_dir)
    workspace = Workspace(spark, output_dir)
    ratings_file = ratings_file or f"{export_dir}/ratings.csv"
    ratings, _ = run_concurrently(
        spark,
        lambda: _read_labelled_pairs(spark, ratings_file, multiline),
        lambda: store_export(export, workspace),
    )
    _run_embedding_stage(workspace, seed)
    profiles = workspace.profiles()
    _run_interaction_stage(workspace, profiles, network, seed)

    bundle = workspace["recommender"]
    labels_fingerprint = files.fingerprint(spark, ratings_file)
    fingerprint = workspace.stamp(
        "interaction_model", labels=labels_fingerprint, trees=trees
    )
    if bundle.is_made_from(fingerprint):
        models, enriched_df = Recommender.load(spark, bundle.path), None
    else:
        embedder = CategoryEmbedder.load(spark, workspace.path("embedder"))
        interaction_model = load_network(spark, workspace.path("interaction_model"))
        rating_model, (enriched_df,) = _fit_trees(
            ratings, profiles, interaction_model, trees, seed, to_score=[ratings]
        )
        models = Recommender(embedder, interaction_model, rating_model)
        models.save(spark, bundle.path, made_from=fingerprint)

    def predict_ratings() -> DataFrame:
        scorer = Scorer(profiles, models.interaction_model, models.rating_model)
        scored_df = (
            scorer.score(ratings)
            if enriched_df is None
            else scorer.score_attached(enriched_df)
        )
        return scored_df.select(
            *PAIR_KEYS, "true_star", fold(seed).alias("fold"), "prediction"
        )

    predictions = workspace["rated_predictions"].write_once(
        workspace.stamp("recommender"), predict_ratings
    )
    return build_fold_report(predictions)


def _run_embedding_stage(workspace: Workspace, seed: int) -> None:
    businesses = workspace["business_features"].read()
    vectors = workspace["tag_vectors"].write_once(
        workspace.stamp("business_features", seed=seed),
        lambda: learn_tag_vectors(businesses, seed=seed),
    )
    fingerprint = workspace.stamp("tag_vectors")
    if not workspace["embedded_businesses"].is_made_from(fingerprint):
        workspace.store_embedding(businesses, vectors, made_from=fingerprint)


def _run_interaction_stage(
    workspace: Workspace, profiles: Profiles, network: NetworkSettings, seed: int
) -> None:
    inputs = ("embedded_businesses", "user_features", "interactions")
    fingerprint = workspace.stamp(*inputs, network=network, seed=seed)
    model_output = workspace["interaction_model"]
    if not model_output.is_made_from(fingerprint):
        targets = select_targets(workspace["interactions"].read())
        run = _fit_network(targets, profiles, network, seed)
        save_network(
            workspace.spark, run.network, model_output.path, made_from=fingerprint
        )


def save_and_reload_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    network: NetworkSettings = NetworkSettings(),
    trees: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Train a recommender, save it as one bundle, and score with the original and reloaded models.

    Returns both predictions for each request, so the save/load round trip can be verified.
    """
    tables = Tables(spark, data_dir)
    businesses = load_business_features(tables)
    users = user_features(tables["user_profiles"])
    vectors, targets = run_concurrently(
        spark,
        lambda: materialize(learn_tag_vectors(tables["businesses"], seed=seed)),
        lambda: interaction_targets(tables["reviews"], tables["tips"]),
    )
    embedder, embeddings = CategoryEmbedder.fit_transform(
        drop_descriptive_columns(businesses), vectors
    )
    profiles = Profiles.of(embeddings, users)
    run = _fit_network(targets, profiles, network, seed)
    rating_model, _ = _fit_trees(
        select_labelled(tables["ratings"]), profiles, run.network, trees, seed
    )

    path = Workspace(spark, output_dir).path("recommender")
    Recommender(embedder, run.network, rating_model).save(spark, path, seed=seed)
    scorers = {
        "prediction_before": Scorer(profiles, run.network, rating_model),
        "prediction_after": Recommender.load(spark, path).scorer(businesses, users),
    }
    requests = tables["score_requests"].select("request_id", *PAIR_KEYS)
    for name, scorer in scorers.items():
        requests = scorer.score(requests).select(
            *requests.columns, col("prediction").alias(name)
        )
    return requests

"""Rating model experiments: hyperparameter tuning, feature ablation, backtesting and baselines."""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    struct,
    when,
    year,
)

from starcast.functions.ratings import (
    FOLDS,
    SEED,
    clamp_stars,
    fold,
    prediction_error,
    root_mean_square,
)
from starcast.layout import (
    BUSINESS_INPUTS,
    PAIR_KEYS,
    NON_CATEGORY_INPUTS,
    PROFILE_INPUTS,
    RATING_INPUTS,
    TARGETS,
    USER_INPUTS,
    profile_inputs,
)
from starcast.models.boosting import (
    BoostedTrees,
    BoostingSettings,
    max_concurrent_fits,
    merge_repeated_ratings,
)
from starcast.models.embedder import (
    CategoryEmbedder,
    EmbeddingSettings,
    drop_descriptive_columns,
    build_weighted_vectors,
)
from starcast.models.factors import FactorModel, FactorSettings, fit_biases
from starcast.models.recommender import build_rating_examples, build_training_pairs
from starcast.models.word_vectors import learn_tag_vectors
from starcast.operators.features import user_features
from starcast.operators.history import with_point_in_time_stats
from starcast.operators.pairs import (
    Profiles,
    assemble_inputs,
    build_business_vectors,
    select_labelled,
    build_user_vectors,
)
from starcast.operators.scoring import with_ratings
from starcast.plans.assets import (
    Workspace,
    load_business_features,
    load_pretrained_profiles,
    load_profiles_and_network,
)
from starcast.runtime import materialize, create_small_dataframe, run_concurrently
from starcast.sources.tables import Tables

DEPTHS = (3, 6)
TREE_COUNTS = (10, 20, 40)
EMBEDDING_SIZES = (32, 50)
SMOOTHINGS = (0.001, 0.1)

FEATURE_SETS = {
    "plain": NON_CATEGORY_INPUTS,
    "with_category": PROFILE_INPUTS,
    "with_interaction": (*TARGETS, *NON_CATEGORY_INPUTS),
    "all": RATING_INPUTS,
}

# Maps all-time profile aggregates to the point-in-time columns that replace them in a backtest.
POINT_IN_TIME_INPUTS = {
    "stars": "business_average",
    "business_review_count": "business_count",
    "average_stars": "user_average",
    "user_review_count": "user_count",
}


def _mean_stars_by_fold(ratings: DataFrame, seed: int) -> dict[str, float]:
    """Return the mean star rating of each non-empty fold."""
    return dict(ratings.groupBy(fold(seed)).agg(avg("true_star")).collect())


def _prepare_examples(
    spark: SparkSession, data_dir: str, seed: int
) -> tuple[DataFrame, DataFrame, dict[str, float]]:
    """Return the training examples, all examples and the mean star rating per fold.

    The training examples are materialized for reuse across candidate models.
    """
    tables = Tables(spark, data_dir)
    ratings = select_labelled(tables["ratings"])
    models = load_profiles_and_network(tables)
    training = materialize(
        build_rating_examples(build_training_pairs(ratings, seed), *models, seed)
    )
    return (
        training,
        build_rating_examples(ratings, *models, seed),
        _mean_stars_by_fold(ratings, seed),
    )


def _predict_with_models(
    examples: DataFrame,
    models: Mapping[tuple, BoostedTrees],
    key_columns: Sequence[str],
) -> DataFrame:
    """Score the examples with every model in a single pass.

    Returns one row per example and model, with the model's key in `key_columns`.
    """
    structs = []
    for index, (model_key, model) in enumerate(models.items()):
        examples = model.transform(examples).withColumnRenamed(
            "raw_score", f"score_{index}"
        )
        key_fields = (
            lit(value).alias(name) for value, name in zip(model_key, key_columns)
        )
        structs.append(
            struct(*key_fields, clamp_stars(col(f"score_{index}")).alias("prediction"))
        )
    return examples.select(*PAIR_KEYS, "true_star", "fold", inline(array(*structs)))


def _fold_rmse(fold_name: str, error: Column) -> Column:
    return root_mean_square(when(col("fold") == fold_name, error))


def tune_rating_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depths: Sequence[int] = DEPTHS,
    tree_counts: Sequence[int] = TREE_COUNTS,
    seed: int = SEED,
    tasks: int = 0,
) -> DataFrame:
    """Grid-search depth and tree count on the validation fold, then test and save the best model.

    Boosting is additive, so one fit per depth covers all tree counts. Validation predictions are
    written for every candidate.
    """
    schema = """max_depth int, tree_count int, train_rmse double, validation_rmse double,
                baseline_rmse double, chosen boolean, test_rmse double"""
    training, examples, fold_means = _prepare_examples(spark, data_dir, seed)
    if set(fold_means) != set(FOLDS):
        return create_small_dataframe(spark, [], schema)
    test = examples.filter("fold = 'test'")
    pair_count = training.count()

    def fit(depth: int) -> BoostedTrees:
        settings = BoostingSettings(max(tree_counts), depth, seed=seed, tasks=tasks)
        return BoostedTrees.fit(training, settings=settings, rows=pair_count)

    fits = (partial(fit, depth) for depth in depths)
    full_models = dict(
        zip(
            depths,
            run_concurrently(
                spark, *fits, at_once=max_concurrent_fits(spark, pair_count)
            ),
        )
    )
    models = {
        (depth, size): full_models[depth].first(size)
        for depth in depths
        for size in tree_counts
    }
    predictions = materialize(
        _predict_with_models(
            examples.filter("fold != 'test'"), models, ("max_depth", "tree_count")
        )
    )
    results = (
        predictions.groupBy("max_depth", "tree_count")
        .agg(
            _fold_rmse("train", prediction_error()),
            _fold_rmse("validation", prediction_error()).alias("validation_rmse"),
            _fold_rmse("validation", col("true_star") - fold_means["train"]),
        )
        .collect()
    )
    best = min(
        results, key=lambda row: (row.validation_rmse, row.tree_count, row.max_depth)
    )
    best_model = models[best.max_depth, best.tree_count]

    workspace = Workspace(spark, output_dir)
    (test_rmse,), *_ = run_concurrently(
        spark,
        lambda: with_ratings(test, best_model)
        .agg(root_mean_square(prediction_error()))
        .first(),
        lambda: best_model.save(spark, workspace.path("rating_model"), seed=seed),
        lambda: workspace["tuning_predictions"].write(
            predictions.filter("fold = 'validation'")
        ),
    )
    rows = [
        (*row, row is best, test_rmse if row is best else None)
        for row in sorted(results)
    ]
    return create_small_dataframe(spark, rows, schema)


def tune_category_embedding(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sizes: Sequence[int] = EMBEDDING_SIZES,
    smoothings: Sequence[float] = SMOOTHINGS,
    seed: int = SEED,
    trees: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Grid-search embedding size and smoothing by the downstream tree model's validation RMSE.

    Each trial writes its embedded businesses and validation predictions to its own subdirectory
    of `embedding_trials`. The best embedder is saved as `chosen_embedder`.
    """
    schema = """embedding_size int, smoothing double, input_count int, mean_weight double,
                validation_rmse double, baseline_rmse double, chosen boolean"""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    ratings = select_labelled(tables["ratings"])
    fold_means = _mean_stars_by_fold(ratings, seed)
    if not {"train", "validation"} <= set(fold_means):
        return create_small_dataframe(spark, [], schema)

    def fit_vectors(size: int) -> DataFrame:
        return materialize(learn_tag_vectors(tables["businesses"], size, seed=seed))

    training, businesses, users, *tag_vectors = run_concurrently(
        spark,
        lambda: build_training_pairs(ratings, seed),
        lambda: materialize(drop_descriptive_columns(load_business_features(tables))),
        lambda: build_user_vectors(user_features(tables["user_profiles"])),
        *(partial(fit_vectors, size) for size in sizes),
    )
    row_count = training.count()

    def get_trial_workspace(size: int, smoothing: float) -> Workspace:
        return Workspace(spark, workspace.path(f"embedding_trials/{size}_{smoothing}"))

    def run_trial(size: int, vectors: DataFrame, smoothing: float) -> tuple:
        settings = EmbeddingSettings(size, smoothing)
        trial_workspace = get_trial_workspace(size, smoothing)
        embedded = trial_workspace.store_embedding(businesses, vectors, settings)
        profiles = Profiles(build_business_vectors(embedded, size), users)
        inputs = profile_inputs(size)
        model = BoostedTrees.fit(profiles.attach(training), inputs, trees, row_count)
        scored = with_ratings(
            profiles.attach(ratings.filter(fold(seed) == "validation")), model
        )
        predictions = scored.select(*PAIR_KEYS, "true_star", "prediction")
        stored = trial_workspace["validation_predictions"].write(predictions)
        residuals = prediction_error(), col("true_star") - fold_means["train"]
        rmses = stored.agg(*map(root_mean_square, residuals)).first()
        (mean_weight,) = (
            build_weighted_vectors(vectors, settings).rows.agg(avg("weight")).first()
        )
        return size, smoothing, len(inputs), mean_weight, *rmses

    grid = product(zip(sizes, tag_vectors), smoothings)
    trials = (
        partial(run_trial, *size_and_vectors, smoothing)
        for size_and_vectors, smoothing in grid
    )
    results = run_concurrently(
        spark, *trials, at_once=max_concurrent_fits(spark, row_count)
    )
    _, *best_params = min(
        (rmse, size, smoothing) for size, smoothing, *_, rmse, _ in results
    )
    best_embedder = CategoryEmbedder.load(
        spark, get_trial_workspace(*best_params).path("embedder")
    )
    best_embedder.save(workspace.path("chosen_embedder"))
    return create_small_dataframe(
        spark, [(*row, list(row[:2]) == best_params) for row in results], schema
    )


def retrain_feature_ablation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    trees: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Retrain with and without the embedding and interaction features to measure their impact.

    Validation predictions are written for every feature set.
    """
    training, examples, fold_means = _prepare_examples(spark, data_dir, seed)
    validation = examples.filter(
        (col("fold") == "validation") & lit("train" in fold_means)
    )
    row_count = training.count()
    fit = partial(BoostedTrees.fit, training, settings=trees, rows=row_count)
    fits = (partial(fit, inputs) for inputs in FEATURE_SETS.values())
    fitted_models = run_concurrently(
        spark, *fits, at_once=max_concurrent_fits(spark, row_count)
    )
    models = {
        (name, len(model.inputs)): model
        for name, model in zip(FEATURE_SETS, fitted_models)
    }
    predictions = Workspace(spark, output_dir)["ablation_predictions"].write(
        _predict_with_models(validation, models, ("feature_set", "input_count"))
    )
    return predictions.groupBy("feature_set", "input_count").agg(
        count("*").alias("validation_count"),
        root_mean_square(prediction_error()).alias("rmse"),
        root_mean_square(col("true_star") - fold_means.get("train")).alias(
            "baseline_rmse"
        ),
    )


def backtest_rating_model(
    spark: SparkSession, data_dir: str, trees: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Train on earlier years and predict the latest year, using point-in-time rating aggregates."""
    tables = Tables(spark, data_dir)
    ratings = select_labelled(tables["ratings"], "rated_at")
    profiles, history, (holdout_year,) = run_concurrently(
        spark,
        lambda: load_pretrained_profiles(tables),
        lambda: materialize(with_point_in_time_stats(ratings)),
        lambda: ratings.agg(year(F.max("rated_at"))).first(),
    )

    def with_inputs(df: DataFrame, *passthrough_columns: str) -> DataFrame:
        return profiles.attach(df).select(
            *ratings.columns,
            *passthrough_columns,
            assemble_inputs(BUSINESS_INPUTS, POINT_IN_TIME_INPUTS).alias(
                "business_inputs"
            ),
            assemble_inputs(USER_INPUTS, POINT_IN_TIME_INPUTS).alias("user_inputs"),
        )

    is_training = year("rated_at") < lit(holdout_year)
    training = materialize(merge_repeated_ratings(history.filter(is_training)))
    row_count = training.count()
    model = BoostedTrees.fit(
        with_inputs(training, "weight"), PROFILE_INPUTS, trees, row_count
    )
    holdout = with_inputs(history.filter(~is_training & lit(row_count > 0)))
    return with_ratings(holdout, model).select(*ratings.columns, "prediction")


def fit_rating_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit regularized bias terms to separate user effects from business effects on ratings."""
    return fit_biases(select_labelled(Tables(spark, data_dir)["ratings"]))


def rating_factor_baseline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    factors: FactorSettings = FactorSettings(),
) -> DataFrame:
    """Fit and save a ratings-only latent factor model as a baseline for feature-based models.

    Returns predictions for all three folds.
    """
    ratings = select_labelled(Tables(spark, data_dir)["ratings"]).withColumn(
        "fold", fold(seed)
    )
    model = FactorModel.fit(ratings.filter("fold = 'train'"), factors)
    model.save(Workspace(spark, output_dir).path("factor_model"))
    return model.transform(ratings)

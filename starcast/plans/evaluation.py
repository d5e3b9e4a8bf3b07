"""Jobs that evaluate models against observed ratings and interactions.

They evaluate the pretrained models unless `recommender` is set to the path of a saved bundle.
"""

from pyspark.sql import DataFrame, SparkSession

from starcast.functions.ratings import SEED
from starcast.layout import PAIR_KEYS
from starcast.models.network_training import EARLY_STOPPING_PATIENCE
from starcast.operators import explanations, metrics
from starcast.operators.interactions import summarize_pairs
from starcast.operators.pairs import expand_inputs, select_labelled
from starcast.operators.ranking import compute_ndcg
from starcast.operators.scoring import with_interactions
from starcast.plans.assets import load_profiles_and_network, saved_scorer
from starcast.runtime import materialize, run_concurrently
from starcast.sources.tables import Tables


def _score_ratings(tables: Tables, recommender: str | None) -> DataFrame:
    return saved_scorer(tables, recommender).score(select_labelled(tables["ratings"]))


def rating_rmse(
    spark: SparkSession, data_dir: str, recommender: str | None = None
) -> DataFrame:
    """Compute the RMSE and the effect of clamping predictions to the star scale."""
    tables = Tables(spark, data_dir)
    ratings = tables["ratings"].selectExpr(*PAIR_KEYS, "stars AS true_star")
    return metrics.compute_overall_error(
        saved_scorer(tables, recommender).score(ratings)
    )


def rating_error_distribution(
    spark: SparkSession, data_dir: str, recommender: str | None = None
) -> DataFrame:
    """Compute a histogram of absolute errors with five bins, each one star wide."""
    return metrics.compute_error_distribution(
        _score_ratings(Tables(spark, data_dir), recommender)
    )


def rating_calibration(
    spark: SparkSession, data_dir: str, recommender: str | None = None
) -> DataFrame:
    """Compare mean predicted and actual ratings across the range of predictions."""
    return metrics.compute_calibration(
        _score_ratings(Tables(spark, data_dir), recommender)
    )


def rmse_confidence_interval(
    spark: SparkSession, data_dir: str, recommender: str | None = None, seed: int = SEED
) -> DataFrame:
    """Bootstrap a 95% confidence interval for the RMSE to distinguish improvements from noise."""
    return metrics.bootstrap_rmse_interval(
        _score_ratings(Tables(spark, data_dir), recommender), seed=seed
    )


def error_by_cold_start(
    spark: SparkSession, data_dir: str, recommender: str | None = None
) -> DataFrame:
    """Compare the error for users and businesses with and without a profile."""
    tables = Tables(spark, data_dir)
    return metrics.compute_cold_start_errors(
        _score_ratings(tables, recommender), tables["businesses"]
    )


def error_by_category(
    spark: SparkSession, data_dir: str, recommender: str | None = None
) -> DataFrame:
    """Break the error down by category tag to identify poorly predicted categories."""
    tables = Tables(spark, data_dir)
    return metrics.compute_category_errors(
        _score_ratings(tables, recommender), tables["businesses"]
    )


def error_by_place(
    spark: SparkSession, data_dir: str, recommender: str | None = None
) -> DataFrame:
    """Break the error down by state, city and business."""
    tables = Tables(spark, data_dir)
    return metrics.compute_location_errors(
        _score_ratings(tables, recommender), tables["businesses"]
    )


def baseline_comparison(
    spark: SparkSession, data_dir: str, recommender: str | None = None
) -> DataFrame:
    """Compare the rating model with baselines that use only the profile averages."""
    tables = Tables(spark, data_dir)
    global_mean = metrics.mean_stars(select_labelled(tables["ratings"]))
    return metrics.compute_baseline_errors(
        expand_inputs(_score_ratings(tables, recommender)), global_mean
    )


def ranking_quality(
    spark: SparkSession, data_dir: str, recommender: str | None = None
) -> DataFrame:
    """Compute each user's NDCG over the businesses they rated."""
    tables = Tables(spark, data_dir)
    return compute_ndcg(
        select_labelled(tables["ratings"]), saved_scorer(tables, recommender)
    )


def feature_group_knockout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy lost by ablating each feature group at scoring time."""
    tables = Tables(spark, data_dir)
    return explanations.evaluate_group_ablations(
        select_labelled(tables["ratings"]), saved_scorer(tables)
    )


def rating_tree_curve(
    spark: SparkSession, data_dir: str, patience: int = EARLY_STOPPING_PATIENCE
) -> DataFrame:
    """Compute the error after each successive tree to help choose the ensemble size."""
    tables = Tables(spark, data_dir)
    return explanations.compute_tree_error_curve(
        select_labelled(tables["ratings"]), saved_scorer(tables), patience
    )


def interaction_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the interaction model's MSE against observed votes and likes."""
    tables = Tables(spark, data_dir)
    summaries = summarize_pairs(tables["reviews"], tables["tips"], variances=True)
    observed, (profiles, network) = run_concurrently(
        spark, lambda: materialize(summaries), lambda: load_profiles_and_network(tables)
    )
    return metrics.compute_interaction_errors(
        with_interactions(profiles.attach(observed), network)
    )

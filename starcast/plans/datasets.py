"""Jobs that build the training and scoring datasets."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from starcast.functions.ratings import FOLDS, SEED, fold, is_holdout
from starcast.layout import PAIR_KEYS, RATING_INPUTS, TARGETS
from starcast.models.embedder import nest_categories
from starcast.models.scaler import Scaler
from starcast.operators.history import (
    compute_leave_one_out_stats,
    with_point_in_time_stats,
)
from starcast.operators.interactions import (
    interaction_targets,
    summarize_pairs,
    rows_per_pair,
)
from starcast.operators.joins import Dimension, attach
from starcast.operators.pairs import expand_inputs, select_labelled
from starcast.operators.scoring import with_interactions
from starcast.plans.assets import (
    Workspace,
    load_pretrained_profiles,
    load_profiles_and_network,
    with_pretrained_inputs,
)
from starcast.runtime import materialize, run_concurrently
from starcast.sources.csv_files import write_csv
from starcast.sources.store import Output
from starcast.sources.tables import Tables


def split_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Split the rated pairs 60/20/20 into folds and write each fold as CSV."""
    ratings = Tables(spark, data_dir)["ratings"].select(
        *PAIR_KEYS, "stars", fold(seed).alias("fold")
    )
    with Output(spark, Workspace(spark, output_dir).path("folds")).publish(
        seed=seed
    ) as version:

        def write_fold(name: str) -> None:
            write_csv(
                ratings.filter(col("fold") == name).drop("fold"),
                f"{version.folder}/{name}",
            )

        run_concurrently(spark, *(partial(write_fold, name) for name in FOLDS))
    return ratings


def interaction_training_set(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Build the interaction model's training set: targets, zero-filled inputs and a holdout flag."""
    tables = Tables(spark, data_dir)
    profiles, targets = run_concurrently(
        spark,
        lambda: load_pretrained_profiles(tables),
        lambda: interaction_targets(tables["reviews"], tables["tips"]),
    )
    examples = expand_inputs(profiles.attach_filled(targets), nested=True)
    return examples.withColumn("is_holdout", is_holdout(seed))


def build_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rating model's 85 inputs for each scoring request."""
    tables = Tables(spark, data_dir)
    requests = tables["score_requests"].select("request_id", *PAIR_KEYS)
    return expand_inputs(with_pretrained_inputs(tables, requests), nested=True)


def rating_training_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each labelled rating with the rating model's 85 inputs, recording the input order."""
    tables = Tables(spark, data_dir)
    examples = expand_inputs(
        with_pretrained_inputs(tables, select_labelled(tables["ratings"]))
    )
    table = Workspace(spark, output_dir)["rating_training_set"]
    training_set = nest_categories(table.write(examples, inputs=RATING_INPUTS))
    vector_or_null = expr("if(category_vector[0] IS NULL, NULL, category_vector)")
    return training_set.withColumn("category_vector", vector_or_null)


def standardize_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise each request's profile inputs with a scaler fitted on the interaction examples.

    The scaler is saved for later scoring. Requests never affect its statistics.
    """
    tables = Tables(spark, data_dir)
    summaries = summarize_pairs(tables["reviews"], tables["tips"])
    profiles, pair_counts = run_concurrently(
        spark,
        lambda: load_pretrained_profiles(tables),
        lambda: materialize(
            summaries.select(*PAIR_KEYS, rows_per_pair().alias("rows"))
        ),
    )
    scaler = Scaler.fit(profiles.attach(pair_counts), col("rows"))
    scaler.save(spark, Workspace(spark, output_dir).path("scaler"))
    requests = tables["score_requests"].select("request_id", *PAIR_KEYS)
    scaled = profiles.attach_filled(requests, scaler.mean, scaler.deviation)
    return expand_inputs(scaled.drop(*PAIR_KEYS), nested=True)


def impute_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join observed votes and likes to each request, imputing missing values with predictions."""
    tables = Tables(spark, data_dir)
    means = summarize_pairs(tables["reviews"], tables["tips"]).select(
        *PAIR_KEYS, *TARGETS
    )
    (profiles, network), observed = run_concurrently(
        spark,
        lambda: load_profiles_and_network(tables),
        lambda: Dimension.computed(means, *PAIR_KEYS),
    )
    requests = attach(
        tables["score_requests"].select("request_id", *PAIR_KEYS), observed
    )
    return with_interactions(profiles.attach(requests), network).selectExpr(
        "request_id",
        *PAIR_KEYS,
        "likes IS NOT NULL AS observed",
        *(
            f"coalesce({name}, interaction_inputs[{i}]) AS {name}"
            for i, name in enumerate(TARGETS)
        ),
    )


def leave_one_out_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean user and business ratings, excluding the current pair to avoid target leakage."""
    return compute_leave_one_out_stats(
        select_labelled(Tables(spark, data_dir)["ratings"])
    )


def point_in_time_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean user and business ratings as of each rating, using only earlier ratings."""
    return with_point_in_time_stats(
        select_labelled(Tables(spark, data_dir)["ratings"], "rated_at")
    )

"""Explain the saved models' predictions by feature group and by number of trees.

These operators require a scorer with a matrix interaction model and `SymmetricTrees`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, posexplode_outer

from starcast.functions.ratings import clamp_stars, prediction_error, root_mean_square
from starcast.functions.vectors import unpack_vector
from starcast.layout import (
    INPUT_GROUPS,
    MAX_STARS,
    MIN_STARS,
    PROFILE_VECTOR_SIZES,
    RATING_INPUTS,
    TARGETS,
)
from starcast.operators.batches import (
    BLOCK_ROWS,
    split_batches,
    reduce_partitions,
    stack_vector_columns,
)
from starcast.operators.metrics import with_empty_groups
from starcast.operators.scoring import Scorer, build_rating_inputs
from starcast.runtime import create_small_dataframe


def compute_group_contributions(pairs: DataFrame, scorer: Scorer) -> DataFrame:
    """Add `base_score`, `raw_score` and the exact Shapley value of each feature group.

    The base score is computed with all inputs missing. Adding the six effects gives the raw score.
    """
    trees = scorer.rating_model
    base_values = np.broadcast_to(trees.leaves[:, :1], trees.leaves.shape)
    leaf_components = np.dstack([base_values, trees.leaves, trees.group_effects()])
    components = scorer.from_inputs(
        lambda inputs: trees.look_up(leaf_components, inputs).sum(axis=0),
        "array<double>",
    )
    output_columns = (
        "base_score",
        "raw_score",
        *(f"{group}_effect" for group in INPUT_GROUPS),
    )
    explained = scorer.profiles.attach(pairs).withColumn("_parts", components)
    return explained.select(*pairs.columns, *unpack_vector("_parts", output_columns))


def evaluate_group_ablations(ratings: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute the RMSE and mean absolute prediction shift with each feature group masked in turn.

    Masking a profile group also changes the interaction estimates. All variants of a row are
    scored in one call, so the features are joined and transferred once.
    """
    network = scorer.interaction_model
    trees = scorer.rating_model
    masks = [np.isin(RATING_INPUTS, names) for names in INPUT_GROUPS.values()]

    def score_ablations(inputs: np.ndarray) -> np.ndarray:
        scores = [trees.predict(inputs)]
        for mask in masks:
            ablated = np.where(mask, np.nan, inputs)
            if mask[len(TARGETS) :].any():
                ablated = build_rating_inputs(ablated[:, len(TARGETS) :], network)
            scores.append(trees.predict(ablated))
        return np.column_stack(scores)

    groups = ["none", *INPUT_GROUPS]
    report = (
        scorer.profiles.attach(ratings)
        .select(
            "true_star",
            scorer.from_inputs(score_ablations, "array<double>").alias("scores"),
        )
        .select(
            "true_star",
            clamp_stars(col("scores")[0]).alias("unchanged"),
            posexplode_outer("scores").alias("variant", "score"),
        )
        .withColumn("prediction", clamp_stars(col("score")))
        .groupBy("variant")
        .agg(
            F.count("*").alias("rating_count"),
            root_mean_square(prediction_error()).alias("rmse"),
            expr("avg(abs(prediction - unchanged)) AS mean_shift"),
        )
        .withColumn("feature_group", get(lit(groups), "variant"))
        .drop("variant")
    )
    return with_empty_groups(
        report, [(group,) for group in groups], "feature_group string"
    )


def compute_tree_error_curve(
    ratings: DataFrame, scorer: Scorer, patience: int
) -> DataFrame:
    """Compute the RMSE after each tree of the ensemble, in one pass over the ratings.

    `best_count` is the smallest tree count with the lowest RMSE so far. `stalled` is true when
    the RMSE has not improved on it for at least `patience` trees.
    """
    network = scorer.interaction_model
    trees = scorer.rating_model

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_batches(batches, BLOCK_ROWS):
            profiles = stack_vector_columns(batch, PROFILE_VECTOR_SIZES)
            scores = trees.staged_scores(build_rating_inputs(profiles, network))
            errors = (
                scores.clip(MIN_STARS, MAX_STARS)
                - batch["true_star"].to_numpy()[:, None]
            )
            yield len(batch), np.square(errors).sum(axis=0)

    examples = scorer.profiles.attach(ratings).select(
        *PROFILE_VECTOR_SIZES, "true_star"
    )
    count, squared_error_sums = reduce_partitions(examples, summarize) or (
        1,
        np.empty(0),
    )
    rmse_curve = np.sqrt(squared_error_sums / count).tolist()
    rows = []
    best_count = 1
    for tree_count, rmse in enumerate(rmse_curve, start=1):
        if round(rmse, 9) < round(rmse_curve[best_count - 1], 9):
            best_count = tree_count
        rows.append((tree_count, rmse, best_count, tree_count - best_count >= patience))
    schema = "tree_count int, rmse double, best_count int, stalled boolean"
    return create_small_dataframe(ratings.sparkSession, rows, schema)

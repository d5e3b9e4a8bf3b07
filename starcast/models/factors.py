"""Bias and matrix factorization models, fitted on ratings alone by alternating least squares (ALS).

Each half-iteration is a join followed by a sum per id. Partial aggregation before the shuffle
means that skewed keys, such as a business with a third of all ratings, add no extra cost. Ids do
not need to be mapped to integer indices.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from starcast.functions.ratings import SEED, clamp_stars
from starcast.functions.vectors import elementwise_expr, dot
from starcast.layout import MAX_STARS, MIN_STARS, PAIR_KEYS
from starcast.operators.batches import apply_to_vectors
from starcast.operators.joins import Dimension, KeyUsage, attach, estimate_key_usage
from starcast.runtime import materialize, run_concurrently
from starcast.sources.store import Output

# Bias regularisation: each user or business gets this many pseudo-ratings with zero residual.
DAMPING = 5.0

_STEPS_PER_CHECKPOINT = 4


@dataclass(frozen=True)
class FactorSettings:
    """Hyperparameters of the matrix factorization model."""

    rank: int = 4
    sweeps: int = 4
    offset_damping: float = DAMPING
    factor_damping: float = 20.0
    seed: int = SEED


def _pair_residuals(ratings: DataFrame) -> tuple[DataFrame, float]:
    """Return the rating count `n` and mean `residual` per pair, and the global mean rating."""
    pairs = materialize(
        ratings.groupBy(*PAIR_KEYS).agg(
            count("*").alias("n"), F.sum("true_star").alias("stars")
        )
    )
    mean = pairs.selectExpr("sum(stars) / sum(n)").first()[0]
    if mean is None:
        mean = (MIN_STARS + MAX_STARS) / 2
    return (
        pairs.select(*PAIR_KEYS, "n", (expr("stars / n") - mean).alias("residual")),
        mean,
    )


def _fit_alternating(
    pairs: DataFrame,
    initial_df: DataFrame,
    refit: Callable[[DataFrame, str, str], DataFrame],
    sweeps: int,
) -> tuple[DataFrame, DataFrame]:
    """Refit businesses, then users, for `sweeps` iterations and return (users, businesses).

    `refit(joined_df, side, fixed_side)` receives the pairs joined to the fixed side's current
    parameters, starting with `initial_df`. If a side is too large to broadcast in every iteration,
    the pairs are shuffled on its join key only once.
    """
    fitted: dict[str, Dimension] = {}
    key_usage: dict[str, KeyUsage] = {}
    partitioned_pairs: dict[str, DataFrame] = {}
    joined_df = initial_df
    steps = [("business", "user"), ("user", "business")] * sweeps
    try:
        for step, (side, fixed_side) in enumerate(steps, start=1):
            params_df = refit(joined_df, side, fixed_side)
            if side in fitted:
                checkpoint_due = (
                    step % _STEPS_PER_CHECKPOINT == 0 or step >= len(steps) - 1
                )
                keep_lazy = fitted[side].is_small and not checkpoint_due
                fitted[side] = replace(
                    fitted[side],
                    rows=params_df if keep_lazy else materialize(params_df),
                )
            else:
                fitted[side] = replace(
                    Dimension.computed(params_df, f"{side}_id"), versions=sweeps
                )
                if not fitted[side].is_small:
                    (key_usage[side],) = estimate_key_usage(
                        pairs, fitted[side].keys
                    ).values()
                    partitioned_pairs[side] = key_usage[side].settle(pairs)
            joined_df = fitted[side].join_onto(
                partitioned_pairs.get(side, pairs), key_usage.get(side)
            )
    finally:
        for cached_df in partitioned_pairs.values():
            cached_df.unpersist()
    return fitted["user"].rows, fitted["business"].rows


def fit_biases(
    ratings: DataFrame, sweeps: int = 10, damping: float = DAMPING
) -> DataFrame:
    """Estimate each user's and business's mean rating, adjusted for the other side's biases.

    Returns `kind`, `entity_id`, `rating_count` and `adjusted_stars` (the global mean plus a
    regularised bias).
    """
    pairs, mean = _pair_residuals(ratings)

    def refit(joined_df: DataFrame, side: str, fixed_side: str) -> DataFrame:
        bias_expr = (
            f"sum(n * (residual - {fixed_side}_offset)) / (sum(n) + {damping!r}D)"
        )
        return joined_df.groupBy(f"{side}_id").agg(
            expr(f"sum(n) AS {side}_count"), expr(f"{bias_expr} AS {side}_offset")
        )

    def format_output(biases: DataFrame, side: str) -> DataFrame:
        return biases.selectExpr(
            f"'{side}' AS kind",
            f"{side}_id AS entity_id",
            f"{side}_count AS rating_count",
            f"{mean!r}D + {side}_offset AS adjusted_stars",
        )

    initial_df = pairs.withColumn("user_offset", lit(0.0))
    users, businesses = _fit_alternating(pairs, initial_df, refit, sweeps)
    return format_output(users, "user").union(format_output(businesses, "business"))


def _ridge_refit(
    joined_df: DataFrame, side: str, fixed_side: str, settings: FactorSettings
) -> DataFrame:
    """Refit one side's biases and factors by aggregating and solving each id's normal equations."""
    terms = [
        "1D",
        *(f"{fixed_side}_factors[{index}]" for index in range(settings.rank)),
    ]
    sum_exprs = [
        f"sum(n * {a} * {b})" for a, b in combinations_with_replacement(terms, 2)
    ]
    sum_exprs += [
        f"sum(n * (residual - {fixed_side}_offset) * {term})" for term in terms
    ]
    size = len(terms)
    penalty = np.diag(
        [settings.offset_damping] + [settings.factor_damping] * settings.rank
    )

    def solve(equations: np.ndarray) -> np.ndarray:
        gram, (rows, columns) = np.empty((len(equations), size, size)), np.triu_indices(
            size
        )
        gram[:, rows, columns] = gram[:, columns, rows] = equations[:, :-size]
        return np.linalg.solve(gram + penalty, equations[:, -size:, None])[:, :, 0]

    return (
        joined_df.groupBy(f"{side}_id")
        .agg(expr(f"array({', '.join(sum_exprs)}) AS equations"))
        .withColumn(
            "solution",
            apply_to_vectors(solve, {"equations": len(sum_exprs)}, "array<double>"),
        )
        .selectExpr(
            f"{side}_id",
            f"solution[0] AS {side}_offset",
            f"slice(solution, 2, {settings.rank}) AS {side}_factors",
        )
    )


@dataclass(frozen=True, eq=False)
class FactorModel:
    """Predicts ratings as global mean + user and business biases + dot product of their factors.

    See Koren, Bell and Volinsky, "Matrix Factorization Techniques for Recommender Systems" (2009).
    """

    mean: float
    users: DataFrame
    businesses: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, settings: FactorSettings = FactorSettings()
    ) -> "FactorModel":
        """Fit `true_star` by alternating ridge regressions."""
        pairs, mean = _pair_residuals(ratings)
        initial_factors = elementwise_expr(
            f"xxhash64(user_id, {settings.seed}, {{i}}) / pow(2, 63)", settings.rank
        )
        factor_dfs = _fit_alternating(
            pairs,
            pairs.withColumns(
                {"user_offset": lit(0.0), "user_factors": initial_factors}
            ),
            lambda joined_df, side, fixed_side: _ridge_refit(
                joined_df, side, fixed_side, settings
            ),
            settings.sweeps,
        )
        return cls(mean, *factor_dfs)

    def transform(self, pairs: DataFrame) -> DataFrame:
        """Add the clamped `prediction`. Bias and factor terms are 0 for ids unseen in training."""
        joined_df = attach(
            pairs,
            Dimension.stored(self.users, "user_id"),
            Dimension.stored(self.businesses, "business_id"),
        )
        terms = (
            "user_offset",
            "business_offset",
            dot("user_factors", "business_factors"),
        )
        score = sum((coalesce(term, lit(0.0)) for term in terms), lit(self.mean))
        return joined_df.withColumn("_score", score).select(
            *pairs.columns, clamp_stars(col("_score")).alias("prediction")
        )

    def save(self, path: str) -> None:
        """Save the global mean and both sides' biases and factors as a new version at `path`."""
        spark = self.users.sparkSession
        with Output(spark, path).publish(mean=self.mean) as version:
            run_concurrently(
                spark,
                lambda: self.users.write.parquet(f"{version.folder}/users"),
                lambda: self.businesses.write.parquet(f"{version.folder}/businesses"),
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        """Load the latest model version from `path`."""
        version = Output(spark, path).current()
        factor_dfs = (
            spark.read.parquet(f"{version.folder}/{side}")
            for side in ("users", "businesses")
        )
        return cls(version.notes["mean"], *factor_dfs)

"""Score user-business pairs with the interaction and rating models.

A model is either a predictor, whose `predict` takes a NumPy matrix and runs on Arrow batches on
the executors, or a Spark transformer, which receives the inputs as vectors and as named columns.
An interaction transformer must add the four target columns, and a rating transformer `raw_score`.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol, runtime_checkable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from starcast.functions.planning import evaluate_once
from starcast.functions.ratings import clamp_stars
from starcast.functions.vectors import pack_vector
from starcast.layout import PROFILE_VECTOR_SIZES, RATING_VECTOR_SIZES, TARGETS
from starcast.operators.batches import apply_to_vectors, fill_missing_with_zero
from starcast.operators.pairs import Profiles, input_columns


class Predictor(Protocol):
    """A model that scores a NumPy matrix with one row per pair and NaN for missing inputs."""

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return one prediction, or one row of predictions, per input row."""


@runtime_checkable
class Transformer(Protocol):
    """A model that scores a DataFrame."""

    def transform(self, rows: DataFrame) -> DataFrame:
        """Return `rows` with the model's output columns added."""


Model = Predictor | Transformer


def _transform(pairs: DataFrame, model: Transformer, output: Column) -> DataFrame:
    """Run a transformer on the model inputs only and return the original columns plus `output`."""
    vector_columns = [name for name in pairs.columns if name in RATING_VECTOR_SIZES]
    inputs = pairs.selectExpr(
        "struct(*) AS _row", *vector_columns, *input_columns(vector_columns)
    )
    return model.transform(inputs).select("_row.*", output)


def with_interactions(pairs: DataFrame, model: Model) -> DataFrame:
    """Add `interaction_inputs`, the predicted votes and likes, to pairs with profile vectors.

    Predictions are used for every pair. Observed votes come from the review being predicted, so
    using them would cause target leakage.
    """
    if isinstance(model, Transformer):
        return _transform(
            pairs, model, pack_vector(TARGETS).alias("interaction_inputs")
        )
    predictions = apply_to_vectors(
        lambda profiles: model.predict(fill_missing_with_zero(profiles)),
        PROFILE_VECTOR_SIZES,
        "array<double>",
    )
    return pairs.withColumn("interaction_inputs", evaluate_once(predictions))


def with_ratings(pairs: DataFrame, model: Model) -> DataFrame:
    """Add `raw_score` and the clamped `prediction` to pairs with all three input vectors."""
    if isinstance(model, Transformer):
        return _with_clamped_prediction(_transform(pairs, model, col("raw_score")))
    score = apply_to_vectors(model.predict, RATING_VECTOR_SIZES, "double")
    return _with_clamped_prediction(pairs.withColumn("raw_score", evaluate_once(score)))


def _with_clamped_prediction(scored: DataFrame) -> DataFrame:
    return scored.withColumn("prediction", clamp_stars(col("raw_score")))


def build_rating_inputs(
    profiles: np.ndarray, interaction_model: Predictor
) -> np.ndarray:
    """Prepend the interaction predictions to the profile inputs, preserving missing values."""
    return np.hstack(
        [interaction_model.predict(fill_missing_with_zero(profiles)), profiles]
    )


@dataclass(frozen=True)
class Scorer:
    """Predicts star ratings for pairs using the feature tables and both models."""

    profiles: Profiles
    interaction_model: Model
    rating_model: Model

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add the profile vectors, `raw_score` and `prediction`. Every row is kept and scored."""
        return self.score_attached(self.profiles.attach(pairs))

    def score_attached(self, enriched_pairs: DataFrame) -> DataFrame:
        """Like `score`, for pairs that already have their profile vectors."""
        if any(
            isinstance(m, Transformer)
            for m in (self.interaction_model, self.rating_model)
        ):
            rating_inputs = with_interactions(enriched_pairs, self.interaction_model)
            return with_ratings(rating_inputs, self.rating_model)
        score = self.from_inputs(self.rating_model.predict, "double")
        return _with_clamped_prediction(
            enriched_pairs.withColumn("raw_score", evaluate_once(score))
        )

    def from_inputs(
        self, func: Callable[[np.ndarray], np.ndarray], return_type: str
    ) -> Column:
        """Return a column that applies `func` to the rating inputs of pairs with profile vectors.

        It runs in the same UDF call as the interaction model, so the vectors are serialized to
        Python only once.
        """
        model = self.interaction_model
        return apply_to_vectors(
            lambda profiles: func(build_rating_inputs(profiles, model)),
            PROFILE_VECTOR_SIZES,
            return_type,
        )

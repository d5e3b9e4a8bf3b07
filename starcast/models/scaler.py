"""Standardisation of the profile inputs using training set statistics."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from starcast.layout import PROFILE_INPUTS, PROFILE_VECTOR_SIZES
from starcast.operators.batches import compute_moments
from starcast.runtime import collect_at_most, create_small_dataframe
from starcast.sources.store import Table

# Added to every variance to avoid division by zero for constant inputs.
VARIANCE_FLOOR = 1e-3


@dataclass(frozen=True, eq=False)
class Scaler:
    """Mean and population variance of each profile input, with missing values treated as 0."""

    mean: np.ndarray
    variance: np.ndarray

    @classmethod
    def fit(cls, pairs: DataFrame, weight: Column | None = None) -> "Scaler":
        """Fit on pairs with profile vectors, using `weight` as an optional frequency weight."""
        moments = compute_moments(pairs, PROFILE_VECTOR_SIZES, weight)
        return cls(moments.mean, np.diag(moments.covariance))

    @property
    def deviation(self) -> np.ndarray:
        """Standard deviation used to scale each input, including the variance floor."""
        return np.sqrt(self.variance + VARIANCE_FLOOR)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one row per input, overwriting any scaler at `path`."""
        rows = zip(PROFILE_INPUTS, self.mean.tolist(), self.variance.tolist())
        schema = "feature string, mean double, variance double"
        Table(spark, path).write(create_small_dataframe(spark, rows, schema))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaler":
        """Load a saved scaler."""
        rows = collect_at_most(Table(spark, path).read(), len(PROFILE_INPUTS), "inputs")
        stats_by_feature = {row.feature: (row.mean, row.variance) for row in rows}
        return cls(*np.array([stats_by_feature[name] for name in PROFILE_INPUTS]).T)

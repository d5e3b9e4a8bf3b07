"""Trainable rating model: MLlib gradient-boosted trees on a configurable set of rating inputs."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, concat, count, lit, xxhash64

from starcast.functions.ratings import SEED
from starcast.functions.vectors import fill_missing
from starcast.layout import (
    INPUT_GROUPS,
    MAX_STARS,
    MIN_STARS,
    RATING_INPUTS,
    RATING_VECTOR_SIZES,
)
from starcast.operators.pairs import assemble_inputs
from starcast.runtime import (
    repartition_deterministically,
    sublinear_task_count,
    total_cores,
    create_small_dataframe,
)
from starcast.sources.store import Output

# MLlib trees reject NaN, so missing inputs use a sentinel below all real values. Binning can
# still merge a rare sentinel with neighbouring values, so a missing indicator is added as well.
MISSING = -1e30

# MLlib caches about 500 bytes per example. Concurrent fits share this per-core row budget.
CACHED_ROWS_PER_CORE = 500_000

_GROUP_BY_INPUT = {
    name: group for group, names in INPUT_GROUPS.items() for name in names
}


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters. By default, `tasks` scales with the number of examples."""

    tree_count: int = 20
    max_depth: int = 3
    step_size: float = 0.15
    min_leaf_rows: int = 40
    max_bins: int = 32
    seed: int = SEED
    tasks: int = 0


def merge_repeated_ratings(ratings: DataFrame) -> DataFrame:
    """Aggregate ratings that differ only in `true_star` into their mean, weighted by row count.

    This does not change the optimal fit.
    """
    group_columns = ratings.drop("true_star").columns
    return ratings.groupBy(group_columns).agg(
        avg("true_star").alias("true_star"), count("*").alias("weight")
    )


def max_concurrent_fits(spark: SparkSession, rows: int) -> int:
    """Return how many fits of `rows` examples can run concurrently without cache eviction."""
    return max(total_cores(spark) * CACHED_ROWS_PER_CORE // max(rows, 1), 1)


def _fill_missing_inputs(inputs: Sequence[str]) -> Column:
    """Assemble the inputs into `_values`, replacing missing values with the sentinel.

    Filling each group separately avoids rewriting groups that have no missing values.
    """
    groups = (list(names) for _, names in groupby(inputs, _GROUP_BY_INPUT.get))
    filled_groups = (
        fill_missing(assemble_inputs(names), len(names), MISSING) for names in groups
    )
    return concat(*filled_groups).alias("_values")


def _assemble_features(input_count: int, flagged: Sequence[int]) -> Column:
    """Build `features` from `_values` plus a binary missing indicator per index in `flagged`."""
    indicators = array(
        *((col("_values")[i] == MISSING).cast("double") for i in flagged)
    )
    binary_attrs = [{"idx": input_count + i} for i in range(len(flagged))]
    ml_attr = {
        "num_attrs": input_count + len(flagged),
        "attrs": {"binary": binary_attrs} if binary_attrs else {},
    }
    features = array_to_vector(concat("_values", indicators))
    return features.alias("features", metadata={"ml_attr": ml_attr})


def _find_missing_indicator_positions(
    examples: DataFrame, input_count: int
) -> list[int]:
    """Return the indices of inputs that are missing in some, but not all, examples.

    Inputs with the same missingness pattern share one indicator.
    """
    checksum_exprs = (
        f"bit_xor(if(_values[{i}] = {MISSING}D, _row, NULL))"
        for i in range(input_count)
    )
    all_rows_checksum, *checksums = examples.selectExpr(
        "bit_xor(_row)", *checksum_exprs
    ).first()
    return sorted(
        checksums.index(checksum)
        for checksum in set(checksums) - {None, all_rows_checksum}
    )


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted ensemble, its input order, and the indices of inputs with a missing indicator."""

    ensemble: GBTRegressionModel
    inputs: tuple[str, ...]
    flagged: tuple[int, ...] = ()

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        inputs: Sequence[str] = RATING_INPUTS,
        settings: BoostingSettings = BoostingSettings(),
        rows: int | None = None,
    ) -> "BoostedTrees":
        """Fit `true_star` with squared loss on pairs with input vectors and an optional `weight`.

        The examples are shuffled once, by a hash of their non-vector columns; use
        `merge_repeated_ratings` to avoid partition skew. Pass the row count as `rows` to avoid
        computing them twice. With no examples, the model predicts the midpoint of the rating scale.
        """
        rows = examples.count() if rows is None else rows
        train_df = examples.select(
            xxhash64(*examples.drop(*RATING_VECTOR_SIZES).columns).alias("_row"),
            _fill_missing_inputs(inputs),
            "true_star",
            "weight" if "weight" in examples.columns else lit(1).alias("weight"),
        )
        if not rows:
            placeholder_row = (
                0,
                [MISSING] * len(inputs),
                (MIN_STARS + MAX_STARS) / 2,
                1,
            )
            train_df = create_small_dataframe(
                examples.sparkSession, [placeholder_row], train_df.schema.toDDL()
            )
        estimator = GBTRegressor(
            labelCol="true_star",
            weightCol="weight",
            predictionCol="raw_score",
            maxIter=settings.tree_count,
            maxDepth=settings.max_depth,
            stepSize=settings.step_size,
            minInstancesPerNode=settings.min_leaf_rows,
            maxBins=settings.max_bins,
            seed=settings.seed,
        )
        train_df = repartition_deterministically(
            train_df, settings.tasks or sublinear_task_count(rows), "_row"
        )
        # Persist to disk to leave memory for MLlib's binned copy, which is reread per tree level.
        train_df.persist(StorageLevel.DISK_ONLY)
        try:
            flagged = _find_missing_indicator_positions(train_df, len(inputs))
            ensemble = estimator.fit(
                train_df.select("*", _assemble_features(len(inputs), flagged))
            )
        finally:
            train_df.unpersist()
        return cls(ensemble, tuple(inputs), tuple(flagged))

    def first(self, tree_count: int) -> "BoostedTrees":
        """Return the model truncated to `tree_count` trees, as if training had stopped there."""
        # MLlib exposes the required constructor only in the JVM API.
        jvm = SparkSession.active()._jvm
        java_model = self.ensemble._java_obj
        regression = jvm.org.apache.spark.ml.regression
        to_array = self.ensemble._new_java_array
        trees = to_array(
            list(java_model.trees())[:tree_count],
            regression.DecisionTreeRegressionModel,
        )
        weights = to_array(self.ensemble.treeWeights[:tree_count], jvm.double)
        truncated = regression.GBTRegressionModel(java_model.uid(), trees, weights)
        return replace(
            self, ensemble=GBTRegressionModel(truncated).setPredictionCol("raw_score")
        )

    def transform(self, pairs: DataFrame) -> DataFrame:
        """Add `raw_score` to pairs with input vectors."""
        filled_df = pairs.select("*", _fill_missing_inputs(self.inputs))
        features = _assemble_features(len(self.inputs), self.flagged)
        return self.ensemble.transform(filled_df.select("*", features)).drop(
            "_values", "features"
        )

    def save(self, spark: SparkSession, path: str, **notes) -> None:
        """Save the model and its input order as a new version at `path`."""
        input_metadata = {"inputs": self.inputs, "flagged": self.flagged}
        with Output(spark, path).publish(**input_metadata, **notes) as version:
            self.ensemble.save(f"{version.folder}/ensemble")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedTrees":
        """Load the latest model version from `path`."""
        version = Output(spark, path).current()
        ensemble = GBTRegressionModel.load(f"{version.folder}/ensemble")
        inputs = version.notes["inputs"]
        flagged = version.notes.get("flagged", ())
        return cls(ensemble, tuple(inputs), tuple(flagged))

"""Sparse multinomial logistic regression, fitted on a bounded sample of labelled texts.

Training uses FTRL-Proximal (McMahan et al., 2013) with elastic-net regularization, followed by
temperature scaling (Guo et al., 2017) on a held-out part of the sample.
"""

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    broadcast,
    col,
    count,
    lit,
    map_from_arrays,
    octet_length,
)

from starcast.llm.arrays import counts_to_offsets, concat_ranges, segment_sums
from starcast.llm.batches import sanitize_text
from starcast.llm.key_ranges import uniform_hash
from starcast.runtime import collect_at_most

MAX_CLASSES = 256

_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.05, 20, 121)


@dataclass(frozen=True)
class FitSettings:
    """Sample size limits and FTRL hyperparameters.

    The sample holds at most `max_examples` untruncated texts, totalling at most `max_bytes`.
    `rate` and `smoothing` are FTRL's alpha and beta; `l1` and `l2` are regularization strengths.
    """

    max_examples: int = 4000
    max_bytes: int = 16 * 1024 * 1024
    epochs: int = 3
    rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.02
    l2: float = 0.01


class Sample(NamedTuple):
    """Deterministically shuffled texts, their class indices, and input row counts per class."""

    texts: pa.Array
    targets: np.ndarray
    classes: list
    class_rows: np.ndarray


def sampling_key_columns() -> list[Column]:
    """Return the uniform hash (`draw`) and byte length (`size`) that together identify `text`."""
    text = sanitize_text("text")
    return [uniform_hash(text).alias("draw"), octet_length(text).alias("size")]


def draw_stratified_sample(
    docs: DataFrame, sampling_keys: DataFrame, settings: FitSettings
) -> Sample:
    """Sample distinct labelled texts by hash, with an equal quota per class.

    `sampling_keys` is a stored DataFrame of each document's `label` and `sampling_key_columns`.
    Sampling runs on these keys, so only the selected texts are shuffled. If a class exceeds its
    share of `max_bytes`, its longest texts are dropped.
    """
    labelled = sampling_keys.dropna(subset="label").select("label", "draw", "size")
    class_stats = labelled.groupBy("label").agg(
        count("*").alias("rows"),
        approx_count_distinct("draw").alias("texts"),
        avg(col("size") + 1).alias("text_bytes"),
    )
    class_stats = sorted(collect_at_most(class_stats, MAX_CLASSES, "classes"))
    classes = [stats.label for stats in class_stats]
    if not class_stats:
        return Sample(
            pa.array([], pa.string()), np.zeros(0, int), classes, np.zeros(0, int)
        )

    def sampling_rate(stats) -> float:
        quota = min(settings.max_examples, settings.max_bytes / stats.text_bytes) / len(
            class_stats
        )
        return quota / stats.texts

    rates = map_from_arrays(
        lit(classes), lit([sampling_rate(stats) for stats in class_stats])
    )
    candidates = labelled.withColumn("rank", col("draw") / rates[col("label")]).filter(
        "rank < 1"
    )
    sampled_keys = (
        candidates.distinct()
        .orderBy("rank", "label")
        .limit(settings.max_examples)
        .withColumn(
            "used",
            F.sum("size").over(Window.partitionBy("label").orderBy("size", "draw")),
        )
        .filter(col("used") <= settings.max_bytes / len(class_stats))
    )
    texts = docs.select(sanitize_text("text").alias("text"), *sampling_key_columns())
    table = texts.join(broadcast(sampled_keys), ["draw", "size"]).distinct().toArrow()
    table = table.sort_by([("draw", "ascending"), ("label", "ascending")])
    targets = pc.index_in(
        table["label"], pa.array(classes, table["label"].type)
    ).to_numpy()
    class_rows = np.array([stats.rows for stats in class_stats])
    return Sample(table["text"].combine_chunks(), targets, classes, class_rows)


class SparseRows(NamedTuple):
    """A CSR matrix. Row `i` spans `offsets[i]:offsets[i + 1]` and has no duplicate features."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def stack(cls, parts: list["SparseRows"]) -> "SparseRows":
        """Concatenate the rows of all parts in order."""
        parts = [
            cls(np.zeros(1, int), np.zeros(0, np.int32), np.zeros(0, np.float32)),
            *parts,
        ]
        counts, features, values = zip(
            *((np.diff(offsets), *rest) for offsets, *rest in parts)
        )
        return cls(
            counts_to_offsets(np.concatenate(counts)),
            *map(np.concatenate, (features, values)),
        )

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        counts = np.diff(self.offsets)[rows]
        entries = concat_ranges(self.offsets[rows], counts)
        return SparseRows(
            counts_to_offsets(counts), self.features[entries], self.values[entries]
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def build_feature_index(features: np.ndarray, num_features: int) -> np.ndarray:
    """Build a lookup table that indexes the given features from 1 and maps unused ones to 0."""
    is_used = np.bincount(features, minlength=num_features) > 0
    return (np.cumsum(is_used) * is_used).astype(np.int32)


def _fit_ftrl(
    rows: SparseRows, targets: np.ndarray, shape: tuple[int, int], settings: FitSettings
) -> np.ndarray:
    """Run one FTRL-Proximal update per row and epoch, and return a weight per feature and class.

    As in the paper, `z` accumulates adjusted gradients and `n` accumulates squared gradients.
    """
    z = np.zeros(shape, np.float32)
    n = np.zeros(shape, np.float32)

    def solve_weights(z_i: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        denominator = (settings.smoothing + grad_norm) / settings.rate + settings.l2
        return (np.clip(z_i, -settings.l1, settings.l1) - z_i) / denominator

    for _ in range(settings.epochs):
        for start, end, target in zip(rows.offsets, rows.offsets[1:], targets):
            features = rows.features[start:end]
            values = rows.values[start:end]
            z_i, n_i = z.take(features, axis=0), n.take(features, axis=0)
            weights = solve_weights(z_i, grad_norm := np.sqrt(n_i))
            errors = softmax(values @ weights)
            errors[target] -= 1
            gradient = np.outer(values, errors)
            n[features] = n_i = n_i + gradient**2
            z[features] = (
                z_i + gradient - (np.sqrt(n_i) - grad_norm) / settings.rate * weights
            )
    return solve_weights(z, np.sqrt(n))


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature that minimizes log loss, or 1 if there are no rows.

    Label smoothing adds one uniform pseudo-observation to avoid overconfidence on small samples.
    """
    num_rows, num_classes = logits.shape
    if not num_rows:
        return 1.0
    smoothed = (np.eye(num_classes)[targets] * num_rows + 1 / num_classes) / (
        num_rows + 1
    )
    losses = [
        -(smoothed * np.log(softmax(logits / t) + 1e-300)).sum() for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


@dataclass(frozen=True)
class Logistic:
    """A sparse multinomial logistic regression model.

    The class weights of feature `f` are `weights[slots[f]]`. Most features map to the all-zero
    row 0.
    """

    slots: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        targets: np.ndarray,
        num_features: int,
        num_classes: int,
        settings: FitSettings,
    ) -> "Logistic":
        """Train the model, holding out every fifth row of each class for calibration.

        Feature indices must be below `num_features`.
        """
        is_holdout = np.zeros(len(targets), bool)
        for target in range(num_classes):
            row_indices = np.flatnonzero(targets == target)
            is_holdout[row_indices[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]] = (
                True
            )
        training = rows.take(np.flatnonzero(~is_holdout))
        slots = build_feature_index(training.features, num_features)
        training = training._replace(features=slots[training.features])
        shape = slots.max() + 1, num_classes
        weights = _fit_ftrl(training, targets[~is_holdout], shape, settings)

        active = np.flatnonzero(weights.any(axis=1)[slots])
        model = cls(
            build_feature_index(active, num_features),
            weights[np.append(0, slots[active])],
        )
        holdout_logits = [
            model.logits(rows.take(row)) for row in np.argwhere(is_holdout)
        ]
        logits = np.reshape(holdout_logits, (len(holdout_logits), num_classes))
        return replace(model, temperature=fit_temperature(logits, targets[is_holdout]))

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Return the temperature-scaled logits for each row and class."""
        terms = (
            self.weights.take(self.slots[rows.features], axis=0) * rows.values[:, None]
        )
        return segment_sums(terms, rows.offsets).astype(float) / self.temperature

"""Incremental updates to a trained network as its examples change.

The hidden layers are frozen and the output layer is refitted by least squares. This needs only a
small matrix of sufficient statistics: new examples are added to it and replaced ones subtracted.
An update therefore reads only changed rows, retains all earlier data, and has no learning rate
that could destabilise an imported network.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starcast.functions.vectors import pack_vector
from starcast.layout import PROFILE_VECTOR_SIZES, TARGETS
from starcast.models.network import Layer, Network
from starcast.operators.batches import (
    BLOCK_ROWS,
    split_batches,
    reduce_partitions,
    stack_vector_columns,
    to_matrix,
)

# Strength of the regularisation towards the original output weights, as a number of examples.
PRIOR_STRENGTH_ROWS = 100.0


def compute_sufficient_stats(examples: DataFrame, network: Network) -> np.ndarray:
    """Compute the weighted least squares statistics `[X'WX, X'WY]` for the output layer.

    X is the last hidden layer's activations plus an intercept column, and Y is the targets.
    `examples` has the profile vectors, the targets and a `weight`, negative to retract a row.
    """
    encoder = Network(network.layers[:-1])

    def compute_batch_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_batches(batches, BLOCK_ROWS):
            activations = encoder.predict(
                stack_vector_columns(batch, PROFILE_VECTOR_SIZES)
            )
            features = np.column_stack([activations, np.ones(len(batch))])
            targets = to_matrix(batch["targets"], len(TARGETS))
            yield (
                (features.T * batch["weight"].to_numpy())
                @ np.hstack([features, targets]),
            )

    df = examples.select(
        *PROFILE_VECTOR_SIZES, pack_vector(TARGETS).alias("targets"), "weight"
    )
    dim = len(network.layers[-1].weights) + 1
    (stats,) = reduce_partitions(df, compute_batch_stats) or (
        np.zeros((dim, dim + len(TARGETS))),
    )
    return stats


def refit_output_layer(network: Network, stats: np.ndarray) -> Network:
    """Return the network with its output layer refitted, regularised towards its prior weights."""
    *hidden, last = network.layers
    if last.activation != "linear":
        raise ValueError(
            f"only a linear output layer can be refitted, not {last.activation}"
        )
    gram, cross_products = np.hsplit(stats, [len(stats)])
    prior = np.vstack([last.weights, last.bias])
    mean_squares = np.diag(gram) / max(gram[-1, -1], 1)
    penalty = np.diag(PRIOR_STRENGTH_ROWS * (mean_squares + 1e-6))
    fitted = prior + np.linalg.solve(gram + penalty, cross_products - gram @ prior)
    return Network((*hidden, Layer("linear", fitted[:-1], fitted[-1])))

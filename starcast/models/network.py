"""Interaction model: a feed-forward network that predicts votes and likes from profile inputs."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from starcast.layout import PROFILE_INPUTS, TARGETS
from starcast.operators.batches import fill_missing_with_zero
from starcast.runtime import collect_at_most, create_small_dataframe
from starcast.sources.store import Table
from starcast.sources.tables import get_table_schema

ACTIVATIONS = ("linear", "relu", "asinh")
MAX_LAYERS = 64


class Layer(NamedTuple):
    """A dense layer. `weights` has one row per input and one column per output."""

    activation: str
    weights: np.ndarray
    bias: np.ndarray

    def apply(self, inputs: np.ndarray) -> np.ndarray:
        """Run the layer's forward pass on a batch of inputs."""
        pre_activations = inputs @ self.weights
        pre_activations += self.bias
        return self.activate(pre_activations)

    def activate(self, values: np.ndarray) -> np.ndarray:
        """Apply the activation function in place."""
        if self.activation == "relu":
            np.maximum(values, 0, out=values)
        elif self.activation == "asinh":
            np.arcsinh(values, out=values)
        return values


@dataclass(frozen=True, eq=False)
class Network:
    """A sequential network of dense layers."""

    layers: tuple[Layer, ...]

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return one row of predictions per input row, treating missing inputs as 0."""
        activations = fill_missing_with_zero(inputs)
        for layer in self.layers:
            activations = layer.apply(activations)
        return activations


def network_from_table(layers_df: DataFrame) -> Network:
    """Build a network from a table with one row per layer, validating activations and shapes."""
    layers, width = [], len(PROFILE_INPUTS)
    for row in sorted(
        collect_at_most(layers_df, MAX_LAYERS, "layers"), key=lambda row: row.layer_no
    ):
        layer = Layer(
            row.activation, np.array(row.weights).T.copy(), np.array(row.bias)
        )
        if layer.activation not in ACTIVATIONS:
            raise ValueError(
                f"layer {row.layer_no} has unknown activation {row.activation!r}"
            )
        if layer.weights.shape != (width, len(layer.bias)):
            raise ValueError(
                f"layer {row.layer_no} does not map {width} inputs to its outputs"
            )
        layers.append(layer)
        width = len(layer.bias)
    if width != len(TARGETS):
        raise ValueError(f"the network has {width} outputs instead of {len(TARGETS)}")
    return Network(tuple(layers))


def save_network(spark: SparkSession, network: Network, path: str, **notes) -> None:
    """Save a network and its input and output order as a new version at `path`."""
    rows = [
        (layer_no, layer.activation, layer.bias.tolist(), layer.weights.T.tolist())
        for layer_no, layer in enumerate(network.layers, start=1)
    ]
    layers_df = create_small_dataframe(spark, rows, get_table_schema("interaction_net"))
    Table(spark, path).write(layers_df, inputs=PROFILE_INPUTS, outputs=TARGETS, **notes)


def load_network(
    spark: SparkSession, path: str, version_number: int | None = None
) -> Network:
    """Load the given network version from `path`, defaulting to the latest."""
    table = Table(spark, path)
    version = table.version(version_number) if version_number else table.current()
    if version.notes.get("inputs") != list(PROFILE_INPUTS):
        raise ValueError(f"the network at {path} was trained on other inputs")
    return network_from_table(table.read(version))

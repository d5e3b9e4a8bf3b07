"""A pretrained rating model: boosted symmetric (oblivious) trees with one split per level."""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from starcast.layout import INPUT_GROUPS, RATING_INPUTS
from starcast.runtime import collect_at_most

MAX_TREES = 20_000
MAX_DEPTH = 16


@dataclass(frozen=True, eq=False)
class SymmetricTrees:
    """A tree ensemble stored as three matrices with one row per tree.

    Level `i` of a tree sets bit `i` of the leaf index if the feature at `positions[i]` exceeds
    the threshold `borders[i]`. A missing value never exceeds a threshold.
    """

    positions: np.ndarray
    borders: np.ndarray
    leaves: np.ndarray

    def __len__(self) -> int:
        return len(self.leaves)

    def leaf_numbers(self, inputs: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row of rating inputs, as a trees-by-rows matrix."""
        columns = np.ascontiguousarray(inputs.T)
        leaf_indices = np.zeros((len(self), len(inputs)), np.uint16)
        for level in reversed(range(self.positions.shape[1])):
            leaf_indices += leaf_indices
            leaf_indices += (
                columns[self.positions[:, level]] > self.borders[:, level, None]
            )
        return leaf_indices

    def look_up(self, leaf_table: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Look up the entry for each tree and input row in a table indexed by tree and leaf."""
        offsets = np.arange(len(self))[:, None] * leaf_table.shape[1]
        entries = leaf_table.reshape(-1, *leaf_table.shape[2:])
        return entries.take(offsets + self.leaf_numbers(inputs), axis=0)

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return each row's raw score, the sum of its leaf values."""
        return self.look_up(self.leaves, inputs).sum(axis=0)

    def staged_scores(self, inputs: np.ndarray) -> np.ndarray:
        """Return each row's cumulative raw score after each tree."""
        return self.look_up(self.leaves, inputs).cumsum(axis=0).T

    def level_bits(self, features: Iterable[str]) -> np.ndarray:
        """Return a bitmask per tree of the levels that split on the given features."""
        uses_feature = np.isin(
            self.positions, [RATING_INPUTS.index(name) for name in features]
        )
        return uses_feature @ (1 << np.arange(self.positions.shape[1]))

    def leaf_parts(self, features: Sequence[str]) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function mapping rows of the given features to the leaf index bits they set.

        A feature's bits depend only on how many thresholds it exceeds, so they are precomputed.
        """
        bit_values = 1 << np.arange(self.positions.shape[1], dtype=np.uint16)
        tables = []
        for name in features:
            uses_feature = self.positions == RATING_INPUTS.index(name)
            thresholds = np.unique(self.borders[uses_feature])
            exceeded = uses_feature & (
                np.append(thresholds, np.inf)[:, None, None] > self.borders
            )
            tables.append((thresholds, exceeded @ bit_values))

        def compute_leaf_bits(values: np.ndarray) -> np.ndarray:
            leaf_bits = np.zeros((len(values), len(self)), np.uint16)
            for column, (thresholds, table) in zip(np.fmax(values.T, -np.inf), tables):
                leaf_bits += table.take(np.searchsorted(thresholds, column), axis=0)
            return leaf_bits

        return compute_leaf_bits

    def group_effects(self) -> np.ndarray:
        """Compute the Shapley value of each feature group, by tree and leaf.

        Excluding a group clears its bits of the leaf index. A tree's Shapley values therefore
        depend only on the leaf, and can be precomputed instead of scoring 64 coalitions per pair.
        """
        group_masks = [self.level_bits(features) for features in INPUT_GROUPS.values()]
        groups = range(len(group_masks))
        leaf_indices = np.arange(self.leaves.shape[1])

        def score(coalition: tuple[int, ...]) -> np.ndarray:
            mask = sum(
                (group_masks[group] for group in coalition), np.zeros(len(self), int)
            )
            return np.take_along_axis(self.leaves, leaf_indices & mask[:, None], axis=1)

        shapley = np.zeros((*self.leaves.shape, len(groups)))
        for group in groups:
            others = [other for other in groups if other != group]
            for size in groups:
                weight = 1 / (len(groups) * math.comb(len(others), size))
                for coalition in combinations(others, size):
                    shapley[:, :, group] += weight * (
                        score((*coalition, group)) - score(coalition)
                    )
        return shapley

    def best_leaves(self, free_features: Iterable[str]) -> np.ndarray:
        """Return, by tree and leaf, the maximum value reachable by varying only `free_features`."""
        free_bits = self.level_bits(free_features)
        bounds = self.leaves
        leaf_indices = np.arange(self.leaves.shape[1])
        for level in range(self.positions.shape[1]):
            flipped = leaf_indices ^ (free_bits & (1 << level))[:, None]
            bounds = np.maximum(bounds, np.take_along_axis(bounds, flipped, axis=1))
        return bounds


def trees_from_table(df: DataFrame) -> SymmetricTrees:
    """Load trees stored one per row, validating that they split only on known features."""
    rows = sorted(collect_at_most(df, MAX_TREES, "trees"), key=lambda row: row.tree_no)
    unknown = {name for row in rows for name in row.features} - set(RATING_INPUTS)
    if unknown:
        raise ValueError(
            f"the rating model needs inputs that do not exist: {sorted(unknown)}"
        )
    depth = max((len(row.features) for row in rows), default=0)
    if not 0 < depth <= MAX_DEPTH:
        raise ValueError(f"the rating model needs trees of 1 to {MAX_DEPTH} levels")

    # Pad shallower trees with infinite thresholds, which no value can exceed.
    trees = SymmetricTrees(
        positions=np.zeros((len(rows), depth), int),
        borders=np.full((len(rows), depth), np.inf),
        leaves=np.zeros((len(rows), 1 << depth)),
    )
    for index, row in enumerate(rows):
        levels = len(row.features)
        if len(row.borders) != levels or len(row.leaves) != 1 << levels:
            raise ValueError(
                f"tree {row.tree_no} has the wrong number of borders or leaves"
            )
        trees.positions[index, :levels] = [
            RATING_INPUTS.index(name) for name in row.features
        ]
        trees.borders[index, :levels] = row.borders
        trees.leaves[index, : 1 << levels] = row.leaves
    return trees

"""Scores and score upper bounds for the user-business pairs in a tile."""

import numpy as np

from starcast.layout import BUSINESS_INPUTS, TARGETS, USER_INPUTS
from starcast.models.network import Network
from starcast.models.symmetric_trees import SymmetricTrees
from starcast.operators.batches import fill_missing_with_zero

# The hidden activations for this many pairs fit in the CPU cache.
_BLOCK_ROWS = 256


class PairGrid:
    """Pair scorer that precomputes the terms depending only on the user or only on the business.

    Up to its first non-linearity, the network is the sum of a user term and a business term. A
    leaf index is likewise the sum of user bits, business bits and interaction estimate bits.
    """

    def __init__(
        self,
        network: Network,
        trees: SymmetricTrees,
        users: np.ndarray,
        businesses: np.ndarray,
    ):
        layer, *self.deeper = network.layers
        business_weights, user_weights = np.split(layer.weights, [len(BUSINESS_INPUTS)])
        self.business_sums = fill_missing_with_zero(businesses) @ business_weights
        self.user_sums = fill_missing_with_zero(users) @ user_weights + layer.bias
        while layer.activation == "linear" and self.deeper:
            layer = self.deeper.pop(0)
            self.business_sums = self.business_sums @ layer.weights
            self.user_sums = self.user_sums @ layer.weights + layer.bias
        self.activate = layer.activate

        self.leaves = trees.leaves
        self.tree_starts = np.arange(len(trees)) * trees.leaves.shape[1]
        self.user_parts = trees.leaf_parts(USER_INPUTS)(users)
        self.business_parts = trees.leaf_parts(BUSINESS_INPUTS)(businesses)
        self.estimate_parts = trees.leaf_parts(TARGETS)
        self._tabulate_ceilings(trees.best_leaves(TARGETS).astype(np.float32))

    def _tabulate_ceilings(self, bounds: np.ndarray) -> None:
        """Factorise the sum of per-tree upper bounds into a user matrix and a business matrix.

        A case is a distinct (tree, user leaf bits) combination. Each tree has only a few.
        """
        cases, inverse = np.unique(
            self.user_parts + self.tree_starts, return_inverse=True
        )
        self.user_cases = np.zeros((len(self.user_parts), len(cases)), np.float32)
        np.put_along_axis(self.user_cases, inverse, 1, axis=1)
        self.case_leaves = np.empty((len(self.business_parts), len(cases)), np.float32)
        for start in range(0, len(self.business_parts), _BLOCK_ROWS):
            block = slice(start, start + _BLOCK_ROWS)
            business_bits = self.business_parts[block].take(
                cases // bounds.shape[1], axis=1
            )
            self.case_leaves[block] = bounds.take(cases + business_bits)
        # Worst-case float32 rounding error for a sum with one term per tree.
        self.rounding = (
            len(bounds) * np.finfo(np.float32).eps * np.abs(bounds).max(axis=1).sum()
        )

    def ceilings(self, users: slice = slice(None)) -> np.ndarray:
        """Return users-by-businesses raw score upper bounds, valid for any interaction estimate."""
        return np.add(
            self.user_cases[users] @ self.case_leaves.T, self.rounding, dtype=float
        )

    def scores(self, users: np.ndarray, businesses: np.ndarray) -> np.ndarray:
        """Return raw scores for pairs given as parallel arrays of user and business row indices."""
        scores = np.empty(len(users))
        for start in range(0, len(users), _BLOCK_ROWS):
            block = slice(start, start + _BLOCK_ROWS)
            user_indices = users[block]
            business_indices = businesses[block]
            pre_activations = self.business_sums[business_indices]
            pre_activations += self.user_sums[user_indices]
            activations = self.activate(pre_activations)
            for layer in self.deeper:
                activations = layer.apply(activations)
            leaf_indices = (
                self.user_parts[user_indices] + self.business_parts[business_indices]
            )
            leaf_indices += self.estimate_parts(activations)
            scores[block] = self.leaves.take(leaf_indices + self.tree_starts).sum(
                axis=1
            )
        return scores

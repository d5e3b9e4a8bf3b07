"""A linear-chain conditional random field (Lafferty et al., 2001) over batches of sequences."""

from dataclasses import dataclass

import numpy as np

from starcast.llm.arrays import counts_to_offsets, offsets_to_segment_ids, concat_ranges
from starcast.llm.logistic import build_feature_index, softmax


class _PackedSequences:
    """Sequences packed in time-major order, longest first, so that each time step is vectorized.

    `tokens` holds the token indices in that order. `links` holds a (previous, current) pair of
    slices for each time step after the first.
    """

    def __init__(self, offsets: np.ndarray):
        lengths = np.diff(offsets)
        starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        step_offsets = counts_to_offsets(batch_sizes)
        self.tokens = starts[concat_ranges(0, batch_sizes)] + offsets_to_segment_ids(
            step_offsets
        )
        self.links = [
            (slice(prev_start, prev_start + count), slice(start, start + count))
            for prev_start, start, count in zip(
                step_offsets, step_offsets[1:], batch_sizes[1:]
            )
        ]


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, packed: _PackedSequences
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label marginals and expected transition counts with forward-backward."""
    unary = softmax(emissions)
    pairwise = np.exp(transitions)
    forward = unary.copy()
    backward = np.ones_like(unary)
    scale = np.ones((len(unary), 1))
    for prev, curr in packed.links:
        unnormalized = forward[prev] @ pairwise * unary[curr]
        scale[curr] = unnormalized.sum(axis=1, keepdims=True)
        forward[curr] = unnormalized / scale[curr]
    pair_sums = np.zeros_like(pairwise)
    for prev, curr in reversed(packed.links):
        message = unary[curr] * backward[curr] / scale[curr]
        backward[prev] = message @ pairwise.T
        pair_sums += forward[prev].T @ message
    return forward * backward, pair_sums * pairwise


def _emission_scores(weights: np.ndarray, indices: np.ndarray) -> np.ndarray:
    scores = np.zeros((indices.shape[1], weights.shape[1]), weights.dtype)
    for template_indices in indices:
        scores += weights.take(template_indices, axis=0)
    return scores


@dataclass(frozen=True)
class Crf:
    """Linear-chain CRF in which feature `f` adds `weights[slots[f]]` to a token's label scores.

    `transitions` is indexed [from, to]. Feature matrices have one row per template and one column
    per token. Sequence `i` spans tokens `offsets[i]:offsets[i + 1]`.
    """

    slots: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        offsets: np.ndarray,
        targets: np.ndarray,
        shape: tuple[int, int],
        epochs: int = 60,
        rate: float = 0.3,
        l2: float = 0.1,
    ) -> "Crf":
        """Maximise the L2-penalised likelihood with Adam. `shape` is (num_features, num_labels)."""
        (num_features, num_labels), packed = shape, _PackedSequences(offsets)
        slots = build_feature_index(features.ravel(), num_features)
        indices = slots[features[:, packed.tokens]]
        one_hot = np.eye(num_labels)[targets[packed.tokens]]
        observed_counts = sum(
            one_hot[prev].T @ one_hot[curr] for prev, curr in packed.links
        )

        parameters = np.zeros((slots.max() + 1 + num_labels, num_labels))
        weights = parameters[:-num_labels]
        transitions = parameters[-num_labels:]
        moment1 = np.zeros_like(parameters)
        moment2 = np.zeros_like(parameters)
        for epoch in range(1, epochs + 1):
            marginals, expected_counts = _forward_backward(
                _emission_scores(weights, indices), transitions, packed
            )
            gradient = l2 * parameters
            gradient[-num_labels:] += expected_counts - observed_counts
            for label, errors in enumerate((marginals - one_hot).T):
                tiled_errors = np.tile(errors, len(indices))
                gradient[:-num_labels, label] += np.bincount(
                    indices.ravel(), tiled_errors, len(weights)
                )
            moment1 = 0.8 * moment1 + 0.2 * gradient
            moment2 = 0.9 * moment2 + 0.1 * gradient**2
            scale = np.sqrt(moment2 / (1 - 0.9**epoch)) + 1e-3
            parameters -= rate * moment1 / (1 - 0.8**epoch) / scale
        return cls(slots, weights.astype(np.float32), transitions.astype(np.float32))

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's label on its sequence's most likely path, using Viterbi decoding."""
        packed = _PackedSequences(offsets)
        scores = (
            _emission_scores(self.weights, self.slots[features])
            .take(packed.tokens, axis=0)
            .T.copy()
        )
        transitions = self.transitions[:, :, None]
        for prev, curr in packed.links:
            scores[:, curr] += (scores[:, None, prev] + transitions).max(axis=0)
        path = scores.argmax(axis=0)
        for prev, curr in reversed(packed.links):
            path[prev] = (scores[:, prev] + self.transitions[:, path[curr]]).argmax(
                axis=0
            )
        labels = np.empty_like(path)
        labels[packed.tokens] = path
        return labels

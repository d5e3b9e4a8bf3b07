"""Hashed word features and G-test feature selection for text classifiers."""

import numpy as np

from starcast.llm.logistic import SparseRows
from starcast.llm.words import Words

NUM_WORD_FEATURES = 1 << 20


def word_keys(words: Words, salt: int = 0) -> np.ndarray:
    """Pack each word's text index and hashed feature id into one integer key."""
    features = (words.hashes() + np.uint64(salt)) % NUM_WORD_FEATURES
    return words.owners * NUM_WORD_FEATURES + features.astype(np.int64)


def text_offsets(sorted_keys: np.ndarray, n_texts: int) -> np.ndarray:
    """Return each text's start offset in the sorted `word_keys`, followed by the key count."""
    return np.searchsorted(sorted_keys, np.arange(n_texts + 1) * NUM_WORD_FEATURES)


def select_informative_features(
    rows: SparseRows, targets: np.ndarray, min_g_statistic: float
) -> SparseRows:
    """Drop word features whose G statistic against the 0/1 label is below `min_g_statistic`.

    Feature ids of `NUM_WORD_FEATURES` and above are not words and are always kept.
    """
    n_features = rows.features.max(initial=0) + 1
    labels = np.repeat(targets.astype(np.int8), np.diff(rows.offsets))
    counts_by_label = [
        np.bincount(rows.features[labels == label], minlength=n_features)
        for label in (0, 1)
    ]
    rates = sum(counts_by_label) / max(len(targets), 1)
    g_statistics = np.zeros(n_features)
    for count, total in zip(counts_by_label, np.bincount(targets, minlength=2)):
        for observed, expected in (
            (count, total * rates),
            (total - count, total * (1 - rates)),
        ):
            g_statistics += 2 * observed * np.log((observed + 1e-9) / (expected + 1e-9))
    g_statistics[NUM_WORD_FEATURES:] = np.inf
    selected = np.flatnonzero((g_statistics >= min_g_statistic)[rows.features])
    return SparseRows(
        np.searchsorted(selected, rows.offsets),
        rows.features[selected],
        rows.values[selected],
    )

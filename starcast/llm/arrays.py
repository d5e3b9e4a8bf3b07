"""NumPy helpers for ragged arrays, stored as many short contiguous segments."""

import numpy as np


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers starting at `starts[i]`."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def segment_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the array length."""
    is_start = np.zeros(len(keys[0]) + 1, dtype=bool)
    is_start[[0, -1]] = True
    for key in keys:
        is_start[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    offsets = segment_offsets(sorted_values)
    return sorted_values[offsets[:-1]], np.diff(offsets)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to 0."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.add.reduceat(values, offsets[:-1][is_nonempty], axis=0)
    result = np.zeros((len(is_nonempty), *values.shape[1:]), sums.dtype)
    result[is_nonempty] = sums
    return result


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def merge_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the components of each `left[i]` and `right[i]`, labelled by their smallest index."""
    while (is_unmerged := labels[left] != labels[right]).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        roots = labels[left], labels[right]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(*roots), np.minimum(*roots))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents
    return labels

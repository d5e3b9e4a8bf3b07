"""Word shingles as sets of 64-bit hashes, and exact intersection sizes between those sets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from starcast.llm.arrays import (
    counts_to_offsets,
    offsets_to_segment_ids,
    segment_offsets,
    mix64,
)
from starcast.llm.batches import iter_text_chunks
from starcast.llm.words import Words

_HASH_MULTIPLIER = np.uint64(0x2545F4914F6CDD1D)
_MATRIX_CELLS = 4_000_000


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's `width`-word shingles.

    A text with fewer than `width` words produces a single shingle. A text with no words is hashed
    from its raw bytes, so it only matches identical texts.
    """
    return (
        shingles
        for chunk in iter_text_chunks(texts)
        for shingles in _chunk_shingle_sets(chunk, width)
    )


def _chunk_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    words = Words.of(texts)
    starts = words.offsets[:-1] + width * np.arange(len(texts))
    padded = np.zeros(words.offsets[-1] + width * len(texts), np.uint64)
    padded[np.arange(words.offsets[-1]) + width * words.owners] = words.hashes()
    for text_idx in np.flatnonzero(words.counts == 0):
        padded[starts[text_idx]] = xxh3_64_intdigest(texts[text_idx].as_py().encode())
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes = hashes * _HASH_MULTIPLIER + padded[offset : offset + len(hashes)]
    hashes = mix64(hashes)

    for start, count in zip(
        starts.tolist(), np.maximum(words.counts - width + 1, 1).tolist()
    ):
        shingles = np.sort(hashes[start : start + count])
        is_duplicate = shingles[1:] == shingles[:-1]
        yield (
            np.delete(shingles, np.flatnonzero(is_duplicate))
            if is_duplicate.any()
            else shingles
        )


def intersection_sizes(
    sets: list[np.ndarray], rows: slice, columns: slice
) -> np.ndarray:
    """Compute the pairwise intersection sizes between `sets[rows]` and `sets[columns]`.

    Multiplies binary incidence matrices one block of shingles at a time. Shingles that occur only
    once are skipped, so a set's intersection with itself may be undercounted.
    """
    hashes = np.concatenate(sets)
    order = np.argsort(hashes)
    counts = np.diff(segment_offsets(hashes[order]))
    shared_idx = order[np.repeat(counts > 1, counts)]
    set_ids = offsets_to_segment_ids(
        counts_to_offsets([len(shingles) for shingles in sets])
    )[shared_idx]
    offsets = counts_to_offsets(counts[counts > 1])
    shingle_ids = offsets_to_segment_ids(offsets)
    n_shared = len(offsets) - 1

    result = np.zeros((len(sets[rows]), len(sets[columns])))
    for start, end in pairwise(
        [*range(0, n_shared, _MATRIX_CELLS // len(sets)), n_shared]
    ):
        block = slice(offsets[start], offsets[end])
        matrix = np.zeros((len(sets), end - start), np.float32)
        matrix[set_ids[block], shingle_ids[block] - start] = 1
        result += matrix[rows] @ matrix[columns].T
    return result

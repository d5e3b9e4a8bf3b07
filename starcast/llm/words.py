"""Vectorized word tokenization that avoids creating a Python string per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.arrays import (
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    mix64,
)
from starcast.llm.batches import concat_utf8

# Lowercase A-Z and map non-alphanumeric ASCII characters to 0.
_WORD_BYTES = (string.ascii_lowercase + string.digits).encode() + bytes(range(128, 256))
_CASE_FOLD_TABLE = bytes(
    byte if byte in _WORD_BYTES else 0 for byte in bytes(range(256)).lower()
)

_CHUNK_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)


def split_words(text: str) -> list[str]:
    """Split a single text into words using the same rules as `Words`."""
    return [
        word.decode()
        for word in text.encode().translate(_CASE_FOLD_TABLE).split(b"\0")
        if word
    ]


@dataclass(frozen=True)
class Words:
    """Word `i` is `data[edges[2 * i]:edges[2 * i + 1]]`; text `j` starts at word `offsets[j]`."""

    data: bytes
    edges: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into runs of ASCII alphanumeric and non-ASCII characters, lowercasing A-Z."""
        raw, text_starts = concat_utf8(texts)
        data = raw.translate(_CASE_FOLD_TABLE)
        is_word_byte = np.frombuffer(data, np.uint8) != 0
        edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        return cls(data, edges, np.searchsorted(edges, text_starts) // 2)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_segment_ids(self.offsets)

    def stems(self, size: int) -> "Words":
        """Return the words truncated to at most `size` bytes each."""
        edges = self.edges.copy()
        edges[1::2] = np.minimum(edges[1::2], edges[::2] + size)
        return Words(self.data, edges, self.offsets)

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        byte_offsets = np.append(self.edges, len(self.data))
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(self.edges), buffers
        )
        return words_and_gaps.take(np.arange(0, len(self.edges), 2))

    def ids(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's 1-based vocabulary index, or 0 if it is out of vocabulary."""
        return pc.index_in(self.spellings(), vocabulary).fill_null(-1).to_numpy() + 1

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in 8-byte chunks."""
        chunk_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return mix64(
                chunk_view[starts] & _CHUNK_MASKS[np.minimum(ends - starts, 8)]
            )

        starts, ends = self.edges[::2], self.edges[1::2]
        hashes = hash_chunks(starts, ends)
        long_word_idx = np.flatnonzero(ends - starts > 8)
        tail_counts = (ends[long_word_idx] - starts[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, tail_counts)
        chunk_idx = concat_ranges(1, tail_counts)
        tail_hashes = hash_chunks(
            starts[word_idx] + 8 * chunk_idx, ends[word_idx]
        ) + chunk_idx.astype(np.uint64)
        hashes[long_word_idx] += segment_sums(
            mix64(tail_hashes), counts_to_offsets(tail_counts)
        )
        return hashes

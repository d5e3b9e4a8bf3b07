"""Tokenization and word-shape features for PII tagging."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starcast.llm.arrays import counts_to_offsets
from starcast.llm.batches import concat_utf8
from starcast.llm.words import Words

# Lowercase cue words, grouped by the PII type they indicate.
_CUES = {
    "title": "mr mrs ms miss dr prof dear herr frau mme mlle monsieur madame sr sra señor señora",
    "name": "name signed author nom nombre",
    "phone": "phone tel telephone mobile fax call telefon téléphone teléfono",
    "card": "card visa mastercard amex",
    "identity": "ssn security",
    "secret": "password passwd pwd secret token key api_key apikey access_token bearer",
    "street": "street avenue ave road rd lane boulevard blvd drive",
    "other number": "version isbn order invoice page section commit sha",
}
_CUE_WORDS = [
    (cue, cue_type)
    for cue_type, cues in enumerate(_CUES.values(), 1)
    for cue in cues.split()
]

_NON_ASCII = "".join(map(chr, range(128, 256)))
_ALPHANUMERIC = (
    string.ascii_lowercase + _NON_ASCII,
    string.ascii_uppercase,
    string.digits,
)
_SEPARATORS = (" \t\r\f\v", "\n", "=", '"<>', ",;")


def _build_byte_class_table(*char_classes: str) -> bytes:
    """Build a lookup table that maps each byte to a bitmask of its character classes."""
    return bytes(
        sum((chr(b) in chars) << bit for bit, chars in enumerate(char_classes))
        for b in range(256)
    )


_TOKEN_BITS = _build_byte_class_table(*_ALPHANUMERIC, "@", ".", "-", ":", "_/()")
_GAP_BITS = _build_byte_class_table(*_SEPARATORS, ".!?", ":", "+()")
_ALPHANUMERIC_MASK = 2 ** len(_ALPHANUMERIC) - 1
_SEPARATOR_MASK = 2 ** len(_SEPARATORS) - 1
_LINE_FEED_MASK = _GAP_BITS[ord("\n")]

_LENGTH_BOUNDS = (1, 2, 3, 4, 5, 6, 8, 10, 11, 12, 13, 15, 17, 20, 32)
_LENGTH_BUCKETS = np.searchsorted(
    _LENGTH_BOUNDS, np.arange(_LENGTH_BOUNDS[-1] + 1), "right"
)

# Cardinality of each feature template; the templates are listed in `Tokens.features`.
_CASES = 64
_SHAPES = 8 * 256 * 16
_CUE_KINDS = len(_CUES) + 1
_TEMPLATE_OFFSETS = counts_to_offsets(
    [_SHAPES] * 3 + [256] * 3 + [_CUE_KINDS * _CASES] * 5 + [1]
)
FEATURE_COUNT = int(_TEMPLATE_OFFSETS[-1])


@dataclass(frozen=True)
class Tokens:
    """A tokenized batch of texts. `gaps` holds bitmasks of the character classes around each token.

    A token spans from an alphanumeric character to the last one before whitespace or one of
    `="<>,;`. For example, `a.b@c.org` is one token, and a trailing period belongs to the next gap.
    """

    raw: bytes
    text_starts: np.ndarray
    words: Words
    gaps: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize a batch of complete texts."""
        raw, text_starts = concat_utf8(texts)
        is_alnum = (
            np.frombuffer(raw.translate(_TOKEN_BITS), np.uint8) & _ALPHANUMERIC_MASK > 0
        )
        transitions = np.flatnonzero(is_alnum[1:] != is_alnum[:-1]) + 1
        gap_bounds = np.concatenate([[0], transitions, [len(raw)]]).reshape(-1, 2)
        gap_bits = np.frombuffer(raw.translate(_GAP_BITS), np.uint8)
        gaps = np.bitwise_or.reduceat(gap_bits, gap_bounds[:, 0])
        separator_indices = np.flatnonzero(gaps & _SEPARATOR_MASK)
        edges = gap_bounds.take(separator_indices, axis=0).ravel()[1:-1]
        words = Words(raw.lower(), edges, np.searchsorted(edges, text_starts) // 2)
        return cls(raw, text_starts, words, gaps[separator_indices])

    @property
    def lines(self) -> np.ndarray:
        """The first token index of each line that has tokens, followed by the token count."""
        return np.flatnonzero(self.gaps & _LINE_FEED_MASK)

    def features(self) -> np.ndarray:
        """Return feature indices of shape (templates, tokens). Context never crosses lines."""
        edges, lines = self.words.edges, self.lines
        byte_classes = np.frombuffer(self.raw.translate(_TOKEN_BITS), np.uint8)
        token_classes = np.bitwise_or.reduceat(byte_classes, edges)[::2].astype(
            np.int32
        )
        initial_class = byte_classes[edges[::2]].astype(np.int32)
        length_bucket = _LENGTH_BUCKETS.take(
            edges[1::2] - edges[::2], mode="clip"
        ).astype(np.int32)
        shape = (initial_class * 256 + token_classes) * 16 + length_bucket
        case = initial_class * 8 + (token_classes & _ALPHANUMERIC_MASK)
        cue_words, cue_types = zip(*_CUE_WORDS)
        cue_ids = self.words.ids(pa.array(cue_words, pa.large_binary()))
        cue = np.array([0, *cue_types], np.int32)[cue_ids] * _CASES

        def lag(values: np.ndarray) -> np.ndarray:
            shifted = np.roll(values, 1)
            shifted[lines[:-1]] = 0
            return shifted

        def lead(values: np.ndarray) -> np.ndarray:
            shifted = np.roll(values, -1)
            shifted[lines[1:] - 1] = 0
            return shifted

        gaps = self.gaps.copy()
        gaps[lines] = _LINE_FEED_MASK
        prev_cue, next_cue = lag(cue), lead(cue)
        cue_window = (lag(prev_cue), prev_cue, cue, next_cue, lead(next_cue))
        templates = [shape, lag(shape), lead(shape), token_classes, gaps[:-1], gaps[1:]]
        templates += [
            *(context_cue + case for context_cue in cue_window),
            np.zeros_like(case),
        ]
        return np.stack(templates) + _TEMPLATE_OFFSETS[:-1, None]

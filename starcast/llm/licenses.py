"""Detect license names and notices using a positional inverted index of rare words.

The first pass computes the document frequency of each template word. Each template is then indexed
by its anchor, the highest-IDF word in its key phrases. The second pass looks up each document's
words in that index. Each hit gives a candidate start position; the remaining template words are
matched by their offsets from that start, and finally the key phrases are verified.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starcast.llm.arrays import counts_to_offsets, unique_counts
from starcast.llm.batches import (
    document_frequencies,
    report,
    build_struct_lists,
    make_text_udf,
)
from starcast.llm.license_templates import TEMPLATES, Template
from starcast.llm.words import Words, split_words

_MATCH_RESULT_SCHEMA = "n_words bigint, matches array<struct<start bigint, label string, template int, score double>>"
_CHUNK_BYTES = 1024 * 1024

# Stride between texts in the shared word position space, so a match cannot span two texts.
_TEXT_GAP = 1 << 32


@dataclass(frozen=True)
class ScanSettings:
    """Thresholds for license matching.

    Words found within `slack` words of their expected positions must account for at least
    `min_score` of the template's IDF weight.
    """

    min_score: float = 0.7
    slack: int = 6


class _Postings:
    """Positional posting lists for the template words in a batch of texts."""

    def __init__(self, words: Words, vocabulary: pa.Array):
        word_ids = words.ids(vocabulary)
        token_idx = np.flatnonzero(word_ids)
        token_idx = (
            np.sort(word_ids[token_idx].astype(np.int64) << 32 | token_idx) & 0xFFFFFFFF
        )
        text_idx = words.owners[token_idx]
        self.places = text_idx * _TEXT_GAP + token_idx - words.offsets[text_idx]
        self.offsets = counts_to_offsets(
            np.bincount(word_ids[token_idx], minlength=len(vocabulary) + 1)
        )

    def of(self, word_id: int) -> np.ndarray:
        """Return the word's positions in ascending order."""
        return self.places[self.offsets[word_id] : self.offsets[word_id + 1]]

    def has(self, word_id: int, positions: np.ndarray, slack: int = 0) -> np.ndarray:
        """Return whether the word occurs within `slack` words of each position."""
        postings = self.of(word_id)
        return np.searchsorted(postings, positions - slack) < np.searchsorted(
            postings, positions + slack, "right"
        )


@dataclass(frozen=True)
class _CompiledTemplate:
    """A template encoded as word IDs, with IDF weights, key phrase ranges and an anchor offset."""

    number: int
    words: np.ndarray
    weights: np.ndarray
    phrases: list[range]
    anchor: int

    def match(
        self, postings: _Postings, settings: ScanSettings
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchor positions and scores of this template's matches."""
        starts = postings.of(self.words[self.anchor]) - self.anchor
        scores = np.ones(len(starts))
        for offset in np.argsort(-self.weights):
            is_present = postings.has(
                self.words[offset], starts + offset, settings.slack
            )
            scores = scores - ~is_present * self.weights[offset]
            starts, scores = (
                values[scores >= settings.min_score] for values in (starts, scores)
            )
        for phrase in self.phrases:
            slack = 0 if self.anchor in phrase else settings.slack
            shifted_starts = starts[:, None] + np.arange(-slack, slack + 1)
            word_hits = [
                postings.has(self.words[offset], shifted_starts + offset)
                for offset in phrase
            ]
            is_verbatim = np.all(word_hits, axis=0).any(axis=1)
            starts, scores = starts[is_verbatim], scores[is_verbatim]
        return starts + self.anchor, scores


def _parse_template(template: Template) -> tuple[list[str], list[range]]:
    """Tokenize a template and return its words and the offset range of each key phrase."""
    parts = [split_words(part) for part in re.split(r"[\[\]]", template.text)]
    offsets = counts_to_offsets([len(part) for part in parts])
    phrases = [range(*bounds) for bounds in zip(offsets[1::2], offsets[2::2])] or [
        range(offsets[-1])
    ]
    if not all(phrases):
        raise ValueError(f"a key phrase of {template} has no words")
    return [word for part in parts for word in part], phrases


@dataclass(frozen=True)
class LicenseIndex:
    """Compiled license templates indexed by anchor word, with their vocabulary and labels."""

    vocabulary: pa.Array
    patterns: dict[int, list[_CompiledTemplate]]
    labels: pa.Array

    @classmethod
    def build(cls, docs: DataFrame, templates: Sequence[Template]) -> "LicenseIndex":
        """Build the template index using IDF weights computed over all of `docs`."""
        parsed = [_parse_template(template) for template in templates]
        terms = sorted({word for words, _ in parsed for word in words})
        vocabulary = pa.array(terms, pa.large_binary())
        num_ids = len(terms) + 1

        def get_distinct_word_ids(texts: pa.Array) -> np.ndarray:
            words = Words.of(texts)
            word_ids = words.ids(vocabulary)
            return (
                unique_counts((words.owners * num_ids + word_ids)[word_ids > 0])[0]
                % num_ids
            )

        doc_freqs, num_docs = document_frequencies(docs, get_distinct_word_ids, num_ids)
        idf = 1 + np.log((1 + num_docs) / (1 + doc_freqs))
        word_to_id = {word: word_id for word_id, word in enumerate(terms, 1)}
        patterns = defaultdict(list)
        for template_id, (words, phrases) in enumerate(parsed):
            word_ids = np.array([word_to_id[word] for word in words])
            weights = idf[word_ids] / idf[word_ids].sum()
            anchor = max(
                (offset for phrase in phrases for offset in phrase), key=weights.item
            )
            patterns[word_ids[anchor]].append(
                _CompiledTemplate(template_id, word_ids, weights, phrases, anchor)
            )
        labels = pa.array([template.label for template in templates], pa.string())
        return cls(vocabulary, dict(patterns), labels)

    def search(self, texts: pa.Array, settings: ScanSettings) -> dict:
        """Return the word count and template matches for each text."""
        words = Words.of(texts)
        postings = _Postings(words, self.vocabulary)
        results = [(*np.zeros((3, 0), np.int64), np.zeros(0))]
        for anchor, patterns in self.patterns.items():
            for pattern in patterns if len(postings.of(anchor)) else ():
                positions, scores = pattern.match(postings, settings)
                text_idx, starts = np.divmod(positions, _TEXT_GAP)
                starts = np.maximum(starts - pattern.anchor, 0)
                results.append(
                    (text_idx, starts, np.full(len(starts), pattern.number), scores)
                )
        text_idx, starts, template_ids, scores = map(np.concatenate, zip(*results))
        order = np.lexsort((template_ids, starts, text_idx))
        matches = build_struct_lists(
            counts_to_offsets(np.bincount(text_idx, minlength=len(texts))),
            start=starts[order],
            label=self.labels.take(template_ids[order]),
            template=template_ids[order].astype(np.int32),
            score=scores[order],
        )
        return {"n_words": words.counts, "matches": matches}


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Return `doc_id`, `n_words` and all `matches` (sorted by start and template) for each row.

    Each match has an estimated `start` (zero-based word offset), a `label`, a `template` index and
    a `score`, the matched fraction of the template's IDF weight. ASCII case and punctuation are
    ignored, and matches may overlap. Null and empty texts have no words or matches. Duplicate rows
    and null IDs are preserved. No text is shuffled.
    """
    search = partial(LicenseIndex.build(docs, templates).search, settings=settings)
    return report(
        docs, make_text_udf(search, _MATCH_RESULT_SCHEMA, _CHUNK_BYTES)("text")
    )

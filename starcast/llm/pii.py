"""Detect and redact personally identifiable information (PII).

Validated regex patterns find high-confidence matches. A conditional random field (CRF) over word
shapes, trained on a small labelled dataset, adds what they miss: other number formats, secrets,
names and addresses. Each task decodes all lines in a batch of texts at once, with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, octet_length, when

from starcast.llm.arrays import offsets_to_segment_ids, segment_offsets
from starcast.llm.batches import ROW_BYTES, sanitize_text, report, make_text_udf
from starcast.llm.crf import Crf
from starcast.llm.pii_patterns import (
    PATTERN_KINDS,
    Span,
    is_plausible_value,
    find_pattern_spans,
)
from starcast.llm.word_shapes import FEATURE_COUNT, Tokens
from starcast.runtime import materialize

MAX_TRAINING_BYTES = 2 * 1024 * 1024

_SPANS_SCHEMA = (
    "spans array<struct<kind string, start bigint, end bigint, by_pattern boolean>>"
)
_CHUNK_BYTES = 1024 * 1024


def _to_code_point_offsets(
    tokens: Tokens, text_indices: np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    """Convert byte offsets within a batch to code point offsets within the corresponding texts."""
    continuations = np.flatnonzero(np.frombuffer(tokens.raw, np.uint8) & 0xC0 == 0x80)
    starts = tokens.text_starts[text_indices]
    skipped = np.searchsorted(continuations, byte_offsets) - np.searchsorted(
        continuations, starts
    )
    return byte_offsets - starts - skipped


@dataclass(frozen=True)
class Tagger:
    """A CRF-based PII tagger. Label 0 is non-PII text, and label `i` is `kinds[i - 1]`."""

    kinds: tuple[str, ...]
    crf: Crf

    @classmethod
    def fit(cls, examples: DataFrame, max_bytes: int = MAX_TRAINING_BYTES) -> "Tagger":
        """Train on examples with `text` and `spans` (`kind`, `start`, `end`) columns.

        Each token is labelled with the kind of a span it overlaps. Null spans are ignored, and a
        tagger trained on no examples tags nothing. Raises ValueError if the text exceeds
        `max_bytes` in total.
        """
        spans = expr(
            "filter(spans, s -> s.kind IS NOT NULL AND s.start < s.end) AS spans"
        )
        examples = materialize(
            examples.select(sanitize_text("text").alias("text"), spans)
        )
        if (
            examples.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 0
        ) > max_bytes:
            raise ValueError(f"expected at most {max_bytes} bytes of labelled text")
        rows = sorted((row.text, row.spans or []) for row in examples.collect())
        extra_kinds = {span.kind for _, spans in rows for span in spans} - set(
            PATTERN_KINDS
        )
        kinds = (*PATTERN_KINDS, *sorted(extra_kinds))

        tokens = Tokens.of(pa.array([text for text, _ in rows], pa.string()))
        words = tokens.words
        starts, ends = _to_code_point_offsets(
            tokens, words.owners, words.edges.reshape(-1, 2).T
        )
        targets = np.zeros(len(starts), int)
        for (_, spans), token_slice in zip(
            rows, map(slice, words.offsets, words.offsets[1:])
        ):
            for span in spans:
                overlaps_span = (starts[token_slice] < span.end) & (
                    ends[token_slice] > span.start
                )
                targets[token_slice][overlaps_span] = kinds.index(span.kind) + 1
        shape = FEATURE_COUNT, len(kinds) + 1
        return cls(kinds, Crf.fit(tokens.features(), tokens.lines, targets, shape))

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's CRF spans: consecutive tokens in a line with the same PII label."""
        tokens = Tokens.of(texts)
        labels = self.crf.decode(tokens.features(), tokens.lines)
        edges = tokens.words.edges
        run_offsets = segment_offsets(labels, offsets_to_segment_ids(tokens.lines))
        is_pii = labels[run_offsets[:-1]] > 0
        first = run_offsets[:-1][is_pii]
        last = run_offsets[1:][is_pii] - 1
        text_indices = np.searchsorted(tokens.words.offsets, first, "right") - 1
        bounds = _to_code_point_offsets(
            tokens, text_indices, np.stack([edges[2 * first], edges[2 * last + 1]])
        )
        spans_by_text = [[] for _ in range(len(texts))]
        for text_index, label, start, end in zip(
            text_indices, labels[first], *bounds.tolist()
        ):
            spans_by_text[text_index].append(Span(self.kinds[label - 1], start, end))
        return spans_by_text

    def spans(self, texts: pa.Array) -> Iterator[tuple[str, list[tuple]]]:
        """Yield each text with its pattern spans and the CRF spans they do not fully cover."""
        for text, crf_spans in zip(texts.to_pylist(), self.tag(texts)):
            pattern_spans = find_pattern_spans(text)
            spans = [(*span, True) for span in pattern_spans]
            spans += [
                (*span, False)
                for span in _find_additional_spans(text, crf_spans, pattern_spans)
            ]
            yield text, sorted(
                spans, key=lambda span: (self.kinds.index(span[0]), span[1:])
            )


def _find_additional_spans(
    text: str, crf_spans: list[Span], pattern_spans: list[Span]
) -> Iterator[Span]:
    """Yield the plausible CRF spans that pattern spans do not fully cover.

    A span is extended to include a leading "+", or a leading "(" that it closes.
    """
    covered = {pos for span in pattern_spans for pos in range(span.start, span.end)}
    for kind, start, end in crf_spans:
        is_new = any(
            text[pos].isalnum() and pos not in covered for pos in range(start, end)
        )
        if is_new and is_plausible_value(kind, text[start:end]):
            prev_char = text[start - 1 : start]
            has_prefix = prev_char == "+" or (
                prev_char == "(" and ")" in text[start:end]
            )
            yield Span(kind, start - has_prefix, end)


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return each row's `doc_id` and PII `spans`, ordered by the tagger's kinds and then by start.

    Each span has a `kind`, a `start` and exclusive `end` in code points, and a `by_pattern` flag
    for regex matches. Spans may overlap. Null and empty texts have no spans. Duplicate rows and
    null ids are processed like any other row.
    """

    def find_spans(texts: pa.Array) -> dict:
        return {"spans": [spans for _, spans in tagger.spans(texts)]}

    return report(docs, make_text_udf(find_spans, _SPANS_SCHEMA, _CHUNK_BYTES)("text"))


def _redact_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def redact_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as `[EMAIL]`.

    All rows and columns are preserved. Overlapping spans are merged under the first span's
    placeholder. Null texts stay null.
    """

    def redact(texts: pa.Array) -> dict:
        return {
            "text": [
                _redact_spans(*text_and_spans) for text_and_spans in tagger.spans(texts)
            ]
        }

    redacted = make_text_udf(redact, "text string", _CHUNK_BYTES)("text")["text"]
    return docs.withColumn("text", when(isnotnull("text"), redacted))

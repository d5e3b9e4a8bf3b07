"""Test that PII patterns match the reference regexes and that the CRF detects what they miss.

All personal data and credentials in this file are synthetic.
"""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from starcast.llm.crf import Crf
from starcast.llm.pii import Tagger, find_personal_data, redact_personal_data
from starcast.llm.pii_examples import SPANS_COLUMN, generate_synthetic_examples
from starcast.llm.pii_patterns import find_pattern_spans
from starcast.llm.queries import personal_data_spans
from starcast.llm.tables import read_table
from starcast.runtime import create_small_dataframe
from tests.comparison import collect_sorted_rows
from tests.llm.samples import (
    collect_by_id,
    make_documents,
    collect_sorted_ids,
    make_edge_case_documents,
    random_text,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        luhn_terms = (digit * (1 + pos % 2) for pos, digit in enumerate(digits))
        return (
            13 <= len(digits) <= 19
            and sum(term - 9 * (term > 9) for term in luhn_terms) % 10 == 0
        )
    return kind == "email" or 9 <= len(digits) <= 15


def find_reference_spans(text: str) -> list[tuple]:
    candidates = (
        (kind, m)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in candidates if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark) -> Tagger:
    return Tagger.fit(generate_synthetic_examples(spark))


def test_pattern_spans_match_reference():
    rng = random.Random(4)
    fragments = [
        *"@.. -+(a1é٣",
        "b.c",
        "25",
        "256",
        "007",
        "1.2",
        "+1 555",
        "4111111111111111",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(5000)]
    expected = [find_reference_spans(text) for text in texts]
    assert [find_pattern_spans(text) for text in texts] == expected
    assert {span[0] for spans in expected for span in spans} == set(REFERENCE_PATTERNS)


def test_skips_long_non_matching_sequences():
    text = f"{'a' * 300_000} @ {'7' * 300_000}.1.1.1 a@b.c"
    assert find_pattern_spans(text) == [("email", len(text) - 5, len(text))]


def test_viterbi_finds_the_best_path():
    rng = np.random.default_rng(5)
    offsets = np.array([0, 3, 4, 10, 12, 17])
    crf = Crf(np.arange(9), rng.normal(size=(9, 3)), 2 * rng.normal(size=(3, 3)))
    features = rng.integers(0, 9, (2, 17))
    emissions = crf.weights[features].sum(axis=0)
    decoded = crf.decode(features, offsets)
    for start, end in zip(offsets, offsets[1:]):
        paths = np.array(list(product(range(3), repeat=end - start)))
        scores = emissions[np.arange(start, end), paths].sum(axis=1)
        scores += crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        assert decoded[start:end].tolist() == paths[scores.argmax()].tolist()


def test_crf_learns_labels_that_depend_on_transitions():
    positions = np.tile(np.arange(6), 20)
    offsets = np.arange(0, 121, 6)
    features = (positions == 0).astype(int)[None]
    crf = Crf.fit(features, offsets, positions % 3, (2, 3))
    assert (crf.decode(features, offsets) == positions % 3).all()


def test_tagger_accuracy_on_held_out_examples(spark, tagger):
    held_out = generate_synthetic_examples(spark, variants=10, seed=1).collect()
    predictions = tagger.tag(pa.array([row.text for row in held_out]))
    is_correct = [
        [(span.kind, span.end) for span in row.spans]
        == [(span.kind, span.end) for span in predicted_spans]
        for row, predicted_spans in zip(held_out, predictions)
    ]
    assert np.mean(is_correct) > 0.95


def test_redacts_pii_missed_by_patterns(spark, tagger):
    cases = {
        "Über 🙂 ask Dr. Alma Quist at alma@example.org.": "Über 🙂 ask Dr. [NAME] at [EMAIL].",
        "Call (555) 010-4477 today\nSSN: 000-12-3456": "Call [PHONE] today\nSSN: [SSN]",
        "use password=0f3a9c1b7e2d4a6c8b now": "use password=[SECRET] now",
        "paid 4111 1111 1111 1111 from 192.0.2.1": "paid [CARD] from [IP]",
        None: None,
    }
    non_pii_texts = [
        "Order 4111111111111112 of Version 2.0 ships 2031-04-12.",
        "Buy Now " * 50,
    ]
    redacted_by_id = collect_by_id(
        redact_personal_data(make_documents(spark, [*cases, *non_pii_texts]), tagger)
    )
    assert [redacted_by_id[i].text for i in sorted(redacted_by_id)] == [
        *cases.values(),
        *non_pii_texts,
    ]


def test_sample_documents_include_pattern_spans_without_false_positives_in_prose(
    spark, medium_dir
):
    rows_by_id = collect_by_id(personal_data_spans(spark, medium_dir))
    false_positives = 0
    for doc in read_table(spark, medium_dir, "documents").collect():
        row, spans = rows_by_id[doc.doc_id], find_reference_spans(doc.text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        false_positives += bool(row.spans) and not re.search(
            "[0-9@]|[A-Z]{20}", doc.text
        )
    assert not false_positives


def test_handles_edge_case_rows_and_empty_input(spark, tagger):
    docs = make_edge_case_documents(spark)
    assert collect_sorted_ids(
        find_personal_data(docs, tagger).filter("spans IS NOT NULL")
    ) == collect_sorted_ids(docs)
    assert collect_sorted_rows(
        redact_personal_data(docs, tagger).drop("text")
    ) == collect_sorted_rows(docs.drop("text"))
    assert find_personal_data(make_documents(spark, []), tagger).collect() == []
    long_text = f"{random_text('long', 30_000)} call 555-010-4477"
    (row,) = find_personal_data(make_documents(spark, [long_text]), tagger).collect()
    assert row.spans == [("phone", len(long_text) - 12, len(long_text), False)]


def test_fit_accepts_empty_and_rejects_oversized_training_data(spark):
    for rows in ([], [(None, None), ("plain", [None])]):
        untrained_tagger = Tagger.fit(
            create_small_dataframe(spark, rows, f"text string, {SPANS_COLUMN}")
        )
        assert untrained_tagger.tag(pa.array(["a@b.c", ""])) == [[], []]
    with pytest.raises(ValueError, match="at most"):
        Tagger.fit(generate_synthetic_examples(spark), max_bytes=1000)

"""Test equality checks with Merkle roots and edit detection with tree diffs."""

import random

import pytest

from starcast.llm.fingerprints import (
    compare_trees,
    fingerprint_documents,
    locate_edits,
    merkle_tree,
)
from starcast.runtime import create_small_dataframe
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    collect_sorted_ids,
    make_edge_case_documents,
    random_text,
)

PARAGRAPHS = [f"{random_text(i, 8)}. {random_text(-i - 1, 8)}.\n" for i in range(40)]


def compare_text_pairs(spark, pairs) -> list:
    diff_col = compare_trees(merkle_tree("old"), merkle_tree("new")).alias("change")
    return (
        create_small_dataframe(spark, pairs, "old string, new string")
        .select("*", diff_col)
        .collect()
    )


def test_root_hashes_match_only_for_equal_texts(spark):
    texts = [
        "a\nb",
        "a\nb",
        "b\na",
        "a\nb\n",
        "a\n\nb",
        "a b",
        "A\nb",
        "a. b",
        "a.  b",
        "",
        None,
    ]
    roots = [
        row.fingerprint
        for row in fingerprint_documents(make_documents(spark, texts)).collect()
    ]
    assert roots[0] == roots[1] and roots[-1] == roots[-2]
    assert len(set(roots)) == len(texts) - 2


def test_applying_edits_reconstructs_new_text(spark):
    rng = random.Random(1)
    fragments = [*PARAGRAPHS[:6], "\n", "é🙂. ", "no end ", "...", "x" * 300]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(300)]
    texts += [text or "" for text in EDGE_CASE_TEXTS]
    for old, new, diff in compare_text_pairs(
        spark, [*zip(texts, texts[1:]), *zip(texts, texts)]
    ):
        patched = old
        for edit in reversed(diff.edits):
            inserted = new[edit.new_start : edit.new_end]
            patched = patched[: edit.old_start] + inserted + patched[edit.old_end :]
        assert patched == new
        assert 0 <= diff.likeness <= 1 and (diff.likeness == 1) == (old == new)


def test_edits_have_sentence_granularity(spark):
    old = "".join(PARAGRAPHS)
    deleted = random_text(30, 8) + ". "
    inserted = "A new paragraph.\n"
    new = old.replace(deleted, "").replace(PARAGRAPHS[5], inserted + PARAGRAPHS[5])
    ((_, _, diff),) = compare_text_pairs(spark, [(old, new)])
    spans = [
        (old[e.old_start : e.old_end], new[e.new_start : e.new_end]) for e in diff.edits
    ]
    assert spans == [("", inserted), (deleted, "")]
    assert diff.likeness == pytest.approx(1 - len(deleted + inserted) / len(old + new))


def test_fingerprint_tables_are_compared_by_doc_id(spark):
    old_df = make_documents(
        spark, [(1, "same"), (2, "a\nb\n"), (2, "a\nb\n"), (3, "gone"), (None, "x")]
    )
    new_df = make_documents(
        spark, [(1, "same"), (2, "a\nc\n"), (4, "new"), (None, "y")]
    )
    (row,) = locate_edits(
        fingerprint_documents(old_df), fingerprint_documents(new_df)
    ).collect()
    assert (row.doc_id, row.likeness, row.edits) == (2, 0.5, [(2, 4, 2, 4)])


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    fingerprints_df = fingerprint_documents(docs)
    assert collect_sorted_ids(fingerprints_df) == collect_sorted_ids(docs)
    rows_by_id = collect_by_id(fingerprints_df)
    assert all(
        rows_by_id[i].tree.n_chars == len(text or "")
        for i, text in enumerate(EDGE_CASE_TEXTS)
    )
    assert fingerprint_documents(make_documents(spark, [])).collect() == []

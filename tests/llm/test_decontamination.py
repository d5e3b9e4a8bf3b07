"""Test that suffix-array search returns exactly the maximal verbatim matches."""

import random

import pytest

from starcast.llm import sql
from starcast.llm.decontamination import (
    MatchSettings,
    find_contamination,
    remove_contaminated,
)
from starcast.llm.queries import benchmark_overlap
from starcast.llm.tables import SCHEMAS
from starcast.runtime import create_small_dataframe
from tests.comparison import assert_same_rows, get_executed_plan, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    collect_sorted_ids,
    make_edge_case_documents,
    random_text,
    run_sql,
    with_conflicting_columns,
    write_data_folder,
)


def make_benchmark(spark, rows):
    return create_small_dataframe(spark, rows, SCHEMAS["benchmark"])


def brute_force_overlaps(text: str, item: str, window: int) -> list[tuple]:
    """Return (start, length) for each maximal match, treating each character as one word."""
    offsets = range(len(text) + 1)
    spans = [
        (start, end)
        for start in offsets
        for end in offsets
        if start < end and text[start:end] in item
    ]
    return [
        (start, end - start)
        for start, end in spans
        if end - start >= min(window, len(item))
        and not {(start - 1, end), (start, end + 1)} & set(spans)
    ]


@pytest.mark.parametrize(
    "settings",
    [
        MatchSettings(window=4),
        MatchSettings(window=7, shard_bytes=500, block_bytes=700),
    ],
    ids=["one shard", "many shards and blocks"],
)
def test_repetitive_texts_match_brute_force(spark, settings):
    rng = random.Random(3)
    texts = ["".join(rng.choices("aaabbbbx", k=rng.randint(0, 45))) for _ in range(120)]
    items = ["".join(rng.choices("aaabbbby", k=rng.randint(5, 30))) for _ in range(14)]
    texts += ["a" * 40, "ab" * 20, items[0], items[1][:3], items[1][3:]]
    items += ["a" * 17, "ab" * 9, "bab", ""]
    benchmark_df = make_benchmark(spark, enumerate(map(" ".join, items)))
    docs = make_documents(spark, map(" ".join, texts))
    for row in find_contamination(docs, benchmark_df, settings).collect():
        text = texts[row.doc_id]
        expected = [
            (*overlap, str(item_index))
            for item_index, item in enumerate(items)
            for overlap in brute_force_overlaps(text, item, settings.window)
        ]
        assert [match[:3] for match in row.matches] == sorted(expected)
        for start, length, item_id, item_start in row.matches:
            assert items[int(item_id)][item_start:].startswith(
                text[start : start + length]
            )
        matched_positions = {
            pos for start, length, _ in expected for pos in range(start, start + length)
        }
        assert (row.n_words, row.n_hit) == (len(text), len(matched_positions))


def assert_matches_sql(spark, data_dir: str) -> None:
    expected = run_sql(spark, sql.BENCHMARK_OVERLAP, data_dir, "documents", "benchmark")
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_overlap(spark, data_dir), expected)


def test_sample_documents_match_sql(spark, small_dir):
    assert_matches_sql(spark, small_dir)


def test_edge_case_benchmark_items_match_sql(spark, tmp_path):
    quote = random_text("quote", 25)
    items = [
        (10, quote),
        (9, quote),
        (9, quote),
        (None, "Ünïcödé İstanbul"),
        (2, None),
        (3, "?"),
    ]
    nine_words = " ".join(quote.split()[:9])
    texts = [
        *EDGE_CASE_TEXTS[:8],
        quote.upper().replace(" ", ",\n"),
        nine_words,
        "ünïcödé İstanbul",
    ]
    tables = {
        "documents": make_documents(spark, texts),
        "benchmark": make_benchmark(spark, items),
    }
    assert_matches_sql(spark, write_data_folder(tmp_path, **tables))


def test_edge_case_rows_are_reported_and_filtered_without_shuffle(spark):
    docs = make_edge_case_documents(spark)
    benchmark_df = with_conflicting_columns(
        make_benchmark(spark, [(1, random_text("repeated")), (2, EDGE_CASE_TEXTS[8])])
    )
    contamination_df = find_contamination(docs, benchmark_df)
    assert collect_sorted_ids(contamination_df) == collect_sorted_ids(docs)
    assert collect_by_id(contamination_df)[8].matches == [(0, 30_000, "2", 0)]
    cleaned_df = remove_contaminated(docs, benchmark_df)
    assert collect_sorted_rows(cleaned_df) == collect_sorted_rows(
        docs.filter("doc_id IS NULL OR doc_id NOT IN (8, 100)")
    )
    assert "Exchange" not in get_executed_plan(cleaned_df)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            make_documents(spark, []), make_benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )
    contamination_df = find_contamination(
        make_documents(spark, ["a b", None]), make_benchmark(spark, [])
    )
    assert collect_sorted_rows(contamination_df) == [(0, 2, 0, []), (1, 0, 0, [])]

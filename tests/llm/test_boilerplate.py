"""Test that a line is removed if and only if it appears on enough distinct sites."""

import re

from pyspark.sql.functions import col, lit

from starcast.llm import sql
from starcast.llm.boilerplate import (
    BoilerplateSettings,
    extract_line_occurrences,
    remove_boilerplate,
    find_boilerplate_lines,
)
from starcast.llm.queries import documents_without_boilerplate
from tests.comparison import assert_same_rows, get_executed_plan, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    run_sql,
    write_data_folder,
)

ROWS = [
    (1, "menu\nown one\n\nmenu", "en", "a"),
    (2, " menu\r\nlocal\n\nlocal", "en", "b"),
    (3, "local\nlocal\n", "en", "b"),
    (4, "menu", "en", "c"),
    (4, "menu", "en", "c"),
    (4, "same id\nmenu", "en", "c"),
    (None, "menu\nlocal\nown one", "en", None),
]


def collect_cleaned_rows(spark, **settings) -> list[tuple]:
    cleaned_df = remove_boilerplate(
        make_documents(spark, ROWS), col("source"), BoilerplateSettings(**settings)
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(cleaned_df))
    return collect_sorted_rows(cleaned_df.select("doc_id", "text", "n_removed"))


def assert_matches_sql(spark, data_dir: str) -> None:
    expected = run_sql(spark, sql.DOCUMENTS_WITHOUT_BOILERPLATE, data_dir, "documents")
    assert sum(expected["n_removed"].to_pylist()) > 0
    assert_same_rows(documents_without_boilerplate(spark, data_dir), expected)


def test_sample_documents_match_sql(spark, medium_dir):
    assert_matches_sql(spark, medium_dir)


def test_edge_case_texts_match_sql_with_shuffle_joins(spark, tmp_path, no_broadcast):
    rows = [
        (i, f"ten\n \nnine {i // 9}\n\tten \n{i}", "en", f"site {i}") for i in range(10)
    ]
    rows += [
        (100 + i, text, None, None) for i, text in enumerate([*EDGE_CASE_TEXTS, "ten"])
    ]
    assert_matches_sql(
        spark, write_data_folder(tmp_path, documents=make_documents(spark, rows))
    )


def test_threshold_counts_distinct_sites_not_occurrences(spark):
    assert collect_cleaned_rows(spark, min_sites=2) == [
        (1, "own one\n", 2),
        (2, "local\n\nlocal", 1),
        (3, "local\nlocal\n", 0),
        (4, "", 1),
        (4, "", 1),
        (4, "same id", 1),
        (None, "local\nown one", 1),
    ]


def test_keep_first_retains_line_in_first_document(spark):
    cleaned_rows = collect_cleaned_rows(spark, min_sites=3, keep_first=True)
    assert [doc_id for doc_id, text, _ in cleaned_rows if "menu" in text] == [1]


def test_exact_counts_correct_low_precision_sketch(spark):
    site_counts = [3, *range(90, 111), 900]
    rows = [
        (i, "\n".join(f"on {n}" for n in site_counts if i < n), "en", str(i))
        for i in range(900)
    ]
    occurrences_df = extract_line_occurrences(
        make_documents(spark, rows), col("source")
    )
    lines = find_boilerplate_lines(
        occurrences_df, BoilerplateSettings(min_sites=100, sketch_bits=6)
    ).collect()
    assert sorted(row.sites for row in lines if row.is_exact) == list(range(100, 111))
    assert sum(not row.is_exact for row in lines) == 1


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    cleaned_df = remove_boilerplate(
        docs.withColumn("n_lines", lit("replaced")), col("source")
    )
    assert collect_sorted_rows(
        cleaned_df.drop("n_lines", "n_removed")
    ) == collect_sorted_rows(docs)
    assert {row.n_lines for row in cleaned_df.collect()} == {0, 1, 3, 3000}
    assert remove_boilerplate(make_documents(spark, []), col("source")).collect() == []

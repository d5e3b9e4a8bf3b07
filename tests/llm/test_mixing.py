"""Test that source mixing is deterministic and meets capped targets without splitting documents."""

import re
from collections import Counter, defaultdict

import pytest

from starcast.llm.mixing import MixSettings, cyclic_weights, plan_mix
from starcast.llm.queries import source_mix
from starcast.llm.tables import read_table
from starcast.runtime import create_small_dataframe
from tests.comparison import get_executed_plan, collect_sorted_rows
from tests.llm.samples import (
    collect_by_id,
    make_documents,
    collect_sorted_ids,
    make_edge_case_documents,
    random_text,
    write_data_folder,
)

# Skewed input: one source has most of the rows, and small sources get the largest weights.
SOURCES = ["Z"] * 4 + ["a"] * 300 + ["b"] * 60 + ["é"] * 45 + ["🙂"] * 30 + [None] * 20
ROWS = [
    (i, random_text(i, 1 + i * 7 % 40), "en", source)
    for i, source in enumerate(SOURCES)
]


def weights(spark, rows):
    return create_small_dataframe(spark, rows, "source string, weight double")


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    remaining_weights = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }
    targets = {}
    while remaining_weights:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            remaining_weights.values()
        )
        capped_sources = [
            source
            for source in remaining_weights
            if remaining_weights[source] * scale > 3 * sizes[source]
        ]
        for source in capped_sources or list(remaining_weights):
            targets[source] = min(
                remaining_weights.pop(source) * scale, 3 * sizes[source]
            )
    return targets


def assert_matches_reference(spark, data_dir: str) -> None:
    rows_by_id = collect_by_id(source_mix(spark, data_dir))
    rows_by_source = defaultdict(list)
    for doc in read_table(spark, data_dir, "documents").collect():
        assert rows_by_id[doc.doc_id].size == len(
            re.findall(r"[^\x20\x09-\x0D]+", doc.text or "")
        )
        rows_by_source[doc.source].append(rows_by_id[doc.doc_id])
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        rows = rows_by_source[source]
        assert {row.source_size for row in rows} == {sizes[source]}
        assert all(row.target == pytest.approx(target) for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        repeats = {row.repeats for row in rows}
        assert max(repeats) <= min(min(repeats) + 1, 3)


def test_sample_documents_match_reference(spark, medium_dir):
    assert_matches_reference(spark, medium_dir)


def test_excess_is_redistributed_until_no_source_exceeds_cap(
    spark, tmp_path, no_broadcast
):
    assert_matches_reference(
        spark, write_data_folder(tmp_path, documents=make_documents(spark, ROWS))
    )


def test_sample_matches_report_and_is_deterministic_per_seed(spark):
    docs = make_documents(spark, ROWS)
    weights_df = cyclic_weights(docs, (5, 2, 1))
    mix = plan_mix(docs, weights_df)
    sampled_rows = collect_sorted_rows(mix.sample().select("doc_id", "epoch"))
    planned_rows = [
        (row.doc_id, epoch)
        for row in mix.report().collect()
        for epoch in range(row.repeats)
    ]
    assert sampled_rows == sorted(planned_rows, key=repr)
    shuffled_df = make_documents(spark, ROWS[::-1]).repartition(5)
    assert collect_sorted_rows(
        plan_mix(shuffled_df, weights_df).report()
    ) == collect_sorted_rows(mix.report())
    assert collect_sorted_rows(
        plan_mix(docs, weights_df, MixSettings(seed=1)).report()
    ) != collect_sorted_rows(mix.report())
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(mix.sample()))


def test_many_sources_are_ranked_across_multiple_partitions(spark):
    sources = [None, "", "\uffff", "🙂", *(random_text(i, 2) for i in range(500))]
    docs = make_documents(
        spark, [(i, "text", "en", source) for i, source in enumerate(sources * 2)]
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        weights_df = cyclic_weights(docs, range(len(sources)))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sorted_sources = [*sorted(sources[1:]), None]
    assert dict(weights_df.collect()) == {
        source: rank for rank, source in enumerate(sorted_sources)
    }
    assert len(
        weights_df.inputFiles()
    ) > 1 and "SinglePartition" not in get_executed_plan(weights_df)


def test_unweighted_sources_are_excluded_and_caps_can_leave_budget_unfilled(spark):
    docs = make_documents(
        spark, [(i, "two words", "en", source) for i, source in enumerate("abcde")]
    )
    weights_df = weights(spark, [("a", 1.0), ("b", 0.0), ("c", None), ("unknown", 9.0)])
    report_df = (
        plan_mix(docs, weights_df, MixSettings(max_epochs=2))
        .report()
        .select("doc_id", "taken")
    )
    assert collect_sorted_rows(report_df) == [(0, 4), (1, 0), (2, 0), (3, 0), (4, 0)]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    mix = plan_mix(docs, cyclic_weights(docs, [1]), MixSettings(share=3))
    assert collect_sorted_ids(mix.report()) == collect_sorted_ids(docs)
    non_blank_counts = Counter(
        row for row in docs.collect() if (row.text or "").strip()
    )
    assert (
        Counter(mix.sample().drop("epoch").collect())
        == non_blank_counts + non_blank_counts + non_blank_counts
    )


def test_handles_empty_input_and_empty_texts(spark):
    for texts in ([], [None, ""]):
        docs = make_documents(spark, texts)
        mix = plan_mix(docs, cyclic_weights(docs, [1]))
        assert [tuple(row)[1:] for row in mix.report().collect()] == [(0,) * 5] * len(
            texts
        )
        assert mix.sample().count() == 0

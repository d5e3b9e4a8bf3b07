"""Test the corpus pipeline end to end, with each stage consuming the previous stage's output."""

import corpus_pipeline
from starcast.llm.tables import SCHEMAS, read_table
from starcast.runtime import create_small_dataframe, stored
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    collect_by_id,
    make_documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    write_data_folder,
)

BENCHMARK_ROWS = [(1, random_text("question", 30))]


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path,
        benchmark=create_small_dataframe(spark, BENCHMARK_ROWS, SCHEMAS["benchmark"]),
    )
    original = random_text("original", 200)
    rows = [
        *edge_case_rows(),
        *(
            (200 + i, f"{random_text(i)}\nshare this page", "en", f"site {i}")
            for i in range(10)
        ),
        *((300 + i, random_text("mirrored"), "en", f"site {i}") for i in range(10)),
        (400, original),
        (401, f"{original} and a tail"),
        (500, f"{random_text('before')} {BENCHMARK_ROWS[0][1]}"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stored(stage(spark, docs, data_dir))
        assert output_df.dtypes == docs.dtypes
        removed_ids.append(
            sorted(collect_by_id(docs).keys() - collect_by_id(output_df).keys())
        )
        docs = output_df
    assert removed_ids == [[0, 1, 2, 3], list(range(301, 310)), [401], [500]]
    retained_by_id = collect_by_id(docs)
    assert docs.count() == len(retained_by_id)
    assert (retained_by_id[201].text, retained_by_id[201].n_chars) == (
        random_text(1),
        len(random_text(1)),
    )
    assert all(
        retained_by_id[201][name] == f"my {name}" for name in CONFLICTING_COLUMNS
    )

    mix_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert set(mix_df.drop("epoch").collect()) <= set(retained_by_id.values())
    assert {row.epoch for row in mix_df.collect()} == {0, 1, 2}


def test_downstream_stages_preserve_null_and_empty_texts(spark, small_dir):
    docs = make_documents(spark, [(1, None, None, None), (2, "")])
    for stage in (
        corpus_pipeline.without_boilerplate,
        corpus_pipeline.without_benchmark_passages,
    ):
        assert collect_by_id(stage(spark, docs, small_dir)) == collect_by_id(docs)


def test_pipeline_builds_mix_from_sample_corpus(spark, small_dir):
    mix_df = corpus_pipeline.run(spark, small_dir)
    assert mix_df.columns == [
        *read_table(spark, small_dir, "documents").columns,
        "epoch",
    ]
    assert 100 < mix_df.count() == mix_df.select("text", "epoch").distinct().count()


def test_handles_empty_input(spark, tmp_path):
    tables = {
        name: create_small_dataframe(spark, [], SCHEMAS[name])
        for name in ("documents", "benchmark")
    }
    assert (
        corpus_pipeline.run(spark, write_data_folder(tmp_path, **tables)).count() == 0
    )

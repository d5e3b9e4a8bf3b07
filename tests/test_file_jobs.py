"""Tests for file-based jobs, including recovery after a restart."""

import csv
from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.errors import PySparkException

from starcast.models.embedder import flatten_categories
from starcast.plans import datasets, embedding, features, ingestion, scoring
from starcast.plans.assets import Workspace, load_business_features
from starcast.sources.csv_files import read_pairs, read_predictions
from starcast.sources.tables import Tables
from tests import samples
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.samples import write_jsonl_export, write_pair_file


def versions(workspace: Workspace) -> dict[str, int]:
    return {name: workspace[name].current().number for name in features.EXTRACTED_KEYS}


def test_extracted_tables_match_parquet_jobs(spark, awkward_dir, tmp_path):
    export_dir = write_jsonl_export(tmp_path / "in", awkward_dir)
    workspace = Workspace(spark)
    table_stats = features.extract_feature_tables(
        spark, export_dir, workspace.folder
    ).collect()
    expected = {
        "business_features": load_business_features(Tables(spark, awkward_dir)),
        "user_features": features.build_user_features(spark, awkward_dir),
        "interactions": features.build_interaction_table(spark, awkward_dir),
    }
    assert len(table_stats) == 3
    for name, row_count, key_count, null_count in table_stats:
        rows, num_key_columns = collect_sorted_rows(expected[name]), len(
            features.EXTRACTED_KEYS[name]
        )
        assert collect_sorted_rows(workspace[name].read()) == rows
        assert (row_count, key_count) == (
            len(rows),
            len({row[:num_key_columns] for row in rows}),
        )
        assert null_count == sum(row.count(None) for row in rows)


def test_extraction_resumes_and_detects_changed_files(
    spark, awkward_dir, tmp_path, monkeypatch
):
    export_dir = write_jsonl_export(tmp_path / "in", awkward_dir)
    workspace = Workspace(spark)
    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        failing_df = spark.range(0, 4, 1, 4).selectExpr("1 / (id - 3) AS value")
        patch.setattr(features.interactions, "interaction_table", lambda *_: failing_df)
        features.extract_feature_tables(spark, export_dir, workspace.folder)
    assert not workspace["interactions"].exists()

    resumed_stats = collect_sorted_rows(
        features.extract_feature_tables(spark, export_dir, workspace.folder)
    )
    assert (
        collect_sorted_rows(
            features.extract_feature_tables(spark, export_dir, workspace.folder)
        )
        == resumed_stats
    )
    assert versions(workspace) == {
        "business_features": 1,
        "user_features": 1,
        "interactions": 2,
    }

    Path(export_dir, "user.json").write_text('{"user_id": "only"}\n')
    features.extract_feature_tables(spark, export_dir, workspace.folder)
    assert workspace["user_features"].read().count() == 1


@pytest.mark.parametrize("file_name", ["business.json", "checkin.json", "user.json"])
def test_extraction_rejects_duplicate_keys(spark, empty_dir, tmp_path, file_name):
    export_dir = write_jsonl_export(tmp_path / "in", empty_dir)
    Path(export_dir, file_name).write_text('{"user_id": "u", "business_id": "b"}\n' * 2)
    with pytest.raises(ValueError, match="unique"):
        features.extract_feature_tables(spark, export_dir, str(tmp_path / "out"))


def test_feature_cache_import_is_lossless_and_sufficient_for_scoring(
    spark, small_dir, empty_dir, tmp_path
):
    embedded_df = embedding.embed_businesses_pretrained(spark, small_dir)
    source_dfs = {
        "embedded_businesses": flatten_categories(embedded_df),
        "user_features": features.build_user_features(spark, small_dir),
        "interaction_targets": features.interaction_targets(spark, small_dir),
    }
    cache_paths = [str(tmp_path / f"{name}.csv") for name in source_dfs]
    for df, path in zip(source_dfs.values(), cache_paths):
        df.toPandas().to_csv(path)
    workspace = Workspace(spark)
    column_stats = features.import_feature_cache(
        spark, *cache_paths, workspace.folder
    ).collect()
    source_pdfs = dict(
        zip(features.CACHED_COLUMNS, (df.toPandas() for df in source_dfs.values()))
    )
    assert len(column_stats) == 85
    for table_name, column, *actual in column_stats:
        values = source_pdfs[table_name][column]
        assert actual == pytest.approx(
            [len(values), values.isna().sum(), values.abs().sum()]
        )
    for name, df in source_dfs.items():
        assert workspace[name].read().dtypes == df.dtypes
        assert collect_sorted_rows(workspace[name].read()) == collect_sorted_rows(df)

    pair_file = write_pair_file(tmp_path / "pairs.csv", small_dir, "score_requests")
    scored_df = scoring.score_pairs(
        spark, empty_dir, pair_file, f"{tmp_path}/out", workspace.folder
    )
    assert scored_df.select("prediction").distinct().count() > scored_df.count() / 4


def test_folds_are_written_as_csv_and_keep_pairs_together(spark, awkward_dir):
    workspace = Workspace(spark)
    folds_df = datasets.split_ratings(spark, awkward_dir, workspace.folder)
    assert_same_rows(
        folds_df.drop("fold"), Tables(spark, awkward_dir)["ratings"].drop("rated_at")
    )
    assert (
        folds_df.toPandas().groupby(["user_id", "business_id"]).fold.nunique().max()
        == 1
    )
    for name in ("train", "validation", "test"):
        written_df = read_pairs(spark, f"{workspace['folds'].current().folder}/{name}")
        assert collect_sorted_rows(written_df) == collect_sorted_rows(
            folds_df.where(f"fold = '{name}'").drop("fold")
        )


def test_frozen_scoring_publishes_csv_and_validates_feature_keys(spark, awkward_dir):
    workspace = Workspace(spark)
    predictions_df = scoring.score_pairs_frozen(spark, awkward_dir, workspace.folder)
    written_df = read_predictions(spark, workspace.path("predictions_csv"))
    assert collect_sorted_rows(written_df) == collect_sorted_rows(
        predictions_df.drop("request_id")
    )

    workspace["user_features"].append(workspace["user_features"].read().limit(1))
    with pytest.raises(ValueError, match="unique"):
        scoring.score_pairs_frozen(spark, awkward_dir, workspace.folder)


@pytest.mark.parametrize(
    "job", [ingestion.ingest_json_feed, ingestion.ingest_pair_files]
)
def test_ingestion_is_idempotent_and_quarantines_rejected_lines(
    spark, awkward_dir, tmp_path, job
):
    first_run_df = job(spark, awkward_dir, str(tmp_path))
    assert_same_rows(job(spark, awkward_dir, str(tmp_path)), first_run_df)
    (table_dir,) = (tmp_path / "quarantine").iterdir()
    quarantined_df = Workspace(spark, str(table_dir.parent))[table_dir.name].read()
    rejected_df = first_run_df.where("verdict != 'accepted'").select(
        "line_id", "verdict"
    )
    feed_df = Tables(spark, awkward_dir)["feed_lines"]
    assert_same_rows(quarantined_df, feed_df.join(rejected_df, "line_id"))


def test_pair_file_scoring_resumes_after_partial_batch_write(
    spark, awkward_dir, tmp_path, monkeypatch
):
    baseline_df = scoring.score_pair_files(
        spark, awkward_dir, str(tmp_path / "unbroken")
    )
    output_dir = str(tmp_path / "stopped")
    write_csv = scoring.write_csv
    write_results = []

    def fail_on_second_batch(*args, **kwargs):
        write_results.append(write_csv(*args, **kwargs))
        if len(write_results) == 2:
            raise InterruptedError

    monkeypatch.setattr(scoring, "write_csv", fail_on_second_batch)
    with pytest.raises(InterruptedError):
        scoring.score_pair_files(spark, awkward_dir, output_dir, files_per_batch=1)
    (first_finished,) = scoring.finished_pair_files(spark, output_dir).collect()
    assert_same_rows(
        scoring.score_pair_files(spark, awkward_dir, output_dir), baseline_df
    )

    finished_files = scoring.finished_pair_files(spark, output_dir).collect()
    assert len(finished_files) == 3 and first_finished in finished_files
    for file_name, row_count, csv_folder in finished_files:
        actual = [
            (
                row["user_id"] or None,
                row["business_id"] or None,
                float(row["prediction"]),
            )
            for part_file in Path(csv_folder).glob("*/*.csv")
            if unquote(part_file.parent.name) == f"file_name={file_name}"
            for row in csv.DictReader(part_file.read_text().splitlines())
        ]
        expected = baseline_df.where(baseline_df.file_name == file_name).drop(
            "line_id", "file_name"
        )
        assert len(actual) == row_count
        assert sorted(actual, key=repr) == collect_sorted_rows(expected)


def test_pair_file_is_rescored_after_append(spark, awkward_dir, tmp_path):
    baseline_df = scoring.score_pair_files(spark, awkward_dir, str(tmp_path / "whole"))
    line_ids_by_file = baseline_df.toPandas().groupby("file_name").line_id
    file_name = line_ids_by_file.count().idxmax()
    last_line_id = line_ids_by_file.max()[file_name]
    tables = samples.make_edge_case_tables()
    output_dir = str(tmp_path / "growing")
    tables["feed_lines"] = [
        line for line in tables["feed_lines"] if line["line_id"] != last_line_id
    ]
    truncated_dir = samples.write_tables(tmp_path, **tables)
    assert (
        scoring.score_pair_files(spark, truncated_dir, output_dir).count()
        == baseline_df.count() - 1
    )
    assert_same_rows(
        scoring.score_pair_files(spark, awkward_dir, output_dir), baseline_df
    )
    rescored_df = scoring.finished_pair_files(spark, output_dir).where(
        "csv_folder LIKE '%v000002%'"
    )
    assert [row.file_name for row in rescored_df.collect()] == [file_name]


def test_ids_with_newlines_round_trip_only_with_multiline_option(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "pairs.csv").write_text('user_id,business_id\n"two\nlines",b\n')
    paths = [str(tmp_path / name) for name in ("pairs.csv", "scores")]
    with pytest.raises(PySparkException, match="set multiline"):
        read_pairs(spark, paths[0]).count()
    scoring.score_pairs(spark, awkward_dir, *paths, multiline=True)
    assert [row[:2] for row in read_predictions(spark, paths[1]).collect()] == [
        ("two\nlines", "b")
    ]

"""Tests for atomic table commits and incremental upserts."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from starcast.runtime import create_small_dataframe
from starcast.sources import files
from starcast.sources.clustered import ClusteredLog, ClusteredTable
from starcast.sources.store import LATEST_POINTER, Table
from tests.comparison import collect_sorted_rows, count_scanned_rows


@pytest.fixture
def frame(spark):
    return lambda *rows: create_small_dataframe(spark, rows, "key string, value int")


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), max_changes=3)


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_write_overwrites_table_and_preserves_earlier_snapshots(table, frame):
    snapshot_df = table.write(frame(("a", 1)))
    table.write(frame(("b", 2)))
    assert collect_sorted_rows(table.read()) == [("b", 2)]
    assert collect_sorted_rows(snapshot_df) == [("a", 1)]


def test_failed_upsert_leaves_table_unchanged(spark, table, frame):
    table.write(frame(("a", 1)))
    failing_df = spark.range(0, 9, 1, 3).selectExpr(
        "'a' key", "int(1 / (id - 8)) value"
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df, ["key"])
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.upsert(frame(("a", 2)), ["key"])
    assert collect_sorted_rows(table.read()) == [("a", 2)]


def test_upsert_replaces_all_rows_for_key_and_writes_only_changes(spark, table, frame):
    table.write(frame(("a", 1), ("a", 2), ("b", 3), (None, 4)))
    table.upsert(frame(("a", 5), ("c", 6), ("c", 6)), ["key"])
    table.upsert(frame(("a", 7), (None, 8)), ["key"])
    assert collect_sorted_rows(table.read()) == [
        ("a", 7),
        ("b", 3),
        ("c", 6),
        ("c", 6),
        (None, 8),
    ]
    assert spark.read.parquet(table.current().folder).count() == 2
    assert table.superseded() == []


def test_compaction_preserves_rows_metadata_and_old_versions(table, frame):
    for value in range(5):
        table.upsert(frame(("a", value), (f"k{value}", 0)), ["key"], batch_id=value)
        assert table.note("batch_id") == value
    assert collect_sorted_rows(table.read()) == [
        ("a", 4),
        *((f"k{value}", 0) for value in range(5)),
    ]
    assert table.superseded() == [table.folder(version) for version in range(1, 5)]
    assert all(Path(folder).exists() for folder in table.superseded())


def test_small_changes_are_compacted_without_rewriting_large_table(spark, table, frame):
    table.write(spark.range(50_000).selectExpr("string(id) AS key", "int(id) AS value"))
    for value in range(1, 6):
        table.upsert(frame(("0", -value), (f"new {value}", -9)), ["key"])
    assert table.note("parts") == [1] and len(table.note("changes")) < table.max_changes
    assert table.read().count() == 50_005
    assert collect_sorted_rows(table.read().filter("key = '0'")) == [("0", -5)]


def test_upsert_allows_new_columns_but_rejects_dropped_columns_and_key_changes(
    table, frame
):
    table.write(frame(("a", 1)))
    table.upsert(frame(("b", 2)).selectExpr("true AS extra", "*"), ["key"])
    assert collect_sorted_rows(table.read()) == [("a", 1, None), ("b", 2, True)]
    with pytest.raises(ValueError, match="holds"):
        table.upsert(frame(("c", 3)), ["key"])
    with pytest.raises(ValueError, match="keyed"):
        table.upsert(table.read(), ["value"])


def test_append_to_empty_table(table, frame):
    table.create(frame().schema)
    assert collect_sorted_rows(table.read()) == []
    table.append(frame(("a", 1)))
    table.append(frame(("a", 1)))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 1)]


def test_write_once_rebuilds_only_when_inputs_change(table, frame):
    table.write_once("x", lambda: frame(("a", 1)))
    assert collect_sorted_rows(table.write_once("x", lambda: frame(("a", 2)))) == [
        ("a", 1)
    ]
    assert collect_sorted_rows(table.write_once("y", lambda: frame(("a", 3)))) == [
        ("a", 3)
    ]


def test_latest_version_is_resolved_without_directory_listing(
    table, frame, monkeypatch
):
    for value in range(3):
        table.write(frame(("a", value)))
    pointer = Path(table.path, LATEST_POINTER)
    with monkeypatch.context() as patch:
        patch.delattr(files, "names_in")
        assert table.current().number == 3
        files.write_hint(table.spark, str(pointer), 1)
        table.write(frame(("a", 3)))
    pointer.write_text("torn")
    assert (table.current().number, collect_sorted_rows(table.read())) == (
        4,
        [("a", 3)],
    )


def test_appends_use_tiered_compaction(table, frame):
    for value in range(12):
        table.append(frame(("a", value)), batch_id=value)
    assert sorted(value for _, value in table.read().collect()) == list(range(12))
    assert len(table.note("parts")) == 4 and table.note("batch_id") == 11


def test_key_lookup_reads_one_bucket(spark, tmp_path, frame):
    clustered_table = ClusteredTable(spark, str(tmp_path))
    clustered_table.bucket_rows = 100
    clustered_table.write_once(
        "first", frame(*((f"key {n % 500}", n) for n in range(1000))), ["key"]
    )
    clustered_table.write_once("first", frame(), ["key"])
    bucket_df = clustered_table.around(frame(("key 7", 0)))
    assert collect_sorted_rows(bucket_df.filter("key = 'key 7'")) == [
        ("key 7", 507),
        ("key 7", 7),
    ]
    assert bucket_df.count() < 200
    clustered_table.write_once("second", frame(), ["key"])
    assert clustered_table.around(frame(("key 7", 0))).count() == 0


def test_clustered_log_lookup_uses_data_skipping(spark, tmp_path):
    log = ClusteredLog(spark, str(tmp_path), ["key"], max_changes=3)
    log.group_rows = 1000
    for batch in range(4):
        log.append(spark.range(100_000).selectExpr("id AS key", f"{batch} AS batch"))
    lookup_df = log.around(spark.range(2).selectExpr("id AS key"))
    rows = {tuple(row) for row in lookup_df.collect()}
    assert rows >= {(key, batch) for key in range(2) for batch in range(4)}
    assert count_scanned_rows(lookup_df) <= 8 * log.group_rows

    bulk_lookup_df = log.around(spark.range(30).selectExpr("id AS key")).filter(
        "key < 30"
    )
    assert (
        len(bulk_lookup_df.collect()) == 120
        and count_scanned_rows(bulk_lookup_df) <= 70 * log.group_rows
    )
    assert log.around(spark.range(0).selectExpr("id AS key")).count() == 0

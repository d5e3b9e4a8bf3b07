"""Tests for WARC round trips, deterministic output, and rejection of partial or corrupt files."""

import base64
import gzip
import hashlib
import re
from pathlib import Path

import pytest

from starcast.llm.queries import archive_pages
from starcast.llm.tables import SCHEMAS, read_table
from starcast.llm.warc import WarcSettings, read_warc, write_warc
from starcast.runtime import create_small_dataframe
from starcast.sources import files
from tests.comparison import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    random_text,
    with_conflicting_columns,
)

SMALL_WARC_SETTINGS = WarcSettings(shard_bytes=40_000, file_bytes=6_000)

# A third of the pages share the same payload.
PAGE_ROWS = [
    (i * 7 - 50, f"http://example.org/{i}", random_text(i if i % 3 else "hot"))
    for i in range(150)
]


def create_pages_df(spark, rows):
    return create_small_dataframe(spark, rows, SCHEMAS["pages"])


def read_archive_bytes(archive_dir: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def build_expected_records(rows) -> list[tuple]:
    first_id_by_payload, records = {}, []
    for page_id, _, html in sorted(rows):
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_reference = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        records.append((page_id, len(payload), digest, *type_and_reference))
    return sorted(records, key=repr)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("warc") / "with space"
    write_warc(create_pages_df(spark, PAGE_ROWS), str(archive_dir), SMALL_WARC_SETTINGS)
    return archive_dir


def test_round_trip_deduplicates_payloads(spark, archive):
    records_df = read_warc(spark, str(archive))
    assert collect_sorted_rows(
        records_df.select(records_df.columns[:5])
    ) == build_expected_records(PAGE_ROWS)
    records_by_id = collect_by_id(records_df)
    for page_id, url, html in PAGE_ROWS:
        record = records_by_id[page_id]
        response_record = (
            record if record.refers_to is None else records_by_id[record.refers_to]
        )
        assert (record.url, response_record.payload) == (url, html.encode())


def test_files_are_sorted_rolled_by_size_and_listed_in_manifest(spark, archive):
    contents = read_archive_bytes(archive)
    manifest = {
        row.file_name: row for row in spark.read.json(f"{archive}/manifest").collect()
    }
    assert set(manifest) == set(contents) and not list(archive.glob("_*"))
    assert len(contents) > len({row.shard for row in manifest.values()}) > 1
    for name, content in contents.items():
        assert (
            len(content) == manifest[name].file_bytes <= SMALL_WARC_SETTINGS.file_bytes
        )
        assert hashlib.sha256(content).hexdigest() == manifest[name].sha256
    text = b"".join(map(gzip.decompress, contents.values())).decode()
    assert [int(i) for i in re.findall(r"\nPage-ID: (\S+)", text)] == [
        row[0] for row in PAGE_ROWS
    ]
    record_ids = re.findall(r"WARC-Record-ID: (\S+)", text)
    assert len(set(record_ids)) == len(PAGE_ROWS) + len(contents)
    assert set(re.findall(r"WARC-Refers-To: (\S+)", text)) < set(record_ids)


def test_output_is_independent_of_row_order_and_join_strategy(
    spark, archive, tmp_path, no_broadcast
):
    write_warc(
        create_pages_df(spark, PAGE_ROWS[::-1]).repartition(5),
        str(tmp_path),
        SMALL_WARC_SETTINGS,
    )
    assert read_archive_bytes(tmp_path) == read_archive_bytes(archive)


def test_partial_archive_is_unreadable_until_rerun(
    spark, archive, tmp_path, monkeypatch
):
    def failing_move(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "move", failing_move)
        write_warc(
            create_pages_df(spark, PAGE_ROWS), str(tmp_path), SMALL_WARC_SETTINGS
        )
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_warc(spark, str(tmp_path))
    write_warc(create_pages_df(spark, PAGE_ROWS), str(tmp_path), SMALL_WARC_SETTINGS)
    assert read_archive_bytes(tmp_path) == read_archive_bytes(archive)
    with pytest.raises(FileExistsError):
        write_warc(create_pages_df(spark, PAGE_ROWS), str(tmp_path))


def test_detects_corrupt_payload(spark, tmp_path):
    write_warc(
        create_pages_df(spark, [(1, "http://example.org/", "sound")]), str(tmp_path)
    )
    (path,) = tmp_path.glob("*.warc.gz")
    # Simulate corruption by altering the stored payload.
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b"sound", b"wrong"))
    )
    with pytest.raises(Exception, match="is damaged"):
        read_warc(spark, str(tmp_path)).collect()


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(i, "u", html) for i, html in enumerate(["ab", "ab", "abc", "abc"])]
    write_warc(
        create_pages_df(spark, rows), str(tmp_path), WarcSettings(min_revisit_bytes=3)
    )
    records_df = read_warc(spark, str(tmp_path)).select("page_id", "refers_to")
    assert collect_sorted_rows(records_df) == [(0, None), (1, None), (2, None), (3, 2)]


def test_handles_edge_case_rows(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"]
    urls = [None, "", "http://example.org/a b\r\nWARC-Type: é"]
    unique_id_rows = [(i, urls[i % 3], text) for i, text in enumerate(texts)]
    duplicate_or_null_id_rows = [
        (50, "u", "twice"),
        (50, "u", "twice"),
        (None, "v", "twice"),
        (None, None, "alone"),
    ]
    write_warc(
        with_conflicting_columns(
            create_pages_df(spark, unique_id_rows + duplicate_or_null_id_rows)
        ),
        str(tmp_path),
        SMALL_WARC_SETTINGS,
    )
    records_df = read_warc(spark, str(tmp_path))
    has_unique_id = (records_df.page_id < 50).eqNullSafe(True)
    assert collect_sorted_rows(
        records_df.filter(has_unique_id).select(records_df.columns[:5])
    ) == build_expected_records(unique_id_rows)
    assert collect_sorted_rows(
        records_df.filter(~has_unique_id).select("page_id", "url", "refers_to")
    ) == [
        (50, "u", 50),
        (50, "u", None),
        (None, "about:blank", None),
        (None, "v", 50),
    ]


def test_handles_empty_input(spark, tmp_path):
    assert write_warc(create_pages_df(spark, []), str(tmp_path)).count() == 0
    assert read_warc(spark, str(tmp_path)).count() == 0


def test_sample_pages_round_trip(spark, small_dir):
    records_df = archive_pages(spark, small_dir)
    expected = build_expected_records(read_table(spark, small_dir, "pages").collect())
    assert collect_sorted_rows(records_df.select(records_df.columns[:5])) == expected

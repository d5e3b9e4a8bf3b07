"""Write pages to sharded, byte-for-byte reproducible WARC archives, and read them back.

Records are range-partitioned into shards and sorted by page id. One task writes each shard as files
of bounded compressed size. A file is renamed to its final name, which includes its checksum, only
once it is complete, so task retries and speculative execution are safe. The manifest is written
last and defines which files belong to the archive.
"""

import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.llm.batches import sanitize_text
from starcast.llm.key_ranges import compute_range_bounds, range_index
from starcast.llm.warc_records import (
    Capture,
    build_info_record,
    build_page_record,
    read_pages,
)
from starcast.operators.joins import Dimension, attach
from starcast.runtime import stored
from starcast.sources import files

MANIFEST_SCHEMA = (
    "file_name string, shard int, records bigint, file_bytes bigint, sha256 string"
)
RECORD_SCHEMA = (
    "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
    "refers_to bigint, url string, payload binary, file_name string"
)

_HEADER_BYTES = 512
_BATCH_BYTES = 4 * 1024 * 1024
_BATCH_ROWS = 256


@dataclass(frozen=True)
class WarcSettings:
    """Layout settings for a WARC archive.

    Each task sorts about `shard_bytes` of records. A file holds up to `file_bytes` of compressed
    data, but always at least one record. Payloads smaller than `min_revisit_bytes` are not
    deduplicated. `date` is the `WARC-Date` of every record.
    """

    shard_bytes: int = 32 * 1024 * 1024
    file_bytes: int = 128 * 1024 * 1024
    min_revisit_bytes: int = 0
    date: str = "1970-01-01T00:00:00Z"
    compression_level: int = 6

    def compress(self, record: bytes) -> bytes:
        """Compress a record as a separate gzip member so that readers can seek to it."""
        return gzip.compress(record, self.compression_level, mtime=0)


def _find_revisits(index: DataFrame, settings: WarcSettings) -> DataFrame:
    """Return a revisit marker with the original page's id and URL for each duplicate payload."""
    eligible = index.where(col("size") >= settings.min_revisit_bytes)
    sort_key = struct(isnull("page_id"), "place", "url", "page_id")
    digests = eligible.groupBy("digest").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("n")
    )
    originals = Dimension.computed(
        digests.where("n > 1").select("digest", "first"), "digest"
    )
    joined = attach(eligible.select("digest", "place", "variant"), originals)
    markers = joined.where("place != first.place").selectExpr(
        "place",
        "variant",
        "first.page_id",
        "first.url",
        "CAST(NULL AS binary) AS payload",
    )
    return markers.distinct()


def _compress_records(rows: Iterable[dict], settings: WarcSettings) -> Iterator[bytes]:
    """Yield compressed records from sorted rows. A revisit marker must precede its page."""
    for _, page_rows in groupby(rows, itemgetter("place", "variant")):
        original, occurrence = None, 0
        for row in page_rows:
            capture = Capture(row["page_id"], row["url"], occurrence)
            payload = row["payload"]
            if payload is not None:
                yield settings.compress(
                    build_page_record(capture, payload, original, settings.date)
                )
                occurrence += 1
            if original is None and (
                payload is None or len(payload) >= settings.min_revisit_bytes
            ):
                original = capture


def _write_shard(
    uri: str, shard: int, members: Iterator[bytes], settings: WarcSettings
) -> Iterator[tuple]:
    """Write a shard's files and yield a manifest row for each."""
    fs, archive_dir = FileSystem.from_uri(uri)
    fs.create_dir(archive_dir)
    member, file_idx = next(members, None), 0
    while member:
        stem = f"part-{shard:05d}-{file_idx:05d}"
        temp_path = f"{archive_dir}/_{stem}-{uuid.uuid4().hex}.open"
        info_record = settings.compress(build_info_record(stem, settings.date))
        checksum = hashlib.sha256(info_record)
        n_records = 0
        with fs.open_output_stream(temp_path, None, _BATCH_BYTES) as stream:
            size = stream.write(info_record)
            while member and (
                not n_records or size + len(member) <= settings.file_bytes
            ):
                size += stream.write(member)
                checksum.update(member)
                member, n_records = next(members, None), n_records + 1
        name = f"{stem}-{checksum.hexdigest()[:16]}.warc.gz"
        fs.move(temp_path, f"{archive_dir}/{name}")
        yield name, shard, n_records, size, checksum.hexdigest()
        file_idx += 1


def write_warc(
    pages: DataFrame, archive_dir: str, settings: WarcSettings = WarcSettings()
) -> DataFrame:
    """Write a WARC record for each row of `page_id`, `url` and `html`, and return the manifest.

    Payloads are deduplicated: the page with the smallest id gets a response record, and the rest,
    including duplicate rows, get revisit records. A null `html` becomes an empty payload, and a
    null or empty URL becomes `about:blank`. Null ids rank last and are omitted from the headers.
    Empty input produces an empty manifest. Raises `FileExistsError` if `archive_dir` already
    contains a completed archive. Executors access the directory through PyArrow.

    Payloads are shuffled once. Duplicate detection only shuffles digests, ids and URLs.
    """
    spark = pages.sparkSession
    if files.exists(spark, f"{archive_dir}/manifest"):
        raise FileExistsError(f"{archive_dir} already holds an archive")
    payload = coalesce("html", lit("")).cast("binary")
    rows = pages.select(
        coalesce("page_id", xxhash64("url", "html")).alias("place"),
        xxhash64(payload).alias("variant"),
        col("page_id").cast("bigint"),
        sanitize_text("url").alias("url"),
        payload.alias("payload"),
    )
    index_cols = {
        "digest": unhex(sha2("payload", 256)),
        "size": octet_length("payload"),
    }
    index = stored(rows.withColumns(index_cols).drop("payload"))
    bounds = compute_range_bounds(
        index, "place", col("size") + _HEADER_BYTES, settings.shard_bytes
    )
    sorted_rows = (
        rows.unionByName(_find_revisits(index, settings))
        .withColumn("shard", range_index(col("place"), bounds))
        .repartitionById(len(bounds) + 1, "shard")
        .sortWithinPartitions("place", "variant", isnotnull("payload"), "url")
    )
    uri = files.qualified_uri(spark, archive_dir)
    schema = to_arrow_schema(StructType.fromDDL(MANIFEST_SCHEMA))

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(_BATCH_ROWS)
        )
        records = (row for chunk in chunks for row in chunk.to_pylist())
        for shard, shard_rows in groupby(records, itemgetter("shard")):
            entries = _write_shard(
                uri, shard, _compress_records(shard_rows, settings), settings
            )
            yield pa.record_batch(list(zip(*entries)), schema)

    temp_path = f"{archive_dir}/_manifest-{uuid.uuid4().hex}"
    sorted_rows.mapInArrow(write_partition, MANIFEST_SCHEMA).hint(
        "rebalance"
    ).write.json(temp_path)
    files.move(spark, temp_path, f"{archive_dir}/manifest")
    return read_manifest(spark, archive_dir)


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the manifest of a completed archive, with one `MANIFEST_SCHEMA` row per file."""
    return spark.read.schema(MANIFEST_SCHEMA).json(
        f"{archive_dir}/manifest", mode="FAILFAST"
    )


def _read_file(uri: str, entry: dict) -> Iterator[list[dict]]:
    """Yield the page records of a manifest entry's file in batches of about `_BATCH_BYTES`."""
    fs, archive_dir = FileSystem.from_uri(uri)
    name = entry["file_name"]
    batch = []
    batch_bytes = 0
    count = 0
    with fs.open_input_stream(f"{archive_dir}/{name}", None) as stream:
        for count, page in enumerate(
            read_pages(gzip.GzipFile(fileobj=stream, mode="rb")), 1
        ):
            batch.append(page | {"file_name": name})
            batch_bytes += page["payload_bytes"] + _HEADER_BYTES
            if batch_bytes >= _BATCH_BYTES:
                yield batch
                batch, batch_bytes = [], 0
    if count != entry["records"]:
        raise ValueError(
            f"{name} has {count} records, but the manifest lists {entry['records']}"
        )
    yield batch


def read_warc(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read an archive's page records as `RECORD_SCHEMA` rows, streaming about one file per task.

    A revisit record has a null `payload`, with the size and digest of the original payload. The
    read fails on a digest mismatch, or if a file in the manifest is missing or truncated.
    """
    manifest = read_manifest(spark, archive_dir)
    uri = files.qualified_uri(spark, archive_dir)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for pages in _read_file(uri, entry):
                yield pa.RecordBatch.from_pylist(pages, schema)

    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, RECORD_SCHEMA
    )

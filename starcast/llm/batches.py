"""Helpers for running NumPy code on text columns in bounded chunks inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from starcast.functions.planning import evaluate_once
from starcast.llm.arrays import counts_to_offsets, segment_offsets

# Small enough for a chunk's per-byte and per-word arrays to fit in the CPU cache.
CHUNK_BYTES = 256 * 1024

# Per-row overhead added to the text size, so that a chunk's row count is also bounded.
ROW_BYTES = 64


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with the replacement character."""
    return coalesce(make_valid_utf8(text), lit(""))


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts, each exceeding `chunk_bytes` by at most one text."""
    starts = counts_to_offsets(pc.binary_length(texts).to_numpy() + ROW_BYTES)[:-1]
    return (
        texts[start:end]
        for start, end in pairwise(segment_offsets(starts // chunk_bytes))
    )


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return a UTF-8 buffer with each text between two line feeds, and the texts' start offsets."""
    parts = texts.cast(pa.large_binary()).to_pylist()
    return (
        b"\n".join([b"", *parts, b""]),
        counts_to_offsets([len(part) + 1 for part in parts]) + 1,
    )


def build_struct_lists(offsets: np.ndarray, **fields) -> pa.Array:
    """Build a `list<struct>` array from list offsets and one array per field."""
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())


def make_text_udf(
    func: Callable[[pa.Array], dict], schema: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[[Column | str], Column]:
    """Create a struct-valued Arrow UDF from a function that maps texts to one array per field."""
    return_type = StructType.fromDDL(schema)
    arrow_schema = pa.schema(to_arrow_type(return_type))

    @arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        results = (
            pa.record_batch(func(chunk), arrow_schema)
            for chunk in iter_text_chunks(texts, chunk_bytes)
        )
        return pa.concat_arrays([result.to_struct_array() for result in results])

    return lambda text: apply(sanitize_text(text))


def report(docs: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate an expensive struct expression once per row and return `doc_id` and its fields."""
    evaluated = docs.select("doc_id", evaluate_once(struct_expr).alias("found"))
    return evaluated.select("doc_id", "found.*")


def document_frequencies(
    docs: DataFrame,
    extract_features: Callable[[pa.Array], np.ndarray],
    num_features: int,
) -> tuple[np.ndarray, int]:
    """Return the document frequency of each feature and the total document count.

    `extract_features` returns the distinct features of each text. Each task pre-aggregates counts.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_features + 1, np.int64)
        for batch in batches:
            counts[num_features] += len(batch)
            for chunk in iter_text_chunks(batch["text"]):
                np.add.at(counts, extract_features(chunk), 1)
        feature_ids = np.flatnonzero(counts)
        yield pa.record_batch({"feature": feature_ids, "texts": counts[feature_ids]})

    texts = docs.select(sanitize_text("text").alias("text"))
    partial_counts = texts.mapInArrow(count_partition, "feature bigint, texts bigint")
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    frequencies = np.zeros(num_features + 1, np.int64)
    frequencies[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return frequencies[:num_features], int(frequencies[num_features])


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows that are sorted by integer keys so that no group spans two batches."""
    buffer = []
    for batch in filter(len, batches):
        last_start = segment_offsets(*(batch[key].to_numpy() for key in keys))[-2]
        if last_start or (
            buffer and any(buffer[-1][key][-1] != batch[key][0] for key in keys)
        ):
            yield pa.concat_batches([*buffer, batch[:last_start]])
            buffer = []
        buffer.append(batch[last_start:])
    if buffer:
        yield pa.concat_batches(buffer)

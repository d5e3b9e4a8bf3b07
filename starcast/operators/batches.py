"""Convert vector columns between Arrow batches and NumPy, and reduce them across partitions."""

import math
import pickle
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit

from starcast.runtime import at_most

BLOCK_ROWS = 512

# Upper bound on the number of partial results collected to the driver.
_MAX_COLLECTED_PARTITIONS = 64

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# A reused worker retains the memory allocated for its largest batch and all derived results.
SMALL_BATCH_BYTES = 1024 * 1024


def limit_batch_bytes(spark: SparkSession, limit: int) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batches sent to Python to about `limit` bytes."""
    return at_most(spark, BATCH_BYTES_SETTING, limit)


def spool_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer batches in a temporary file and yield them once the input is exhausted.

    A worker that sends large results while it still has input to read fills its socket buffers
    in both directions, which can deadlock the connection.
    """
    remaining = iter(batches)
    first = next(remaining, None)
    if first is None:
        return
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with tempfile.TemporaryFile() as spool_file:
        with pa.ipc.new_stream(spool_file, first.schema, options=options) as writer:
            for batch in remaining:
                writer.write_batch(batch)
        spool_file.seek(0)
        yield first
        yield from pa.ipc.open_stream(
            spool_file, options=pa.ipc.IpcReadOptions(use_threads=False)
        )


def as_float32_view(values: pa.Array) -> np.ndarray:
    """Return a flat, zero-copy float32 view of a binary array, which must not contain nulls."""
    if not len(values):
        return np.empty(0, np.float32)
    _, offsets, data_buffer = values.buffers()
    offset_dtype = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    start, end = np.frombuffer(offsets, offset_dtype, values.offset + len(values) + 1)[
        [values.offset, -1]
    ]
    return np.frombuffer(data_buffer[int(start) : int(end)], np.float32)


def compacted(vector_col: str, width: int) -> Column:
    """Pack a vector column into float32 bytes, which transfer to Python in a single copy."""

    def to_binary_batch(vectors: pa.Array) -> pa.RecordBatch:
        data_buffer = pa.py_buffer(
            to_matrix(vectors, width).astype(np.float32).tobytes()
        )
        packed = pa.Array.from_buffers(
            pa.binary(4 * width), len(vectors), [None, data_buffer]
        )
        return pa.record_batch({"bytes": packed.cast(pa.binary())})

    def compact(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            batch["bytes"] for batch in spool_batches(map(to_binary_batch, columns))
        )

    return arrow_udf(compact, "binary")(vector_col)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert plain or `compacted` vectors to matrix rows. Null entries and vectors become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if pa.types.is_binary(vectors.type) or pa.types.is_large_binary(vectors.type):
        entries = as_float32_view(vectors.drop_null())
    else:
        entries = vectors.flatten().to_numpy(zero_copy_only=False)
    non_null_rows = entries.reshape(len(vectors) - vectors.null_count, width)
    if not vectors.null_count:
        return non_null_rows
    matrix = np.full((len(vectors), width), np.nan)
    matrix[vectors.is_valid().to_numpy(zero_copy_only=False)] = non_null_rows
    return matrix


def stack_vector_columns(
    batch: pa.RecordBatch, vectors: Mapping[str, int]
) -> np.ndarray:
    """Concatenate a batch's vector columns (name to width) into one matrix."""
    return np.hstack([to_matrix(batch[name], width) for name, width in vectors.items()])


def to_arrow(values: np.ndarray) -> pa.Array:
    """Convert a 1-D array to a numeric Arrow array, or a matrix to an Arrow list array."""
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def apply_in_blocks(
    function: Callable[[np.ndarray], np.ndarray], matrix: np.ndarray
) -> np.ndarray:
    """Apply a row-wise function to a matrix in fixed-size blocks of rows.

    Blocks fit in the CPU cache. Their fixed shape also makes matrix products round a row the
    same way in any batch, so equal inputs give bitwise-identical results.
    """
    results = []
    for start in range(0, max(len(matrix), 1), BLOCK_ROWS):
        block = matrix[start : start + BLOCK_ROWS]
        if len(block) < BLOCK_ROWS:
            block = np.vstack(
                [block, np.zeros((BLOCK_ROWS - len(block), matrix.shape[1]))]
            )
        results.append(function(block))
    return np.concatenate(results)[: len(matrix)]


def fill_missing_with_zero(matrix: np.ndarray) -> np.ndarray:
    """Return a copy of the matrix with NaN replaced by 0."""
    return np.where(np.isnan(matrix), 0.0, matrix)


def apply_to_vectors(
    function: Callable[[np.ndarray], np.ndarray],
    vectors: Mapping[str, int],
    return_type: str,
) -> Column:
    """Apply a row-wise matrix function to concatenated vector columns (name to width)."""
    widths = list(vectors.values())

    def apply(*columns: pa.Array) -> pa.Array:
        results = []
        for start in range(0, max(len(columns[0]), 1), BLOCK_ROWS):
            block = (column.slice(start, BLOCK_ROWS) for column in columns)
            results.append(
                apply_in_blocks(
                    function, np.hstack(list(map(to_matrix, block, widths)))
                )
            )
        return to_arrow(np.concatenate(results))

    return arrow_udf(apply, return_type)(*vectors)


def split_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of at most `rows` rows to keep derived matrices small."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def add_up(left: tuple, right: tuple) -> tuple:
    """Merge two summaries by element-wise addition."""
    return tuple(a + b for a, b in zip(left, right, strict=True))


def reduce_partitions(
    rows: DataFrame,
    summarize: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    merge: Callable[[tuple, tuple], tuple] = add_up,
    partitions: int | None = None,
) -> tuple | None:
    """Merge the summaries that `summarize` yields per partition. Return None if there are none.

    A summary is a plain tuple of numbers and arrays whose size does not depend on the data.
    An intermediate merge stage runs before the collect, unless `partitions` is given and small.
    """

    def reduce_summaries(summaries: Iterable[tuple]) -> list[tuple]:
        remaining = iter(summaries)
        first = next(remaining, None)
        return [] if first is None else [reduce(merge, remaining, first)]

    def reduce_and_serialize(summaries: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
        for summary in reduce_summaries(summaries):
            yield pa.record_batch({"summary": [pickle.dumps(summary)]})

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduce_and_serialize(
            pickle.loads(value.as_py())
            for batch in batches
            for value in batch.column(0)
        )

    partials = rows.mapInArrow(
        lambda batches: reduce_and_serialize(summarize(batches)), "summary binary"
    )
    if partitions is None or partitions > _MAX_COLLECTED_PARTITIONS:
        estimated_partitions = (
            partitions or rows.sparkSession.sparkContext.defaultParallelism
        )
        merge_tasks = min(math.isqrt(estimated_partitions), _MAX_COLLECTED_PARTITIONS)
        partials = partials.repartition(merge_tasks).mapInArrow(
            merge_partials, "summary binary"
        )
    results = reduce_summaries(pickle.loads(row.summary) for row in partials.collect())
    return results[0] if results else None


class Moments(NamedTuple):
    """Total weight, mean and population covariance of a set of vectors."""

    weight: float
    mean: np.ndarray
    covariance: np.ndarray


def compute_matrix_moments(
    rows: DataFrame,
    to_weighted_matrices: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    size: int,
    partitions: int | None = None,
) -> Moments:
    """Compute moments in one pass over the (matrix, row weights) chunks of each partition.

    Chunks are mean-centred before merging to avoid precision loss with large means. Empty input
    returns all zeros.
    """

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for matrix, weights in to_weighted_matrices(batches):
            if weights.any():
                mean = matrix[0] + weights @ (matrix - matrix[0]) / weights.sum()
                centred = matrix - mean
                yield weights.sum(), mean, (centred.T * weights) @ centred

    def merge(left: tuple, right: tuple) -> tuple:
        (weight_a, mean_a, scatter_a), (weight_b, mean_b, scatter_b) = left, right
        fraction_b = weight_b / (weight_a + weight_b)
        delta = mean_b - mean_a
        between_scatter = weight_a * fraction_b * np.outer(delta, delta)
        return (
            weight_a + weight_b,
            mean_a + fraction_b * delta,
            scatter_a + scatter_b + between_scatter,
        )

    summary = reduce_partitions(rows, summarize, merge, partitions)
    if summary is None:
        return Moments(0.0, np.zeros(size), np.zeros((size, size)))
    total_weight, mean, scatter = summary
    return Moments(float(total_weight), mean, scatter / total_weight)


def compute_moments(
    rows: DataFrame,
    vectors: Mapping[str, int],
    weight: Column | None = None,
    partitions: int | None = None,
) -> Moments:
    """Compute moments of concatenated vector columns (name to width). Missing values count as 0."""

    def to_weighted_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_batches(batches, 4 * BLOCK_ROWS):
            yield fill_missing_with_zero(stack_vector_columns(batch, vectors)), batch[
                "_weight"
            ].to_numpy()

    row_weight = (lit(1) if weight is None else weight).cast("double").alias("_weight")
    weighted = rows.select(*vectors, row_weight)
    return compute_matrix_moments(
        weighted, to_weighted_matrices, sum(vectors.values()), partitions
    )

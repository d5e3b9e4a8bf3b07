"""Utilities for Spark session setup, checkpointing, partitioning and concurrency."""

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.sources import files

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile larger methods, which 85-column rows would otherwise generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Jobs have more stages than the default codegen cache holds, and streams rerun their stages.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Rows per task for iterative training, unless the caller sets the task count.
TASK_ROWS = 10_000

# Above BASE_TASK_COUNT tasks, `sublinear_task_count` increases rows per task up to MAX_TASK_ROWS.
BASE_TASK_COUNT = 6
MAX_TASK_ROWS = 250_000

_SCAN_SPLIT_BYTES = 128 * 1024 * 1024
_MIN_TASK_BYTES = 128 * 1024


def start_session(
    app_name: str = "starcast", settings: dict | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The jobs also work with any other session.

    Values from `settings` or `spark-submit` override `SESSION_DEFAULTS`.
    """
    # The spark-submit configuration is only available once the JVM gateway is initialized.
    SparkContext._ensure_initialized(
        conf=SparkConf().setAll(list((settings or {}).items()))
    )
    options = {**SESSION_DEFAULTS, **dict(SparkConf().getAll()), **(settings or {})}
    return SparkSession.builder.config(map=options).appName(app_name).getOrCreate()


@contextmanager
def at_most(spark: SparkSession, setting: str, limit: int) -> Iterator[None]:
    """Temporarily cap a count or byte-size session setting at `limit`."""
    original_value = spark.conf.get(setting)
    if (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            original_value
        )
        <= limit
    ):
        yield
        return
    spark.conf.set(setting, limit)
    try:
        yield
    finally:
        spark.conf.set(setting, original_value)


def get_shared_folder(spark: SparkSession) -> str:
    """The scratch folder that every executor can reach, named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset, and then gets a temporary folder that
    lasts as long as the application.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = files.make_scratch_folder(spark, tempfile.gettempdir())
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir`, defaulting to a unique path under the shared directory."""
    return output_dir or f"{get_shared_folder(spark)}/starcast-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as temporary Parquet files for compression and column pruning."""
    spark = frame.sparkSession
    path = f"{files.make_scratch_folder(spark, get_shared_folder(spark))}/rows"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_shuffles(frame: DataFrame) -> DataFrame:
    """Eagerly run a DataFrame's shuffles, so later actions recompute only the final stage.

    No extra data is written, and Spark recomputes shuffle files if an executor is lost.
    """
    spark, jdf = frame.sparkSession, frame._jdf
    # Equivalent to `createDataFrame(frame.rdd, frame.schema)`, without converting every row twice.
    create_jdf = spark._jsparkSession.internalCreateDataFrame
    return DataFrame(
        create_jdf(jdf.queryExecution().toRdd(), jdf.schema(), False), spark
    )


def total_cores(spark: SparkSession) -> int:
    """Return the cluster's task capacity, as reported by `defaultParallelism`."""
    return spark.sparkContext.defaultParallelism


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, with a minimum of one partition per core."""
    return max(total_cores(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


def task_count(rows: int) -> int:
    """Return the default training task count, independent of cluster size for reproducibility."""
    return max(math.ceil(rows / TASK_ROWS), 1)


def sublinear_task_count(rows: int) -> int:
    """Return the task count for training where each task sends a model-sized aggregate per step.

    Network traffic scales with the task count, so unlike `task_count` this grows only with the
    square root of the row count, until tasks reach `MAX_TASK_ROWS` rows each.
    """
    linear_count = task_count(rows)
    return max(
        min(linear_count, math.ceil(math.sqrt(BASE_TASK_COUNT * linear_count))),
        math.ceil(rows / MAX_TASK_ROWS),
    )


def repartition_deterministically(frame: DataFrame, tasks: int, key: str) -> DataFrame:
    """Repartition and sort by a unique key's hash, so seeded fits do not depend on input order."""
    partitioned_df = frame.withColumn("_place", xxhash64(key)).repartition(
        tasks, "_place"
    )
    return partitioned_df.sortWithinPartitions("_place").drop("_place")


def repartition_small_input(frame: DataFrame) -> DataFrame:
    """Repartition an input of a few small files to parallelize expensive per-row work.

    Inputs that are large or have many files already scan in parallel and are returned unchanged.
    """
    spark = frame.sparkSession
    paths = frame.inputFiles()
    num_cores = total_cores(spark)
    if len(paths) >= num_cores:
        return frame
    total_bytes = sum(files.size(spark, path) for path in paths)
    num_partitions = min(num_cores, total_bytes // _MIN_TASK_BYTES)
    if (
        num_partitions <= max(1, len(paths))
        or total_bytes >= num_cores * _SCAN_SPLIT_BYTES
    ):
        return frame
    return frame.repartition(num_partitions)


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], at_once: int = 0
) -> list:
    """Run the Spark jobs of independent steps concurrently and return the results in order.

    If set, `at_once` limits the number of concurrent steps.
    """
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(at_once or max(len(steps), 1)) as pool:
        futures = [pool.submit(make_inheritable(step)) for step in steps]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows, such as report labels or model parameters."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_at_most(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as model parameters, raising if it exceeds `limit` rows."""
    rows = frame.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )

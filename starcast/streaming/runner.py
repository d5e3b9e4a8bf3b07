"""Helpers for starting streaming queries and writing micro-batches idempotently."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starcast.runtime import create_small_dataframe, union_all
from starcast.sources.store import Output, Table
from starcast.sources.tables import get_table_schema

FILES_PER_BATCH = 1000

# State grows with the number of keys, so store it in RocksDB instead of on the executor heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Stream:
    """A job's streaming queries and a function that reads their current output."""

    queries: tuple[StreamingQuery, ...]
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Block until all queries terminate and return the output. Stop them all if one fails."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the queries. An interrupted batch is replayed on restart."""
        for query in self.queries:
            query.stop()


def read_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the table's declared schema."""
    # By default, Spark skips files that are more than a week older than the latest file.
    reader = spark.readStream.schema(get_table_schema(table)).option(
        "maxFileAge", "36500d"
    )
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which a query copies at startup."""
    unset_configs = [
        name for name in STATE_DEFAULTS if spark.conf.get(name, None) is None
    ]
    for name in unset_configs:
        spark.conf.set(name, STATE_DEFAULTS[name])
    try:
        yield
    finally:
        for name in unset_configs:
            spark.conf.unset(name)


def start(
    rows: DataFrame,
    output: Output,
    handler: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start an update-mode query that calls `handler` per batch and checkpoints under `output`."""
    writer = (
        rows.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output.path}/_progress")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .foreachBatch(handler)
    )
    with _apply_state_defaults(rows.sparkSession):
        return writer.start()


def create_if_absent(table: Table, schema: StructType) -> None:
    """Create the table if it does not exist, so it is readable before the first batch arrives."""
    if not table.exists():
        table.create(schema)


def upsert_aggregates(
    aggregates: DataFrame, table: Table, keys: Sequence[str], interval: str | None
) -> Stream:
    """Upsert a streaming aggregation. Its values are cumulative, so replays are idempotent."""
    create_if_absent(table, aggregates.schema)
    query = start(
        aggregates, table, lambda updates, _: table.upsert(updates, keys), interval
    )
    return Stream((query,), table.read)


def is_applied(output: Output, batch_id: int) -> bool:
    """Return whether a batch is already committed to the output, as Spark may replay it."""
    return batch_id <= output.note("batch_id", -1)


def accumulate_totals(
    rows: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    derived_cols: Sequence[Column],
    table: Table,
    interval: str | None,
) -> StreamingQuery:
    """Add each batch's sums to the stored totals exactly once, and recompute `derived_cols`.

    `aggregate` must return a period column followed by the sum columns. The totals table is small
    relative to a batch, so it is read in full.
    """
    template = aggregate(
        create_small_dataframe(rows.sparkSession, [], rows.schema.toDDL())
    )
    period, *sum_cols = template.columns
    create_if_absent(table, template.select("*", *derived_cols).schema)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if is_applied(table, batch_id):
            return
        totals = (
            union_all(
                [table.read(), aggregate(batch).withColumn("_changed", lit(True))]
            )
            .groupBy(period)
            .agg(
                *(F.sum(col).alias(col) for col in sum_cols),
                expr("any(_changed) AS _changed"),
            )
            .filter("_changed")
        )
        table.upsert(
            totals.select(period, *sum_cols, *derived_cols), [period], batch_id=batch_id
        )

    return start(rows, table, merge_batch, interval)

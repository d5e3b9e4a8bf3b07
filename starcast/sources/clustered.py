"""Tables clustered by hash bucket, so key lookups avoid a full scan."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from starcast.runtime import materialize
from starcast.sources.store import Output, Table

# Beyond this limit, buckets grow in size instead of in number.
MAX_BUCKETS = 100_000

# Log lookups list their buckets in a single IN predicate; this bounds its length.
LOG_BUCKETS = 16_384


def _hash_bucket(keys: Sequence[str], num_buckets: int) -> Column:
    return pmod(xxhash64(*keys), lit(num_buckets)).alias("bucket")


def _collect_buckets(
    rows: DataFrame, keys: Sequence[str], num_buckets: int
) -> set[int]:
    return {
        row.bucket
        for row in rows.select(_hash_bucket(keys, num_buckets)).distinct().collect()
    }


class ClusteredTable(Output):
    """A table partitioned by its key's hash bucket. The bucket count scales with the row count."""

    bucket_rows = 100_000

    def write_once(
        self, fingerprint: str, rows: DataFrame, keys: Sequence[str]
    ) -> None:
        """Write the rows, unless the current version has the same input fingerprint."""
        if self.is_made_from(fingerprint):
            return
        rows = materialize(rows)
        num_buckets = min(math.ceil(rows.count() / self.bucket_rows) or 1, MAX_BUCKETS)
        layout = {
            "schema": rows.schema.jsonValue(),
            "keys": keys,
            "buckets": num_buckets,
        }
        nonempty_buckets = sorted(_collect_buckets(rows, keys, num_buckets))
        with self.publish(
            made_from=fingerprint, filled=nonempty_buckets, **layout
        ) as version:
            bucketed_df = rows.select("*", _hash_bucket(keys, num_buckets)).hint(
                "rebalance", "bucket"
            )
            bucketed_df.write.partitionBy("bucket").parquet(version.folder)

    def around(self, keys_df: DataFrame) -> DataFrame:
        """Read all rows in the buckets matching `keys_df`, without listing other partitions."""
        version = self.current()
        metadata = version.notes
        matching_buckets = _collect_buckets(
            keys_df, metadata["keys"], metadata["buckets"]
        ).intersection(metadata["filled"])
        partition_paths = (
            f"{version.folder}/bucket={bucket}" for bucket in sorted(matching_buckets)
        )
        return self.spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            *partition_paths
        )


class ClusteredLog(Table):
    """An append-only table whose part files are sorted by the key's hash `bucket`.

    Parquet dictionary filtering skips row groups that contain none of the requested buckets.
    A lookup therefore reads about one row group per key per part, and there are few parts.
    """

    group_rows = 100_000

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], max_changes: int = 16
    ):
        super().__init__(spark, path, max_changes)
        self.keys = keys

    def append(self, rows: DataFrame, **metadata) -> None:
        """Append rows with a `bucket` column derived from the key."""
        super().append(
            rows.select("*", _hash_bucket(self.keys, LOG_BUCKETS)), **metadata
        )

    def around(self, keys_df: DataFrame) -> DataFrame:
        """Read all rows in the buckets matching `keys_df`."""
        bucket_literals = ", ".join(
            f"{bucket}L" for bucket in _collect_buckets(keys_df, self.keys, LOG_BUCKETS)
        )
        return (
            self.read()
            .filter(f"bucket IN ({bucket_literals or 'NULL'})")
            .drop("bucket")
        )

    def _save(self, rows: DataFrame, folder: str) -> None:
        clustered_df = rows.hint("rebalance", "bucket").sortWithinPartitions("bucket")
        clustered_df.write.option(
            "parquet.block.row.count.limit", self.group_rows
        ).parquet(folder)

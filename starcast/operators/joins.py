"""Skew-aware joins that keep partitions balanced when one key has a large share of the rows."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    expr,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from starcast.runtime import materialize, shuffle_partition_count, union_all

# A table is broadcast only if its measured size is within this session setting.
BROADCAST_LIMIT_SETTING = "spark.starcast.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
CONSERVATIVE_BROADCAST_LIMIT = 1024 * 1024

# Maximum number of keys to salt. Any other key has under 0.5% of the rows and is left to the
# skew handling of adaptive query execution (AQE).
MAX_HOT_KEYS = 200

# An outer join rescans its inputs if that lets at least this many rows bypass the shuffle.
MIN_SPARED_ROWS = 1_000_000

_SPLITS_PER_PARTITION = 32
_MIN_SPLIT_ROWS = 64
_HASH_BYTES = 24
_EXACT_TYPES = ("string", "int", "bigint", "timestamp_ntz")
_SCAN_NODES = {
    *("LogicalRelation", "LogicalRDD", "LocalRelation", "InMemoryRelation", "Range"),
    *("Project", "Filter", "Generate", "Union"),
}


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast limit in bytes. The default is lower if auto-broadcast is disabled."""
    auto_broadcast_disabled = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    default = (
        CONSERVATIVE_BROADCAST_LIMIT
        if auto_broadcast_disabled
        else DEFAULT_BROADCAST_LIMIT
    )
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(default)))


def _byte_size_expr(value: str, kind: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(kind, (StringType, BinaryType)):
        return f"(16L + coalesce(octet_length({value}), 0))"
    if isinstance(kind, StructType):
        return " + ".join(
            _byte_size_expr(f"{value}.`{field.name}`", field.dataType) for field in kind
        )
    if isinstance(kind, MapType):
        keys_size = _byte_size_expr(f"map_keys({value})", ArrayType(kind.keyType))
        return f"{keys_size} + {_byte_size_expr(f'map_values({value})', ArrayType(kind.valueType))}"
    if isinstance(kind, ArrayType):
        element_size = _byte_size_expr("entry", kind.elementType)
        if element_size == "8L":
            return f"(24L + 8L * coalesce(array_size({value}), 0))"
        return f"coalesce(aggregate({value}, 24L, (total, entry) -> total + {element_size}), 8L)"
    return "8L"


def total_bytes(rows: DataFrame, widths: Mapping[str, int] | None = None) -> Column:
    """Return an aggregate expression that estimates the rows' uncompressed in-memory size.

    Vector columns with a fixed length in `widths` are sized without being read.
    """
    fixed_sizes = {name: f"{24 + 8 * width}L" for name, width in (widths or {}).items()}
    sizes = (
        fixed_sizes.get(f.name) or _byte_size_expr(f"`{f.name}`", f.dataType)
        for f in rows.schema
    )
    return expr(f"coalesce(sum({' + '.join(sizes)}), 0)")


class KeyUsage(NamedTuple):
    """Join key statistics of a fact table: row count, key hashes and salt buckets per hot hash.

    Both sides of a join get a `_slot` column, the hash of key and salt. Using it as the first
    join key also lets the sort skip most ID comparisons.
    """

    keys: tuple[str, ...]
    rows: int
    hashes: DataFrame
    splits: dict[int, int]

    def scatter(self, facts: DataFrame) -> DataFrame:
        """Assign each fact row to one of its key's salt buckets, unless `_slot` already exists."""
        if "_slot" in facts.columns:
            return facts
        return self._with_slot(facts, row_salt(facts, self._split_count()))

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row across all salt buckets of its key."""
        return self._with_slot(rows, explode(sequence(lit(0), self._split_count() - 1)))

    def settle(self, facts: DataFrame) -> DataFrame:
        """Salt, partition, sort and cache facts so repeated joins shuffle only the other side."""
        join_keys = ("_slot", *self.keys)
        partitioned = self.scatter(facts).repartition(
            shuffle_partition_count(facts.sparkSession), *join_keys
        )
        return partitioned.sortWithinPartitions(*join_keys).persist()

    def _split_count(self) -> Column:
        if not self.splits:
            return lit(1)
        key_hash = xxhash64(*self.keys)
        entries = ", ".join(f"{key}L, {count}" for key, count in self.splits.items())
        is_hot = key_hash.isin(list(self.splits))
        return when(is_hot, expr(f"map({entries})")[key_hash]).otherwise(1)

    def _with_slot(self, rows: DataFrame, salt: Column) -> DataFrame:
        return rows.withColumn("_slot", salt).withColumn(
            "_slot", xxhash64(*self.keys, "_slot")
        )


def estimate_key_usage(
    facts: DataFrame, *key_sets: tuple[str, ...]
) -> dict[tuple[str, ...], KeyUsage]:
    """Estimate `KeyUsage` per set of key columns in one scan, using frequent-items sketches."""
    if not key_sets:
        return {}
    hash_exprs = [
        f"xxhash64({', '.join(f'`{key}`' for key in keys)})" for keys in key_sets
    ]
    sketches = (
        f"approx_top_k({hash_expr}, {MAX_HOT_KEYS}, {5 * MAX_HOT_KEYS})"
        for hash_expr in hash_exprs
    )
    row_count, *top_k_results = facts.selectExpr("count(*)", *sketches).first()
    total_splits = _SPLITS_PER_PARTITION * shuffle_partition_count(facts.sparkSession)
    rows_per_split = max(row_count / total_splits, _MIN_SPLIT_ROWS)
    return {
        keys: KeyUsage(
            keys,
            row_count,
            facts.selectExpr(f"{hash_expr} AS _used"),
            {
                key: math.ceil(n / rows_per_split)
                for key, n in top_k or ()
                if n > rows_per_split
            },
        )
        for keys, hash_expr, top_k in zip(key_sets, hash_exprs, top_k_results)
    }


def row_salt(rows: DataFrame, num_buckets: Column | int) -> Column:
    """Return a per-row salt in [0, `num_buckets`) that is stable across task retries.

    The hash includes the partition ID so that duplicate rows are also spread out. It excludes
    floating-point columns, as a recomputed sum may differ in its last digit.
    """
    stable_columns = [name for name, dtype in rows.dtypes if dtype in _EXACT_TYPES]
    return pmod(xxhash64(spark_partition_id(), *stable_columns), lit(num_buckets)).cast(
        "int"
    )


@dataclass(frozen=True)
class Dimension:
    """A dimension table with at most one row per key, and its measured size.

    Iterative jobs that join successive versions of the table set `versions` to their count.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    size_bytes: int
    versions: int = 1

    @classmethod
    def stored(
        cls, rows: DataFrame, *keys: str, widths: Mapping[str, int] | None = None
    ) -> "Dimension":
        """Create a dimension from rows that are cheap to rescan, measuring their size."""
        return cls(rows, keys, rows.agg(total_bytes(rows, widths)).first()[0])

    @classmethod
    def computed(cls, rows: DataFrame, *keys: str) -> "Dimension":
        """Create a dimension by materializing the rows, then measuring their size."""
        return cls.stored(materialize(rows), *keys)

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return self.size_bytes == 0

    @property
    def is_small(self) -> bool:
        """Whether all versions of the table combined fit within the broadcast limit."""
        return self.size_bytes * self.versions <= get_broadcast_limit(
            self.rows.sparkSession
        )

    def join_onto(self, facts: DataFrame, usage: KeyUsage | None) -> DataFrame:
        """Left-join this dimension onto `facts`. `usage` is required unless it can be broadcast.

        Fact rows with a hot key are salted, and the dimension row is replicated for each salt.
        """
        if self.is_small:
            return facts.join(broadcast(self.rows), list(self.keys), "left")
        rows = self.rows
        # For a small fact table, such as a micro-batch, prefilter the dimension before the shuffle.
        max_prefilter_rows = (
            min(get_broadcast_limit(facts.sparkSession), self.size_bytes / 32)
            / _HASH_BYTES
        )
        if usage.rows <= max_prefilter_rows:
            is_referenced = xxhash64(*self.keys) == col("_used")
            rows = rows.join(broadcast(usage.hashes), is_referenced, "semi")
        # Force a sort-merge join, or Spark may broadcast a large table based on compressed size.
        replicated = usage.replicate(rows).hint("merge")
        return (
            usage.scatter(facts)
            .join(replicated, ["_slot", *self.keys], "left")
            .drop("_slot")
        )


def _is_scan(plan) -> bool:
    """Return whether a logical plan contains only scans and row-wise JVM transformations."""
    children = plan.children()
    return plan.nodeName() in _SCAN_NODES and all(
        _is_scan(children.apply(i)) for i in range(children.size())
    )


def attach(facts: DataFrame, *dimensions: Dimension) -> DataFrame:
    """Left-join each dimension onto the fact table.

    Small dimensions are broadcast. Large ones use a shuffle join with hot keys salted; null keys
    are salted like any other but never match. Detecting hot keys takes an extra pass, so facts
    that cost more than a scan are materialized first to avoid recomputation.
    """
    shuffle_keys = [
        dimension.keys for dimension in dimensions if not dimension.is_small
    ]
    if shuffle_keys and not _is_scan(facts._jdf.queryExecution().optimizedPlan()):
        facts = materialize(facts)
    usages = estimate_key_usage(facts, *shuffle_keys)
    for dimension in dimensions:
        facts = dimension.join_onto(facts, usages.get(dimension.keys))
    return facts


def filter_by_dimension(facts: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the fact rows whose key exists in the dimension (a semi join)."""
    flagged_keys = dimension.rows.select(*dimension.keys, lit(True).alias("_listed"))
    # The key columns may be small enough to broadcast even when the full table is not.
    key_dimension = replace(dimension, rows=flagged_keys)
    if not key_dimension.is_small:
        key_dimension = Dimension.stored(flagged_keys, *dimension.keys)
    return attach(facts, key_dimension).filter("_listed").select(*facts.columns)


def count_rows_per_side(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count `left_rows` and `right_rows` for every key in either table."""
    combined = left.select(*keys, lit(True).alias("is_left")).union(
        right.select(*keys, lit(False))
    )
    return combined.groupBy(*keys).agg(
        count_if("is_left").alias("left_rows"),
        count_if(~col("is_left")).alias("right_rows"),
    )


def _count_key_hashes(
    left: DataFrame, right: DataFrame, keys: list[str], slice_rows: int
) -> DataFrame:
    """Count rows for each key `_hash` that appears on both sides or has over `slice_rows` rows.

    All other rows are counted together under a null hash.
    """
    hashes = (side.select(xxhash64(*keys).alias("_hash")) for side in (left, right))
    row_count = col("left_rows") + col("right_rows")
    is_candidate = (least("left_rows", "right_rows") > 0) | (row_count > slice_rows)
    candidate_hash = when(is_candidate, col("_hash")).alias("_hash")
    counts = (
        count_rows_per_side(*hashes, ["_hash"])
        .groupBy(candidate_hash)
        .agg(F.sum(row_count).alias("count"))
    )
    return materialize(counts)


def _find_skewed_keys(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    slice_rows: int,
    hash_counts: DataFrame,
) -> Dimension | None:
    """Return keys with over `slice_rows` rows and their slice counts per side, or None if no skew.

    The full count shuffles only hashes. Only the skew candidates are recounted by actual key.
    """
    hashed = [
        side.select(*keys, xxhash64(*keys).alias("_hash")) for side in (left, right)
    ]
    candidates = Dimension.computed(
        hash_counts.filter(col("count") > slice_rows), "_hash"
    )
    if candidates.is_empty:
        return None
    slice_counts = count_rows_per_side(
        *(filter_by_dimension(side, candidates) for side in hashed), keys
    ).select(
        *keys,
        ceil(col("left_rows") / slice_rows).alias("_left_slices"),
        ceil(col("right_rows") / slice_rows).alias("_right_slices"),
    )
    return Dimension.computed(slice_counts, *keys)


def full_outer_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], slice_rows: int = 1000
) -> DataFrame:
    """Perform a many-to-many full outer join that spreads skewed keys across tasks.

    AQE cannot split a full outer join or predict its fan-out. For a key with over `slice_rows`
    rows, both sides are therefore split into slices of about that size, and each pair of slices
    is joined separately. If many rows have a key hash missing from the other side, they bypass
    the shuffle and are appended directly to the result.
    """
    keys, sides = list(keys), (left, right)
    hash_counts = _count_key_hashes(left, right, keys, slice_rows)
    candidate_counts = hash_counts.filter("_hash IS NOT NULL")
    unmatched_count_expr = F.sum(when(isnull("_hash"), col("count")))
    hashes = candidate_counts.select("_hash")
    unmatched_count, size_bytes = hash_counts.agg(
        unmatched_count_expr, total_bytes(hashes)
    ).first()
    left_types, right_types = (
        [dtype for _, dtype in side.select(*keys).dtypes] for side in sides
    )
    hash_compatible = left_types == right_types and set(left_types) <= set(_EXACT_TYPES)
    should_prefilter = (
        unmatched_count or 0
    ) >= MIN_SPARED_ROWS and size_bytes <= get_broadcast_limit(left.sparkSession)
    if not (hash_compatible and should_prefilter):
        return _salted_join(left, right, keys, slice_rows, candidate_counts)

    is_candidate = xxhash64(*keys) == hashes["_hash"]
    candidates, unmatched = (
        [side.join(broadcast(hashes), is_candidate, how) for side in sides]
        for how in ("semi", "anti")
    )
    return union_all(
        [_salted_join(*candidates, keys, slice_rows, candidate_counts), *unmatched]
    )


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    slice_rows: int,
    hash_counts: DataFrame,
) -> DataFrame:
    """Perform a full outer shuffle join, splitting skewed keys into salted slices."""
    skewed_keys = _find_skewed_keys(left, right, keys, slice_rows, hash_counts)
    if skewed_keys is None:
        return left.join(right, keys, "full")

    salted_keys = [
        *keys,
        "_left_slices",
        "_right_slices",
        "_left_slice",
        "_right_slice",
    ]
    num_partitions = 4 * shuffle_partition_count(left.sparkSession)

    def split_and_salt(
        rows: DataFrame, side: str, other_side: str
    ) -> tuple[DataFrame, DataFrame]:
        annotated = attach(rows, skewed_keys)
        salt_expr = f"monotonically_increasing_id() % _{side}_slices AS _{side}_slice"
        replicate_expr = f"explode(sequence(0, greatest(_{other_side}_slices - 1, 0))) AS _{other_side}_slice"
        # Row IDs also spread duplicate rows, but must be materialized to be stable across retries.
        salted = materialize(
            annotated.filter("_left_slices IS NOT NULL").selectExpr("*", salt_expr)
        )
        replicated = salted.selectExpr("*", replicate_expr).repartition(
            num_partitions, *salted_keys
        )
        return (
            annotated.filter("_left_slices IS NULL").select(*rows.columns),
            replicated,
        )

    unsalted_left, salted_left = split_and_salt(left, "left", "right")
    unsalted_right, salted_right = split_and_salt(right, "right", "left")
    unsalted_result = unsalted_left.join(unsalted_right, keys, "full")
    salted_result = salted_left.withColumn("_has_left", lit(True)).join(
        salted_right.withColumn("_has_right", lit(True)), salted_keys, "full"
    )
    # Drop rows that appear unmatched only because they were joined to an empty slice.
    is_valid = "(_has_left AND _has_right) OR _left_slices = 0 OR _right_slices = 0"
    return unsalted_result.union(
        salted_result.filter(is_valid).select(*unsalted_result.columns)
    )


def require_unique_key(rows: DataFrame, key: str, table_name: str) -> None:
    """Raise ValueError on null or duplicate keys. A duplicate would fan out every joined pair."""
    counts = rows.groupBy(key).count()
    violation = counts.filter((col("count") > 1) | col(key).isNull()).first()
    if violation:
        value, count = violation
        raise ValueError(
            f"{table_name} needs unique, non-null {key}s, but {value!r} has {count} row(s)"
        )

"""Skew-tolerant window operators that avoid sorting a very large group in a single task."""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    lit,
    percentile_approx,
    row_number,
    when,
)

from starcast.functions import vectors
from starcast.operators.joins import Dimension, attach, row_salt
from starcast.runtime import materialize, shuffle_partition_count

SLICE_ROWS = 100_000
MAX_SLICES = 8192


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first `count` rows of each group, with a 1-based `rank`.

    Spark also applies this limit map-side, so skewed groups shrink before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= count)


class Measure(NamedTuple):
    """A value column, its aggregate function, and a null-safe merge of two partial aggregates."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_measure(value: Column) -> Measure:
    """Return a measure that sums `value`."""
    return Measure(value, F.sum, lambda a, b: coalesce(a + b, a, b))


def max_measure(value: Column) -> Measure:
    """Return a measure that takes the maximum of `value`."""
    return Measure(value, F.max, greatest)


def plan_accumulation(
    rows: DataFrame,
    key: str,
    order: str,
    measures: Mapping[str, Measure],
    ties: bool = True,
    slice_rows: int = SLICE_ROWS,
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that adds running aggregates over each key's strictly preceding rows.

    An aggregate is null if there are no preceding rows. The transform must be applied to the same
    rows, though they may have extra columns, so several transforms can be planned independently
    and then chained.

    Neither `key` nor `order` may be null. With `ties`, `order` must be an integer, and tied rows
    are excluded from each other's window. Otherwise it can be any number unique within its key.

    Skewed keys with more than `slice_rows` rows are range-partitioned at quantiles of `order`.
    The slices are aggregated in separate tasks, then merged with the totals of preceding slices.
    """

    def build_window_aggregates(*partition_columns: Column | str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_columns).orderBy(order)
        frame_between = window.rangeBetween if ties else window.rowsBetween
        preceding = frame_between(Window.unboundedPreceding, -1)
        return {
            name: m.aggregate(m.value).over(preceding) for name, m in measures.items()
        }

    skewed_keys = materialize(
        rows.groupBy(key).count().filter(col("count") > slice_rows)
    )
    max_key_rows = skewed_keys.agg(F.max("count")).first()[0]
    if max_key_rows is None:
        return lambda df: df.withColumns(build_window_aggregates(key))

    num_slices = min(math.ceil(max_key_rows / slice_rows), MAX_SLICES)
    boundaries = _compute_slice_boundaries(
        rows.select(key, order),
        Dimension.stored(skewed_keys, key),
        max_key_rows,
        num_slices,
    )
    preceding_slices = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_exprs = (
        m.aggregate(m.aggregate(m.value))
        .over(preceding_slices)
        .alias(f"_carried_{name}")
        for name, m in measures.items()
    )
    skewed_rows = _assign_slices(
        attach(rows, boundaries).filter("_cuts IS NOT NULL"), order, num_slices
    )
    prefix_totals = Dimension.computed(
        skewed_rows.groupBy(key, "_slice").agg(*prefix_exprs), key, "_slice"
    )
    slice_aggs = build_window_aggregates(key, "_slice", "_scatter")
    merged_aggs = {
        n: m.combine(slice_aggs[n], col(f"_carried_{n}")) for n, m in measures.items()
    }

    def add_running_aggregates(df: DataFrame) -> DataFrame:
        # Rows on a boundary are tied and excluded from each other's window, so salting is safe.
        salt = row_salt(df, 4 * shuffle_partition_count(df.sparkSession))
        sliced = _assign_slices(attach(df, boundaries), order, num_slices)
        salted = sliced.withColumn("_scatter", when(col("_slice") % 2 == 1, salt))
        return (
            attach(salted, prefix_totals)
            .withColumns(merged_aggs)
            .select(*df.columns, *measures)
        )

    return add_running_aggregates


def accumulate_preceding(rows: DataFrame, *args, **kwargs) -> DataFrame:
    """Plan and apply running aggregates in one call; see `plan_accumulation`."""
    return plan_accumulation(rows, *args, **kwargs)(rows)


def _compute_slice_boundaries(
    order_values: DataFrame, skewed_keys: Dimension, max_key_rows: int, num_slices: int
) -> Dimension:
    """Compute ascending slice boundaries (`_cuts`) for each skewed key.

    The largest key uses every quantile; smaller keys use every n-th.
    """
    key, order = order_values.columns
    probabilities = vectors.literal_vector(
        index / num_slices for index in range(1, num_slices)
    )
    quantiles = percentile_approx(order, probabilities, max(1000, 4 * num_slices))
    stride = floor(max_key_rows / col("count"))
    downsampled = F.filter("_cuts", lambda _, index: (index + 1) % stride == 0)
    boundaries = (
        attach(order_values, skewed_keys)
        .filter(col("count").isNotNull())
        .groupBy(key, "count")
        .agg(quantiles.alias("_cuts"))
        .select(key, array_distinct(downsampled).alias("_cuts"))
    )
    return Dimension.computed(boundaries, key)


def _assign_slices(rows: DataFrame, order: str, num_slices: int) -> DataFrame:
    """Replace `_cuts` with a `_slice` id found by binary search.

    The id is even between boundaries, odd on a boundary, and -1 for keys that are not split.
    """
    rows = rows.withColumn("_below", lit(0))
    for power in reversed(range(num_slices.bit_length())):
        step = 1 << power
        advance_expr = (
            f"if(get(_cuts, _below + {step - 1}) < `{order}`, _below + {step}, _below)"
        )
        rows = rows.withColumn("_below", expr(advance_expr))
    slice_expr = (
        f"if(_cuts IS NULL, -1, 2 * _below + int(get(_cuts, _below) <=> `{order}`))"
    )
    return rows.withColumn("_slice", expr(slice_expr)).drop("_cuts", "_below")

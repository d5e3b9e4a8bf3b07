"""Compute leave-one-out and point-in-time features that avoid target leakage."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from starcast.layout import PAIR_KEYS
from starcast.operators.joins import Dimension, attach
from starcast.operators.ordered import (
    SLICE_ROWS,
    accumulate_preceding,
    max_measure,
    plan_accumulation,
    sum_measure,
)
from starcast.runtime import materialize, run_concurrently

ENTITY_TYPES = ("user", "business")


def _to_microseconds(timestamp_col: str) -> Column:
    """Convert a TIMESTAMP_NTZ column to epoch microseconds, regardless of the session time zone."""
    seconds = f"CAST(`{timestamp_col}` - TIMESTAMP_NTZ '1970-01-01' AS decimal(18, 6))"
    return expr(f"bigint({seconds} * 1000000)")


def _count_and_average_exprs(entity: str, count: str, star_sum: str) -> list[str]:
    return [
        f"coalesce({count}, 0) AS {entity}_count",
        f"try_divide({star_sum}, {count}) AS {entity}_average",
    ]


def compute_leave_one_out_stats(ratings: DataFrame) -> DataFrame:
    """Compute each pair's user and business rating counts and means, excluding its own ratings."""
    pairs = materialize(
        ratings.groupBy(*PAIR_KEYS).agg(
            F.count("*").alias("n"), F.sum("true_star").alias("stars")
        )
    )

    def compute_totals(entity: str) -> Dimension:
        sums = (
            F.sum("n").alias(f"{entity}_n"),
            F.sum("stars").alias(f"{entity}_stars"),
        )
        return Dimension.computed(
            pairs.groupBy(f"{entity}_id").agg(*sums), f"{entity}_id"
        )

    totals = run_concurrently(
        ratings.sparkSession,
        lambda: compute_totals("user"),
        lambda: compute_totals("business"),
    )
    columns = list(PAIR_KEYS)
    for entity in ENTITY_TYPES:
        columns += _count_and_average_exprs(
            entity, f"{entity}_n - n", f"{entity}_stars - stars"
        )
    return attach(pairs, *totals).selectExpr(*columns)


def with_point_in_time_stats(
    ratings: DataFrame, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Add the count and mean of strictly earlier ratings for each row's user and business."""
    timestamped = ratings.withColumn("_time", _to_microseconds("rated_at"))
    plans, columns = [], list(ratings.columns)
    for entity in ENTITY_TYPES:
        key = f"{entity}_id"
        sums = {
            f"{entity}_n": sum_measure(lit(1)),
            f"{entity}_stars": sum_measure(col("true_star")),
        }
        plans.append(
            partial(
                plan_accumulation,
                timestamped,
                key,
                "_time",
                sums,
                slice_rows=slice_rows,
            )
        )
        columns += _count_and_average_exprs(entity, *sums)
    add_user_totals, add_business_totals = run_concurrently(
        ratings.sparkSession, *plans
    )
    return add_business_totals(add_user_totals(timestamped)).selectExpr(*columns)


def join_version_as_of(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    timestamp_col: str,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add the `line_id` of the key's latest version as of each event, or null if there is none.

    Events and versions are merged into one timeline per key, which avoids comparing every event
    with every version. A version exported exactly at the event timestamp is included.
    """
    measures = {"_newest": max_measure(col("_version"))}
    event_rows = events.filter(col(key).isNotNull()).withColumn(
        "_time", _to_microseconds(timestamp_col) + 1
    )
    version_rows = versions.select(
        key,
        _to_microseconds("exported_at").alias("_time"),
        struct("exported_at", "line_id").alias("_version"),
    )
    timeline = event_rows.unionByName(version_rows, allowMissingColumns=True)
    return (
        accumulate_preceding(timeline, key, "_time", measures, slice_rows=slice_rows)
        .filter("_version IS NULL")
        .select(*events.columns, "_newest.line_id")
        .unionByName(events.filter(col(key).isNull()), allowMissingColumns=True)
    )

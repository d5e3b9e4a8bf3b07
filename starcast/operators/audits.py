"""Data quality checks for source tables and control totals for stored tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline

from starcast.layout import PAIR_KEYS
from starcast.operators.interactions import rows_per_pair
from starcast.operators.joins import count_rows_per_side
from starcast.operators.metrics import with_empty_groups
from starcast.runtime import materialize, union_all


def audit_keys(
    sources: Mapping[str, DataFrame], profiles: Mapping[str, DataFrame]
) -> DataFrame:
    """Report nulls, orphan ids and maximum rows per id for each foreign key of each source.

    `profiles` maps an id column to the table it references. Rows are aggregated by id first,
    so only distinct ids are joined.
    """
    key_cols = [
        (name, key)
        for name in sources
        for key in profiles
        if key in sources[name].columns
    ]
    source_ids = (
        sources[table].selectExpr(
            f"'{table}' table_name", f"'{key}' column_name", f"{key} id"
        )
        for table, key in key_cols
    )
    profile_ids = (
        df.selectExpr(f"'{key}' column_name", f"{key} id", "true has_profile")
        for key, df in profiles.items()
    )
    agg_exprs = (
        "sum(count) AS row_count",
        "sum(count) FILTER (WHERE id IS NULL) AS null_rows",
        "count(id) AS distinct_ids",
        "count_if(is_orphan) AS orphan_ids",
        "sum(count) FILTER (WHERE is_orphan) AS orphan_rows",
        "max(count) FILTER (WHERE id IS NOT NULL) AS max_rows_per_id",
    )
    report = (
        union_all(source_ids)
        .groupBy("table_name", "column_name", "id")
        .count()
        .join(union_all(profile_ids), ["column_name", "id"], "left")
        .withColumn("is_orphan", expr("id IS NOT NULL AND has_profile IS NULL"))
        .groupBy("table_name", "column_name")
        .agg(*map(expr, agg_exprs))
    )
    return with_empty_groups(report, key_cols, "table_name string, column_name string")


def audit_fanout(reviews: DataFrame, tips: DataFrame) -> DataFrame:
    """Report join fan-out: the interaction rows produced per (review count, tip count) of pairs."""
    fanout = materialize(
        count_rows_per_side(reviews, tips, PAIR_KEYS)
        .groupBy(
            col("left_rows").alias("review_rows"), col("right_rows").alias("tip_rows")
        )
        .agg(count("*").alias("pair_count"))
        .withColumn("interaction_rows", col("pair_count") * rows_per_pair())
    )
    total_rows = fanout.agg(F.sum("interaction_rows")).scalar()
    return fanout.withColumn("share", col("interaction_rows") / total_rows)


def compute_control_totals(
    name: str, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row with a table's row count, distinct key count and null cell count."""
    nulls = " + ".join(f"int(`{column}` IS NULL)" for column in rows.columns)
    per_key = rows.groupBy(*keys).agg(
        expr("count(*) AS n"), expr(f"sum({nulls}) AS nulls")
    )
    return per_key.selectExpr(
        f"'{name}' AS table_name",
        "coalesce(sum(n), 0) AS row_count",
        "count(*) AS key_count",
        "coalesce(sum(nulls), 0) AS null_cells",
    )


def column_totals(name: str, rows: DataFrame) -> DataFrame:
    """Return the row count, null count and sum of absolute values for each numeric column."""
    struct_exprs = ", ".join(
        f"""named_struct('table_name', '{name}', 'column_name', '{column}', 'row_count', count(*),
                         'null_count', count(*) - count(`{column}`),
                         'abs_sum', coalesce(sum(abs(double(`{column}`))), 0D))"""
        for column, dtype in rows.dtypes
        if dtype in ("int", "bigint", "double")
    )
    return rows.selectExpr(f"array({struct_exprs}) AS totals").select(inline("totals"))

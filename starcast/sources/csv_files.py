"""CSV readers and writers for pairs to score, cached feature tables and predictions."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    isnull,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from starcast.layout import PAIR_KEYS
from starcast.sources import files
from starcast.sources.store import Output

# Standard CSV: a header row, quotes escaped by doubling, and whitespace preserved.
DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A null sentinel that never occurs in the data distinguishes quoted empty strings from nulls.
_UNUSED_NULL_MARKER = "\x00null\x00"
_CORRUPT_RECORD_COLUMN = "_broken_row"

_PUBLISHED_PART_PATTERN = re.compile(r"v(\d{6,})-(part-\d+-[0-9a-f-]{36}-c\d+\.csv)")
_SUCCESS_MARKER = "_SUCCESS"


def write_csv(rows: DataFrame, folder: str, split_by: str | None = None) -> None:
    """Write CSV part files to a new directory, partitioned by `split_by` if given."""
    writer = rows.write.options(**DIALECT)
    (writer.partitionBy(split_by) if split_by else writer).csv(folder)


def read_csv(
    spark: SparkSession, path: str, multiline: bool = False, schema: str | None = None
) -> DataFrame:
    """Read CSV as string columns, failing on malformed rows.

    Column names come from `schema` if given, otherwise from the header, which must match across
    files. `multiline` allows line breaks in quoted fields, but limits parallelism to one task
    per file.
    """
    reader = spark.read.options(
        **DIALECT, multiLine=multiline, nullValue=_UNUSED_NULL_MARKER
    )
    data_schema = StructType.fromDDL(schema) if schema else reader.csv(path).schema
    rows = reader.csv(
        path,
        StructType([*data_schema]).add(_CORRUPT_RECORD_COLUMN, "string"),
        enforceSchema=schema is not None,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    error_hint = (
        "" if multiline else " (set multiline if a quoted field holds a line break)"
    )
    # Skip an unnamed first column, since reading it would fail header validation.
    row_json = to_json(struct(*(f"`{name}`" for name in rows.columns if name != "_c0")))
    error_expr = raise_error(concat(lit(f"Malformed CSV row{error_hint}: "), row_json))
    return rows.filter(
        when(isnull(_CORRUPT_RECORD_COLUMN), True).otherwise(error_expr)
    ).drop(_CORRUPT_RECORD_COLUMN)


def _strict_cast_expr(name: str, dtype: str) -> str:
    """Build SQL that casts a string column, failing on values `dtype` cannot represent exactly."""
    column = f"`{name}`"
    if dtype == "string":
        return column
    cast_expr = double_expr = f"try_cast({column} AS double)"
    is_valid = f"abs({double_expr}) < double('Infinity')"
    if dtype != "double":
        # Counts may be formatted like 1.0. Cast the integer part directly, as a double may round.
        int_expr = f"try_cast(substring_index({column}, '.', 1) AS {dtype})"
        cast_expr = f"if({int_expr} = {double_expr}, {int_expr}, try_cast({double_expr} AS {dtype}))"
        is_valid = f"{cast_expr} = {double_expr}"
    return f"""CASE WHEN {column} IS NULL OR {column} = '' THEN NULL WHEN {is_valid} THEN {cast_expr}
                    ELSE raise_error(concat('{name} is not a number of type {dtype}: ', {column}))
               END AS {column}"""


def normalize_pairs(rows: DataFrame) -> DataFrame:
    """Normalize a table of user-business pairs to the standard schema.

    Three columns map by position to `user_id`, `business_id` and `true_star`, regardless of name.
    Two columns must be named `user_id` and `business_id`, in either order.
    """
    if len(rows.columns) == 3:
        renamed_df = rows.toDF(*PAIR_KEYS, "label").selectExpr(
            *PAIR_KEYS, "string(label) AS true_star"
        )
        return renamed_df.selectExpr(
            *PAIR_KEYS, _strict_cast_expr("true_star", "double")
        )
    if sorted(rows.columns) != sorted(PAIR_KEYS):
        raise ValueError(
            f"expected three columns, or user_id and business_id: {rows.columns}"
        )
    return rows.select(*PAIR_KEYS)


def read_pairs(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read a CSV file of pairs, with or without a label column."""
    rows = read_csv(spark, path, multiline)
    if len(rows.columns) == 3:
        rows = read_csv(
            spark, path, multiline, "first string, second string, third string"
        )
    return normalize_pairs(rows)


def read_feature_cache(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    multiline: bool = False,
) -> DataFrame:
    """Read a feature CSV exported by a DataFrame library, dropping its leading index column."""
    rows = read_csv(spark, path, multiline)
    if sorted(rows.columns[1:]) != sorted(column_types):
        raise ValueError(
            f"{path} must hold a row number and {list(column_types)}: {rows.columns}"
        )
    return rows.selectExpr(
        *(_strict_cast_expr(name, dtype) for name, dtype in column_types.items())
    )


def write_predictions(scored_df: DataFrame, path: str) -> None:
    """Make `user_id,business_id,prediction` the only rows that a CSV reader finds at the path.

    The parts are written out of sight, below `_versions`, so a failed run leaves the earlier
    output in place. Then the earlier parts move back to their own version and the new ones take
    their place; `_SUCCESS` is absent meanwhile. Files from anyone else are never touched.
    """
    spark = scored_df.sparkSession
    versions = Output(scored_df.sparkSession, f"{path}/_versions")
    with versions.publish() as version:
        write_csv(scored_df.select(*PAIR_KEYS, "prediction"), version.folder)

    names = files.names_in(spark, path)
    published_parts = list(filter(None, map(_PUBLISHED_PART_PATTERN.fullmatch, names)))
    if published_parts and _SUCCESS_MARKER in names:
        files.move(
            spark,
            f"{path}/{_SUCCESS_MARKER}",
            f"{version.folder}/{_SUCCESS_MARKER}_EARLIER",
        )
    for part in published_parts:
        files.move(
            spark, f"{path}/{part[0]}", f"{versions.folder(int(part[1]))}/{part[2]}"
        )
    for name in files.names_in(spark, version.folder):
        if name.endswith(".csv"):
            files.move(
                spark,
                f"{version.folder}/{name}",
                f"{path}/v{version.number:06d}-{name}",
            )
    if not files.exists(spark, f"{path}/{_SUCCESS_MARKER}"):
        files.write_text(spark, f"{path}/{_SUCCESS_MARKER}", "")


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest predictions published at `path`."""
    if not files.exists(spark, f"{path}/{_SUCCESS_MARKER}"):
        raise FileNotFoundError(f"{path} is missing or was never finished")
    rows = read_csv(spark, f"{path}/v*-part-*.csv", multiline=True)
    return rows.selectExpr(*PAIR_KEYS, _strict_cast_expr("prediction", "double"))

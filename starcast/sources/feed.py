"""Parse and validate the change feed: raw JSON and CSV lines received after the table export."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    length,
    lit,
    min_by,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    when,
)

from starcast.layout import PAIR_KEYS
from starcast.operators.joins import Dimension, attach
from starcast.operators.ordered import top_n_per_group
from starcast.runtime import (
    materialize,
    repartition_small_input,
    run_concurrently,
    union_all,
)
from starcast.sources.json_lines import SOURCES, decode
from starcast.sources.store import Table
from starcast.sources.tables import COLUMNS

QUARANTINE_COLUMNS = (*COLUMNS["feed_lines"], "verdict")

# One CSV field: unquoted, or quoted with inner quotes doubled. Possessive to avoid backtracking.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'
_PAIR_LINE_PATTERN = rf"\A{_FIELD_PATTERN},{_FIELD_PATTERN}(,{_FIELD_PATTERN})?\z"
_LABEL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def is_accepted() -> Column:
    """Return a predicate matching lines that passed validation."""
    return col("verdict") == "accepted"


def line_version() -> Column:
    """Return the sort key for record versions: export time, with arrival order as tiebreaker."""
    return struct("exported_at", "line_id")


def validate_json_lines(feed: DataFrame, source: str) -> DataFrame:
    """Parse the lines of one JSON source into typed columns and a validation `verdict`."""
    return decode(
        repartition_small_input(feed.filter(col("source") == source)), SOURCES[source]
    )


def _select_accepted_records(validated_df: DataFrame, source: str) -> DataFrame:
    return validated_df.filter(is_accepted()).select(
        "line_id", "exported_at", *SOURCES[source].columns
    )


def parse_accepted_records(feed: DataFrame, source: str) -> DataFrame:
    """Return the valid records of one JSON source, with their `line_id` and `exported_at`."""
    return _select_accepted_records(validate_json_lines(feed, source), source)


def quarantine_rejected_lines(quarantine: Table, *validated_dfs: DataFrame) -> None:
    """Quarantine rejected lines with their text and verdict, upserting to avoid duplicates."""
    rejected_dfs = (
        lines.filter(~is_accepted()).select(*QUARANTINE_COLUMNS)
        for lines in validated_dfs
    )
    quarantine.upsert(union_all(rejected_dfs).hint("rebalance"), ["line_id"])


def ingest_sources(
    feed: DataFrame, sources: Sequence[str], quarantine: Table
) -> list[DataFrame]:
    """Parse each source once, quarantine invalid lines and return the valid records per source."""

    def validate_source(source: str) -> DataFrame:
        rejected_text = when(~is_accepted(), col("line"))
        return materialize(
            validate_json_lines(feed, source).withColumn("line", rejected_text)
        )

    validated_dfs = run_concurrently(
        feed.sparkSession, *(partial(validate_source, source) for source in sources)
    )
    quarantine_rejected_lines(quarantine, *validated_dfs)
    return [
        _select_accepted_records(lines, source)
        for lines, source in zip(validated_dfs, sources)
    ]


def get_latest_records(records: DataFrame, key: str) -> DataFrame:
    """Return the latest record for each key, even if versions arrived out of order."""
    return top_n_per_group(records, [key], [line_version().desc()], 1).drop("rank")


def _csv_field(group_index: int) -> Column:
    text = regexp_extract("_text", _PAIR_LINE_PATTERN, group_index)
    unquoted = replace(text.substr(lit(2), length(text) - 2), lit('""'), lit('"'))
    return nullif(when(text.startswith('"'), unquoted).otherwise(text), lit(""))


def _split_csv(lines: DataFrame) -> DataFrame:
    """Split `_text` into three columns and add `_width`, the field count (null unless 2 or 3)."""
    has_third = regexp_extract("_text", _PAIR_LINE_PATTERN, 3) != ""
    field_count = when(has_third, 3).when(col("_text").rlike(_PAIR_LINE_PATTERN), 2)
    fields = {
        "_first": _csv_field(1),
        "_second": _csv_field(2),
        "_third": _csv_field(4),
    }
    return lines.withColumns({"_width": field_count, **fields})


def _parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header line id, field count (null if invalid) and key column order."""
    first_lines = lines.groupBy("file_name").agg(
        F.min("line_id").alias("_header_id"), min_by("_text", "line_id").alias("_text")
    )
    names = array("_first", "_second")
    field_count = col("_width")
    in_order = (field_count == 2) & (names == lit(list(PAIR_KEYS)))
    swapped = (field_count == 2) & (names == lit(list(reversed(PAIR_KEYS))))
    return _split_csv(first_lines).select(
        "file_name",
        "_header_id",
        when((field_count == 3) | in_order | swapped, field_count).alias(
            "_header_width"
        ),
        swapped.alias("_swapped"),
    )


def validate_pair_lines(feed: DataFrame) -> DataFrame:
    """Validate the data lines of CSV pair files, adding a verdict and, if valid, parsed values.

    Three-column files are read by position and two-column files by header name. The verdict is
    the first match among `bad_header`, `bad_row` (malformed quoting or wrong field count),
    `bad_label` and `accepted`. Only header extraction groups by file, so a single large file is
    still parsed in parallel.
    """
    lines = (
        feed.filter(col("source") == "pairs")
        .withColumn("_text", regexp_replace("line", r"\r\z", ""))
        .filter(col("_text") != "")
    )
    headers = Dimension.computed(_parse_file_headers(lines), "file_name")
    parsed_df = _split_csv(
        attach(repartition_small_input(lines), headers).filter("line_id != _header_id")
    )
    verdict = (
        when(col("_header_width").isNull(), "bad_header")
        .when(~col("_width").eqNullSafe(col("_header_width")), "bad_row")
        .when(~col("_third").rlike(_LABEL_PATTERN), "bad_label")
        .otherwise("accepted")
    )
    return parsed_df.withColumn("verdict", verdict).select(
        *QUARANTINE_COLUMNS,
        when(is_accepted(), expr("if(_swapped, _second, _first)")).alias("user_id"),
        when(is_accepted(), expr("if(_swapped, _first, _second)")).alias("business_id"),
        when(is_accepted(), col("_third").try_cast("double")).alias("true_star"),
    )

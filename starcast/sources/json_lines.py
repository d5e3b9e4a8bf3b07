"""Strict parsing of the six JSON Lines sources.

Spark's JSON parsers stop after the first value on a line, which would silently drop concatenated
records. Each line is therefore wrapped in an envelope that ends with the line's hash. The parser
reaches that hash only if the line contains exactly one JSON value.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    expr,
    format_string,
    from_json,
    lit,
    try_parse_json,
    when,
)

from starcast.functions.planning import evaluate_once
from starcast.layout import PAIR_KEYS
from starcast.sources.tables import COLUMNS, to_ddl


@dataclass(frozen=True)
class Source:
    """A JSON source definition: table name, export file name and optional columns."""

    table: str
    file_name: str
    extras: tuple[str, ...] = ()

    @property
    def columns(self) -> dict[str, str]:
        """All columns of the source, mapped to their data types."""
        return COLUMNS[self.table]

    @property
    def needed(self) -> dict[str, str]:
        """The columns required to build features."""
        return {
            name: dtype
            for name, dtype in self.columns.items()
            if name not in self.extras
        }

    @property
    def ids(self) -> list[str]:
        """The ID columns (`user_id`, `business_id`) present in the source."""
        return [name for name in PAIR_KEYS if name in self.columns]


SOURCES = {
    "business": Source("businesses", "business.json"),
    "checkin": Source("checkins", "checkin.json"),
    "photo": Source("photos", "photo.json", ("photo_id",)),
    "user": Source("user_profiles", "user.json"),
    "review": Source(
        "reviews", "review_train.json", ("review_id", "stars", "posted_at")
    ),
    "tip": Source("tips", "tip.json", ("posted_at",)),
}

_ENVELOPE = """concat('{"record":', line, ',"seal":', xxhash64(line), '}')"""
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_json_lines(spark: SparkSession, path: str, source: Source) -> DataFrame:
    """Read the required columns from a source file or directory, ignoring other keys.

    Any action on the result fails on the first line that is malformed, does not match the schema
    or is missing an ID. Other missing keys are read as null.
    """
    schema = f"record struct<{to_ddl(source.needed)}>, seal bigint, misfit string"
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "misfit"}
    lines = spark.read.text(path, lineSep="\n").toDF("line")
    envelope = from_json(expr(_ENVELOPE), schema, options)
    parsed = lines.withColumn("parsed", evaluate_once(envelope))
    is_well_formed = expr("parsed.misfit IS NULL AND parsed.seal <=> xxhash64(line)")
    has_ids = expr(
        " AND ".join(f"parsed.record.{name} IS NOT NULL" for name in source.ids)
    )
    error_reason = when(is_well_formed, "line without an id").otherwise(
        "malformed line"
    )
    error_message = format_string("%s in %s: %.200s", error_reason, lit(path), "line")
    validated = parsed.filter(
        assert_true(is_well_formed & has_ids, error_message).isNull()
    )
    return validated.select("parsed.record.*")


def _type_check_expr(value: str, dtype: str) -> str:
    """Build a SQL predicate that checks a non-null variant's JSON type against a column type."""
    actual_type = f"schema_of_variant({value})"
    entries = f"try_cast({value} AS map<string,variant>)"
    return {
        "string": f"{actual_type} = 'STRING'",
        "bigint": f"{actual_type} = 'BIGINT'",
        "int": f"{actual_type} = 'BIGINT' AND try_cast({value} AS int) IS NOT NULL",
        "double": f"substring_index({actual_type}, '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE')",
        "map<string,string>": f"{entries} IS NOT NULL",
        "map<string,bigint>": (
            f"forall(map_values({entries}), n -> schema_of_variant(n) = 'BIGINT') IS TRUE"
        ),
    }[dtype]


def _verdict_expr(source: Source) -> str:
    missing_checks, type_checks = [], []
    for name, dtype in source.needed.items():
        value = f"_record.`{name}`"
        or_null = "" if name in source.ids else f" OR is_variant_null({value})"
        missing_checks.append(f"{value} IS NULL")
        type_checks.append(f"({_type_check_expr(value, dtype)}{or_null})")
    return f"""CASE WHEN _record IS NULL THEN 'malformed'
                    WHEN {" OR ".join(missing_checks)} THEN 'missing_key'
                    WHEN {" AND ".join(type_checks)} THEN 'accepted'
                    ELSE 'bad_value' END"""


def decode(lines: DataFrame, source: Source) -> DataFrame:
    """Parse the JSON `line` column, adding a validation `verdict` and the source's typed columns.

    The verdict is the first match among `malformed` (not exactly one standard JSON object),
    `missing_key`, `bad_value` (a null ID or a type mismatch) and `accepted`. Keys are
    case-sensitive and unknown keys are ignored. Lines are parsed as variants, which distinguish
    missing keys from nulls and preserve each value's JSON type.
    """
    fields = to_ddl(dict.fromkeys(source.columns, "variant"))
    record = f"""CASE WHEN try_variant_get(_envelope, '$.seal', 'bigint') = xxhash64(line)
                      THEN try_variant_get(_envelope, '$.record', 'struct<{fields}>') END"""
    casts = [
        f"try_cast(_record.`{c}` AS {dtype}) AS `{c}`"
        for c, dtype in source.columns.items()
    ]
    return (
        lines.withColumn("_envelope", try_parse_json(expr(_ENVELOPE)))
        .withColumn("_record", evaluate_once(expr(record)))
        .selectExpr("*", f"{_verdict_expr(source)} AS verdict", *casts)
        .drop("_envelope", "_record")
    )


class JsonExport:
    """A reader for the six sources in an export directory, indexed by table name like `Tables`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.sources = {source.table: source for source in SOURCES.values()}
        self.paths = {
            source.table: f"{folder}/{source.file_name}" for source in SOURCES.values()
        }

    def __getitem__(self, table: str) -> DataFrame:
        return read_json_lines(self.spark, self.paths[table], self.sources[table])

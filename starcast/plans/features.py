"""Jobs that build the business, user and interaction tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starcast.functions.profiles import list_entries
from starcast.layout import (
    BUSINESS_NUMERIC_COLUMNS,
    CATEGORY_INPUTS,
    PAIR_KEYS,
    PHOTO_LABELS,
    TARGETS,
    USER_NUMERIC_COLUMNS,
)
from starcast.operators import interactions
from starcast.operators.audits import column_totals, compute_control_totals
from starcast.operators.features import (
    business_features,
    aggregate_photo_labels,
    user_features,
)
from starcast.operators.joins import require_unique_key
from starcast.plans.assets import Workspace, load_business_features
from starcast.runtime import materialize, run_concurrently, union_all
from starcast.sources import files
from starcast.sources.csv_files import read_feature_cache
from starcast.sources.json_lines import JsonExport
from starcast.sources.tables import Tables

EXTRACTED_KEYS = {
    "business_features": ("business_id",),
    "user_features": ("user_id",),
    "interactions": PAIR_KEYS,
}

CACHED_COLUMNS = {
    "business_features": ("business_id", *BUSINESS_NUMERIC_COLUMNS, *CATEGORY_INPUTS),
    "user_features": ("user_id", *USER_NUMERIC_COLUMNS),
    "interaction_targets": (*PAIR_KEYS, *TARGETS),
}

# Cached columns not listed here are counts and default to bigint.
_CACHED_TYPES = {
    **dict.fromkeys(PAIR_KEYS, "string"),
    **dict.fromkeys(("is_open", *PHOTO_LABELS), "int"),
    **dict.fromkeys(
        ("stars", "average_stars", "latitude", "longitude", "avg_checkin"), "double"
    ),
    **dict.fromkeys(CATEGORY_INPUTS, "double"),
}


def build_business_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the profile, check-in statistics and photo flags of every business in any source.

    The free-form `attributes` column is written to the table but dropped from the result.
    """
    features = load_business_features(Tables(spark, data_dir))
    return (
        Workspace(spark, output_dir)["business_features"]
        .write(features)
        .drop("attributes")
    )


def build_user_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the 19 numeric features of every user."""
    features = user_features(Tables(spark, data_dir)["user_profiles"])
    return Workspace(spark, output_dir)["user_features"].write(features)


def build_interaction_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write reviews joined with tips by user-business pair, including votes, likes and text."""
    tables = Tables(spark, data_dir)
    joined = interactions.interaction_table(tables["reviews"], tables["tips"])
    return Workspace(spark, output_dir)["interactions"].write(joined)


def interaction_targets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the interaction model's training targets (votes and likes)."""
    tables = Tables(spark, data_dir)
    targets = interactions.interaction_targets(tables["reviews"], tables["tips"])
    return Workspace(spark, output_dir)["interaction_targets"].write(targets)


def photo_label_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each business's photo labels to check the coverage of the five photo flags."""
    return aggregate_photo_labels(Tables(spark, data_dir)["photos"])


def user_list_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's friends and elite years; the model features use string length instead."""
    return Tables(spark, data_dir)["user_profiles"].select(
        "user_id",
        list_entries(col("friends")).alias("friend_count"),
        list_entries(col("elite")).alias("elite_years"),
    )


def _validate_unique(rows: DataFrame, key: str, source_name: str) -> DataFrame:
    """Materialize `rows` to avoid reparsing and return them, raising on duplicate keys."""
    parsed = materialize(rows)
    require_unique_key(parsed, key, source_name)
    return parsed


def store_export(export: JsonExport, workspace: Workspace) -> None:
    """Write an export's three feature tables, skipping any already built from the same files."""
    spark = export.spark
    source_fingerprint = files.fingerprint(spark, *export.paths.values())

    def build_businesses() -> DataFrame:
        profiles, checkins = run_concurrently(
            spark,
            lambda: _validate_unique(
                export["businesses"], "business_id", "the business source"
            ),
            lambda: _validate_unique(
                export["checkins"], "business_id", "the check-in source"
            ),
        )
        return business_features(profiles, checkins, export["photos"])

    def build_users() -> DataFrame:
        return _validate_unique(
            user_features(export["user_profiles"]), "user_id", "the user source"
        )

    def build_interactions() -> DataFrame:
        parse_steps = (
            partial(materialize, export[name]) for name in ("reviews", "tips")
        )
        return interactions.interaction_table(*run_concurrently(spark, *parse_steps))

    builders: dict[str, Callable[[], DataFrame]] = {
        "business_features": build_businesses,
        "user_features": build_users,
        "interactions": build_interactions,
    }
    steps = (
        partial(workspace[name].write_once, source_fingerprint, builders[name])
        for name in builders
    )
    run_concurrently(spark, *steps)


def extract_feature_tables(
    spark: SparkSession, export_dir: str, output_dir: str
) -> DataFrame:
    """Build and write the three feature tables from a directory of six JSON Lines sources.

    Fails on a malformed line, a missing ID or a duplicate business or user. Rerunning after an
    interruption builds only the incomplete tables. Returns control totals per table.
    """
    workspace = Workspace(spark, output_dir)
    store_export(JsonExport(spark, export_dir), workspace)
    totals = (
        compute_control_totals(name, workspace[name].read(), keys)
        for name, keys in EXTRACTED_KEYS.items()
    )
    return union_all(totals)


def import_feature_cache(
    spark: SparkSession,
    business_cache: str,
    user_cache: str,
    target_cache: str,
    output_dir: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Import feature tables cached as CSV with an index column, and return control totals.

    Fails on a value that does not parse as its column's numeric type, or on a duplicate business
    or user. Nothing is written unless all three caches pass validation. `multiline` allows line
    breaks inside quoted IDs.
    """
    workspace = Workspace(spark, output_dir)
    output_tables = ("embedded_businesses", "user_features", "interaction_targets")

    def read_and_validate(name: str, path: str) -> DataFrame:
        types = {
            column: _CACHED_TYPES.get(column, "bigint")
            for column in CACHED_COLUMNS[name]
        }
        df = read_feature_cache(spark, path, types, multiline)
        if name == "interaction_targets":
            return materialize(df)
        return _validate_unique(df, df.columns[0], path)

    caches = zip(CACHED_COLUMNS, (business_cache, user_cache, target_cache))
    validated = run_concurrently(
        spark, *(partial(read_and_validate, name, path) for name, path in caches)
    )
    stored = run_concurrently(
        spark,
        *(
            partial(workspace[name].write, df)
            for name, df in zip(output_tables, validated)
        )
    )
    return union_all(map(column_totals, CACHED_COLUMNS, stored))

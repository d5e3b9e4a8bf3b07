"""Upserts of change feed records into stored tables.

Each stored row is versioned by the feed line it came from. Late-arriving older lines and replayed
lines never overwrite it, so the result does not depend on how lines are batched. Only changed
rows are written.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, struct, when

from starcast.layout import (
    CHECKIN_NUMERIC_COLUMNS,
    PAIR_KEYS,
    PHOTO_LABELS,
    PROFILE_NUMERIC_COLUMNS,
)
from starcast.models.embedder import CategoryEmbedder, flatten_categories
from starcast.operators.features import (
    ACTIVITY_COLUMNS,
    PROFILE_COLUMNS,
    compute_checkin_stats,
    photo_flags,
    user_features,
)
from starcast.operators.joins import Dimension, attach, filter_by_dimension
from starcast.operators.pairs import build_user_vectors
from starcast.operators.scoring import Scorer
from starcast.runtime import materialize, run_concurrently, union_all
from starcast.sources.clustered import ClusteredLog
from starcast.sources.feed import get_latest_records, line_version
from starcast.sources.store import Table

VERSION_TYPE = "struct<exported_at: timestamp_ntz, line_id: bigint>"

# The review and tip columns from which the training targets are derived.
VOTE_COLUMNS = {"reviews": ("useful", "funny", "cool"), "tips": ("likes",)}


def with_versions(df: DataFrame, *version_columns: str) -> DataFrame:
    """Add any missing version columns as nulls; tables lack them until their first merge."""
    missing_columns = [name for name in version_columns if name not in df.columns]
    return df.withColumns(
        {name: lit(None).cast(VERSION_TYPE) for name in missing_columns}
    )


def _is_newer(incoming: str, existing: str) -> Column:
    return expr(
        f"{incoming} IS NOT NULL AND ({existing} IS NULL OR {incoming} > {existing})"
    )


def select_newer_profiles(
    records: DataFrame, existing: DataFrame, key: str
) -> DataFrame:
    """Return the latest record per key, unless the existing row is at least as recent.

    Adds the record's `profile_version` and, as `previous`, the row it replaces, if any.
    """
    latest = get_latest_records(records, key).withColumn(
        "profile_version", line_version()
    )
    incoming = Dimension.computed(latest, key)
    matched = filter_by_dimension(with_versions(existing, "profile_version"), incoming)
    joined = incoming.rows.join(
        matched.select(key, struct("*").alias("previous")), key, "left"
    )
    return joined.filter(_is_newer("profile_version", "previous.profile_version"))


def merge_users(table: Table, profiles: DataFrame) -> None:
    """Upsert the features of each user with a newer profile."""
    # Friend lists are large, so reduce them to counts before any shuffle.
    records = user_features(profiles, "exported_at", "line_id")
    updates = select_newer_profiles(records, table.read(), "user_id")
    table.upsert(updates.drop("exported_at", "line_id", "previous"), ["user_id"])


def merge_businesses(
    table: Table, profiles: DataFrame, checkins: DataFrame, photos: DataFrame
) -> DataFrame:
    """Upsert newer profile and check-in records, and merge in the flags of new photos.

    Returns the IDs whose features changed, with `change` set to `inserted` or `updated`.
    """
    key = "business_id"
    sources = {
        "profile": (profiles, [name for name in PROFILE_COLUMNS if name != key]),
        "checkin": (compute_checkin_stats(checkins), CHECKIN_NUMERIC_COLUMNS),
    }
    updates = photo_flags(photos).select(key, struct(*PHOTO_LABELS).alias("photo"))
    merge_exprs = {label: greatest(label, f"photo.{label}") for label in PHOTO_LABELS}
    for source, (records, columns) in sources.items():
        version_column = f"{source}_version"
        record = struct(*columns, line_version().alias(version_column)).alias(source)
        updates = updates.join(
            get_latest_records(records, key).select(key, record), key, "full"
        )
        should_update = _is_newer(f"{source}.{version_column}", version_column)
        for name in (*columns, version_column):
            merge_exprs[name] = when(should_update, col(f"{source}.{name}")).otherwise(
                col(name)
            )

    version_columns = [f"{source}_version" for source in sources]
    existing = with_versions(table.read(), *version_columns)
    features = struct(
        *(
            name
            for name in existing.columns
            if name not in (*version_columns, "attributes")
        )
    )
    incoming = Dimension.computed(updates, key)
    matched = filter_by_dimension(existing, incoming).withColumns(
        {"old_features": features, "old_versions": struct(*version_columns)}
    )
    change_type = when(col("old_features").isNull(), "inserted").when(
        col("old_features") != features, "updated"
    )
    merged = materialize(
        incoming.rows.join(matched, key, "left")
        .withColumns(merge_exprs)
        .select(*existing.columns, "old_versions", change_type.alias("change"))
    )
    has_changed = col("change").isNotNull() | (
        col("old_versions") != struct(*version_columns)
    )
    table.upsert(merged.filter(has_changed).select(*existing.columns), [key])
    return merged.filter("change IS NOT NULL").select(key, "change")


def merge_embeddings(
    table: Table, profiles: DataFrame, embedder: CategoryEmbedder
) -> None:
    """Embed each business with a newer profile and upsert it into the embedded table."""
    updates = select_newer_profiles(profiles, table.read(), "business_id")
    changed = materialize(
        updates.select(
            "business_id",
            *PROFILE_NUMERIC_COLUMNS,
            *(f"previous.{name}" for name in ACTIVITY_COLUMNS),
            "profile_version",
            "categories",
        )
    )
    vectors = embedder.transform(changed.select("business_id", "categories"))
    embedded = changed.drop("categories").join(vectors, "business_id")
    table.upsert(flatten_categories(embedded, embedder.settings.size), ["business_id"])


def sync_activity(table: Table, features: DataFrame) -> None:
    """Sync the check-in and photo columns from the business features to the embedded table.

    Missing businesses are inserted without a profile, which `merge_embeddings` fills in later.
    """
    existing = table.read()
    source = features.select("business_id", struct(*ACTIVITY_COLUMNS).alias("latest"))
    target = existing.select("business_id", struct(*ACTIVITY_COLUMNS).alias("latest"))
    changed = Dimension.computed(
        source.join(target, source.columns, "anti"), "business_id"
    )
    if not changed.is_empty:
        updates = changed.rows.join(
            filter_by_dimension(existing, changed), "business_id", "left"
        )
        updates = updates.withColumns(
            {name: col(f"latest.{name}") for name in ACTIVITY_COLUMNS}
        )
        updates = updates.fillna(
            0, [name for name in existing.columns if name.startswith("category_")]
        )
        table.upsert(updates.select(*existing.columns), ["business_id"])


def get_affected_pairs(new_records: Sequence[DataFrame]) -> Dimension:
    """Return the distinct user-business pairs in the new records."""
    pairs = union_all(df.select(*PAIR_KEYS) for df in new_records)
    return Dimension.computed(pairs.distinct(), *PAIR_KEYS)


def log_interactions(
    new_records: Sequence[DataFrame],
    logs: Sequence[ClusteredLog],
    affected_pairs: Dimension,
    batch_id: int = 0,
) -> list[DataFrame]:
    """Append new reviews and tips to their logs and return the affected pairs' full history.

    `new_records`, `logs` and the result are each ordered as (reviews, tips). Records are
    deduplicated by `line_id`, and `first_batch` is the batch in which a line first arrived.
    """

    def append_and_read(
        records: DataFrame, log: ClusteredLog, vote_columns: tuple
    ) -> DataFrame:
        entries = records.select(
            "line_id", *PAIR_KEYS, *vote_columns, expr(f"{batch_id}L AS first_batch")
        )
        if log.exists():
            entries = entries.join(
                filter_by_dimension(log.around(affected_pairs.rows), affected_pairs),
                "line_id",
                "anti",
            )
        log.append(entries.distinct())
        return materialize(
            filter_by_dimension(log.around(affected_pairs.rows), affected_pairs)
        )

    sources = zip(new_records, logs, VOTE_COLUMNS.values())
    return run_concurrently(
        affected_pairs.rows.sparkSession,
        *(partial(append_and_read, *args) for args in sources),
    )


def _rescore(predictions: Table, stale: DataFrame, scorer: Scorer) -> None:
    requests = stale.drop("prediction")
    rescored = scorer.score(requests).select(*requests.columns, "prediction")
    predictions.upsert(rescored, ["request_id"])


def rescore_users(predictions: Table, users: DataFrame, scorer: Scorer) -> None:
    """Rescore stored requests whose user profile has changed since they were last scored.

    Each rescored row records the `profile_version` used and its `old_prediction`.
    """
    changed_users = with_versions(users, "profile_version").filter(
        "profile_version IS NOT NULL"
    )
    changed_users = materialize(changed_users)
    latest_versions = Dimension.stored(
        changed_users.selectExpr("user_id", "profile_version newest"), "user_id"
    )
    stale = (
        attach(with_versions(predictions.read(), "profile_version"), latest_versions)
        .filter(_is_newer("newest", "profile_version"))
        .withColumns(
            {"old_prediction": col("prediction"), "profile_version": col("newest")}
        )
    )
    profiles = replace(scorer.profiles, users=build_user_vectors(changed_users))
    _rescore(predictions, stale.drop("newest"), replace(scorer, profiles=profiles))


def rescore_affected_requests(
    predictions: Table, businesses: DataFrame, users: DataFrame, scorer: Scorer
) -> None:
    """Rescore stored requests that reference any of the given businesses or users.

    Each rescored row keeps its `first_prediction`. `business_touched` and `user_touched` flag
    whether any refresh so far has included its business or user.
    """
    existing = predictions.read()
    if "first_prediction" not in existing.columns:
        existing = existing.selectExpr(
            "*", "prediction first_prediction", "false business_touched"
        )
        existing = existing.withColumn("user_touched", lit(False))
    change_flags = [
        Dimension.computed(
            df.selectExpr(f"{entity}_id", f"true _{entity}").distinct(), f"{entity}_id"
        )
        for entity, df in (("business", businesses), ("user", users))
    ]
    stale = attach(existing, *change_flags).filter("_business OR _user")
    audit_columns = {
        "first_prediction": coalesce("first_prediction", "prediction"),
        "business_touched": coalesce("_business", "business_touched"),
        "user_touched": coalesce("_user", "user_touched"),
    }
    _rescore(
        predictions, stale.withColumns(audit_columns).select(*existing.columns), scorer
    )

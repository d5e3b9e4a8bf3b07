"""Build the business and user feature tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count_distinct,
    expr,
    sort_array,
    when,
)
from pyspark.sql.types import ArrayType

from starcast.functions.profiles import checkin_average, checkin_total, list_characters
from starcast.layout import CHECKIN_NUMERIC_COLUMNS, PHOTO_LABELS, USER_NUMERIC_COLUMNS
from starcast.sources.tables import COLUMNS

PROFILE_COLUMNS = tuple(COLUMNS["businesses"])
ACTIVITY_COLUMNS = (*CHECKIN_NUMERIC_COLUMNS, *PHOTO_LABELS)


def compute_checkin_stats(checkins: DataFrame) -> DataFrame:
    """Replace each record's `time` map with its check-in total and average per time slot."""
    slots = col("time")
    stats = {
        "total_checkin": checkin_total(slots),
        "avg_checkin": checkin_average(slots),
    }
    return checkins.withColumns(stats).drop("time")


def _encode_photo_labels(photos: DataFrame) -> DataFrame:
    flags = (f"int(label <=> '{label}') AS `{label}`" for label in PHOTO_LABELS)
    return photos.selectExpr("business_id", *flags)


def _aggregate_max_per_business(rows: DataFrame) -> DataFrame:
    value_columns = [name for name in rows.columns if name != "business_id"]
    return rows.groupBy("business_id").agg(
        *(expr(f"max(`{c}`) AS `{c}`") for c in value_columns)
    )


def photo_flags(photos: DataFrame) -> DataFrame:
    """Return 0/1 flags for the five labels per business with photos. Supports streaming input."""
    return _aggregate_max_per_business(_encode_photo_labels(photos))


def aggregate_photo_labels(photos: DataFrame) -> DataFrame:
    """Return each business's sorted distinct labels, photo count and unflagged photo count."""
    label_counts = photos.groupBy("business_id", "label").agg(
        count_distinct("photo_id").alias("n")
    )
    unflagged = when(col("label").isin(*PHOTO_LABELS), 0).otherwise(col("n"))
    return label_counts.groupBy("business_id").agg(
        sort_array(collect_list("label")).alias("labels"),
        F.sum("n").alias("photo_count"),
        F.sum(unflagged).alias("unflagged_count"),
    )


def business_features(
    businesses: DataFrame, checkins: DataFrame, photos: DataFrame
) -> DataFrame:
    """Join the profile, check-in stats and photo flags of every business found in any source.

    Values missing from a source stay null. Check-ins and photos are reduced in one aggregation,
    whose partitioning the join reuses, so each source is shuffled once.
    """
    events = compute_checkin_stats(checkins.select("business_id", "time")).unionByName(
        _encode_photo_labels(photos), allowMissingColumns=True
    )
    return businesses.select(*PROFILE_COLUMNS).join(
        _aggregate_max_per_business(events), "business_id", "full"
    )


def user_features(
    profiles: DataFrame,
    *passthrough_columns: str,
    list_size: Callable[[Column], Column] = list_characters,
) -> DataFrame:
    """Return the 19 numeric features of each profile, followed by any `passthrough_columns`.

    `list_size` measures friend and elite lists stored as strings. The default counts characters,
    as the saved models expect; `list_entries` counts entries. Array columns use their length.
    """

    def size_expr(name: str) -> Column:
        is_array = isinstance(profiles.schema[name].dataType, ArrayType)
        return array_size(name).cast("long") if is_array else list_size(col(name))

    return (
        profiles.withColumns(
            {"num_friends": size_expr("friends"), "num_elite": size_expr("elite")}
        )
        .withColumnsRenamed(
            {vote: f"{vote}_user" for vote in ("useful", "funny", "cool")}
        )
        .select("user_id", *USER_NUMERIC_COLUMNS, *passthrough_columns)
    )

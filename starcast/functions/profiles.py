"""Expressions that derive numeric features from raw profile fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    length,
    lit,
    map_values,
    regexp_count,
    size,
    try_divide,
    when,
)

# Sentinel for an empty list in the source data.
EMPTY_LIST = "None"


def checkin_total(slots: Column) -> Column:
    """Sum the counts in a slot-to-count map, treating null counts as zero."""
    zero = lit(0).cast("long")
    return aggregate(map_values(slots), zero, lambda acc, n: acc + coalesce(n, zero))


def checkin_average(slots: Column) -> Column:
    """Return the mean check-in count per slot in the map, or null if the map is empty."""
    return try_divide(checkin_total(slots), size(slots))


def list_characters(text: Column) -> Column:
    """Count the characters in a comma-separated list. The models are trained on this measure."""
    return when(text == EMPTY_LIST, 0).otherwise(length(text)).cast("long")


def list_entries(text: Column) -> Column:
    """Count the entries in a comma-separated list, ignoring empty and space-only entries."""
    entry_count = regexp_count(text, lit("[^, ][^,]*"))
    return when(text == EMPTY_LIST, 0).when(text.isNotNull(), entry_count).cast("long")

"""Expressions on category tags."""

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, lit, replace, split

SMOOTHING = 1e-3


def split_tags(categories: Column | str) -> Column:
    """Split a comma-separated category string into tags, removing all spaces.

    Case, duplicates and empty tags are preserved. A null string returns an empty array.
    """
    tags = split(replace(categories, lit(" "), lit("")), ",")
    return coalesce(tags, array().cast("array<string>"))


def inverse_frequency(
    count: Column, total: Column, smoothing: float = SMOOTHING
) -> Column:
    """Compute the smooth inverse frequency: near 1 for a rare tag and near 0 for a common one."""
    return smoothing / (smoothing + count / total)

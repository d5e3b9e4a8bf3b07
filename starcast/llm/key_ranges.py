"""Deterministic range partitioning on an integer key. Boundaries depend only on the data."""

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    from_json,
    lit,
    shiftrightunsigned,
    try_element_at,
    when,
    xxhash64,
)

# Once this limit is reached, ranges grow larger instead of more numerous.
MAX_RANGES = 100_000

_SAMPLES_PER_RANGE = 16


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the column values to a deterministic number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def compute_range_bounds(
    rows: DataFrame, key: str, weight: Column, target_weight: int
) -> list[int]:
    """Sample ascending boundary keys that split `rows` into ranges of about `target_weight`."""
    total_weight = rows.agg(F.sum(weight)).first()[0] or 0
    num_ranges = min(math.ceil(total_weight / target_weight), MAX_RANGES)
    if num_ranges <= 1:
        return []
    sample_df = rows.filter(
        uniform_hash(key) < weight * (num_ranges * _SAMPLES_PER_RANGE / total_weight)
    )
    keys = np.sort(sample_df.select(key).dropna().distinct().toArrow()[key].to_numpy())
    return [
        int(part[-1]) for part in np.array_split(keys, num_ranges)[:-1] if len(part)
    ]


def range_index(key: Column, bounds: list[int]) -> Column:
    """Count the `bounds` less than `key` using binary search. Bounds must be in ascending order."""
    bounds_array = from_json(lit(json.dumps(bounds)), "array<bigint>")
    steps = lit([2**power for power in range(len(bounds).bit_length(), -1, -1)])

    def search_step(index: Column, step: Column) -> Column:
        return when(
            try_element_at(bounds_array, index + step) < key, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), search_step)

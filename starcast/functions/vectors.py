"""Expressions on `array<double>` vectors.

Wide expressions are handed to Spark as SQL text, which is far quicker than assembling dozens of
column objects one call at a time.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_repeat,
    coalesce,
    col,
    expr,
    lit,
    nanvl,
    sqrt,
    transform,
    when,
    zip_with,
)


def pack_vector(columns: Iterable[str]) -> Column:
    """Pack numeric columns into one vector, preserving nulls."""
    return expr("array({})".format(", ".join(f"double(`{name}`)" for name in columns)))


def unpack_vector(vector: str, names: Iterable[str]) -> list[Column]:
    """Unpack the leading elements of a vector into named columns."""
    return [
        expr(f"`{vector}`[{index}] AS `{name}`") for index, name in enumerate(names)
    ]


def literal_vector(values: Iterable[float]) -> Column:
    """Build a vector literal at full precision."""
    return expr("array({})".format(", ".join(f"{float(value)!r}D" for value in values)))


def fill_missing(vector: Column | str, size: int, fill_value: float = 0.0) -> Column:
    """Replace null and NaN elements. A null vector becomes `size` copies of `fill_value`."""
    default = lit(float(fill_value))
    filled = transform(vector, lambda x: coalesce(nanvl(x, default), default))
    # Unlike `transform`, `array_contains` supports codegen. Here a null element makes it null.
    is_complete = ~array_contains(vector, float("nan"))
    unchanged = when(is_complete, col(vector) if isinstance(vector, str) else vector)
    return coalesce(unchanged, filled, array_repeat(default, size))


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two vectors."""
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda a, b: a + b
    )


def distance(left: Column | str, right: Column | str) -> Column:
    """Compute the Euclidean distance between two vectors."""
    diffs = zip_with(left, right, lambda a, b: a - b)
    return sqrt(aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff))


def elementwise_expr(template: str, size: int) -> Column:
    """Build a vector from a SQL expression template, where `{i}` is the element index.

    The expression may be an aggregate: `elementwise_expr("sum(v[{i}])", 50)` sums vectors with
    map-side partial aggregation, whereas collecting them into a list would shuffle every row.
    """
    return expr(
        "array({})".format(", ".join(template.format(i=i) for i in range(size)))
    )

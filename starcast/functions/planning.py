"""Expressions that control how the optimizer plans a query."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so predicate pushdown cannot duplicate it."""
    return explode(array(expr))

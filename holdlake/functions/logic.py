"""Helpers for combining column expressions and controlling their evaluation."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(operator.or_, conditions)


def sum_where(condition: Column, count_column: str = "count") -> Column:
    """Sum ``count_column`` over matching rows, like ``count_if`` for pre-aggregated data."""
    return F.sum(F.when(condition, F.col(count_column)).otherwise(0))


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` for use in ``withColumn`` so that it is evaluated only once per row.

    Spark inlines a projected expression into every filter that references it, which would split
    the same line many times. Generator output is not inlined.
    """
    return F.explode(F.array(expr))

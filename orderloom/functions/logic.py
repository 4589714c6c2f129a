"""Predicate and aggregation helpers shared across reports."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the name of every condition that is true."""
    return F.array_compact(
        F.array(*[F.when(cond, name) for name, cond in conditions.items()])
    )


def sum_or_zero(value: Column | str) -> Column:
    """Sum a group's non-null values, returning 0 if it has none."""
    return F.coalesce(F.sum(value), F.lit(0))


def floor_to(value: Column, step: int) -> Column:
    """Round an integer value down to a multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))

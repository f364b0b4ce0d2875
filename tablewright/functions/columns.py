"""Helpers for composing column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; return false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; return true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return true where no column is null. Unlike ``dropna``, this predicate is pushed down to the Parquet scan."""
    return all_of(F.isnotnull(column) for column in columns)


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that downstream filters reuse its result instead of re-evaluating it.

    Catalyst inlines a projected expression into every filter that references it, but does not inline
    through a generator. Use this for expensive parsing, at most once per ``select``.
    """
    return F.explode(F.array(value))

"""Predicates for null handling."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnotnull, isnull, lit


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the columns is null. Evaluates to false if `columns` is empty."""
    return reduce(or_, map(isnull, columns), lit(False))


def all_not_null(columns: Iterable[str]) -> Column:
    """Check whether all of the columns are non-null. Requires at least one column."""
    return reduce(and_, map(isnotnull, columns))


def is_true(condition: str | Column) -> Column:
    """Return the condition with null coalesced to false."""
    return coalesce(condition, lit(False))

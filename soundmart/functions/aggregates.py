"""Aggregate expressions with the null handling and result types that the reports require."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, max_by, when

from soundmart.schema import MONEY_TOTAL


def sum_columns(*columns: str) -> list[Column]:
    """Return the sum of each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in columns]


def max_columns(*columns: str) -> list[Column]:
    """Return the maximum of each column, aliased to the original column name."""
    return [F.max(name).alias(name) for name in columns]


def sum_or_zero(column: str | Column) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def money_sum(amount: str | Column) -> Column:
    """Sum monetary amounts as an exact decimal, returning null if there are no non-null values."""
    return F.sum(amount).cast(MONEY_TOTAL.sql_type)


def money_sum_or_zero(amount: str | Column) -> Column:
    """Sum monetary amounts as an exact decimal, returning 0.00 if there are no non-null values."""
    return sum_or_zero(amount).cast(MONEY_TOTAL.sql_type)


def last_non_null(value_col: str, order_col: str) -> Column:
    """Return the last non-null value of `value_col`, ordered by `order_col`."""
    return max_by(value_col, _order_if_not_null(value_col, order_col))


def last_non_null_order(value_col: str, order_col: str) -> Column:
    """Return `order_col` for the row that `last_non_null` selects, so partial aggregates can be merged later."""
    return F.max(_order_if_not_null(value_col, order_col))


def _order_if_not_null(value_col: str, order_col: str) -> Column:
    return when(isnotnull(value_col), col(order_col))

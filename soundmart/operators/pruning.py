"""Prune a stored table to the rows a batch could match, using predicates pushed down to the file reader.

Batch values are collected as strings or numbers because Spark supports a wider date range than Python.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, unix_date
from pyspark.sql.types import DateType

# Maximum number of ranges in a predicate. Above this, the closest ranges are merged.
MAX_RANGES = 128

# A single value or an inclusive (start, end) range.
Span = str | Column | tuple[str | Column, str | Column]


def prune_by_spans(
    stored: DataFrame, column: str, batch: DataFrame, *spans: Span
) -> DataFrame:
    """Return stored rows whose `column` falls in any of the batch's spans. Rows between spans may also be included.

    The column must be a date or a low-cardinality number, since the distinct spans are collected to the driver. An
    old outlier date adds only that day to the scan, rather than all history since then.
    """
    # Unlike `isEmpty`, which opens every file, this stops at the first non-empty file.
    if not stored.select(lit(1)).take(1):
        return stored
    is_date = stored.schema[column].dataType == DateType()
    bounds = (span if isinstance(span, tuple) else (span, span) for span in spans)
    pairs = [array(*(map(unix_date, pair) if is_date else pair)) for pair in bounds]
    batch_spans = (
        batch.select(explode(array(*pairs)).alias("span"))
        .filter("span[0] <= span[1]")
        .distinct()
    )
    ranges = _merge_spans(np.array(sorted(row.span for row in batch_spans.collect())))
    to_literal = "date_from_unix_date({})".format if is_date else str
    predicates = [
        f"`{column}` >= {to_literal(start)} AND `{column}` <= {to_literal(end)}"
        for start, end in ranges
    ]
    return stored.filter(_build_or_predicate(predicates or ["false"]))


def prune_by_min_max(
    stored: DataFrame, column: str, batch: DataFrame, *bounds: str | Column
) -> DataFrame:
    """Return stored rows whose `column` is between the minimum and maximum of `bounds` in the batch."""
    if stored.isEmpty():
        return stored
    values = batch.select(explode(array(*bounds)).alias("value"))
    min_max = values.agg(
        F.min("value").cast("string"), F.max("value").cast("string")
    ).first()
    return stored.filter(
        col(column).between(
            *(lit(val).cast(stored.schema[column].dataType) for val in min_max)
        )
    )


def _merge_spans(spans: np.ndarray) -> list[tuple[int, int]]:
    """Merge sorted spans into at most `MAX_RANGES` ranges, splitting at the widest gaps."""
    if not len(spans):
        return []
    starts = spans[:, 0]
    max_ends = np.maximum.accumulate(spans[:, 1])
    gaps = starts[1:] - max_ends[:-1] - 1
    splits = sorted(
        index + 1 for index in np.argsort(-gaps)[: MAX_RANGES - 1] if gaps[index] > 0
    )
    return [
        (starts[start], max_ends[end - 1])
        for start, end in pairwise([0, *splits, len(spans)])
    ]


def _build_or_predicate(predicates: list[str]) -> str:
    """Combine predicates into a balanced OR tree to avoid deep recursion in Spark."""
    mid = len(predicates) // 2
    return (
        f"({_build_or_predicate(predicates[:mid])} OR {_build_or_predicate(predicates[mid:])})"
        if mid
        else predicates[0]
    )

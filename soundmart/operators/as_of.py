"""As-of join.

A plain range join would compare every row of a hot key with every one of its events. Instead, each key's events are
collected into one sorted timeline, so an equi-join on the key is enough and each row finds its event by binary search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, collect_list, get, inline, sort_array, struct

from soundmart.operators.joins import SkewHint, lookup, drop_nulls

# The years 1 to 9999 span fewer than 2^22 days.
_SEARCH_STEPS = 22


def with_latest_event(
    df: DataFrame,
    events: DataFrame,
    key: str,
    date_col: str,
    event_date_col: str,
    spread_by: SkewHint = None,
) -> DataFrame:
    """Add the columns of the key's latest event on or before each row's `date_col`, or nulls if there is none.

    `events` must have at most one row per `key` and `event_date_col`, so the number of possible dates bounds each
    timeline's length. See `lookup` for `spread_by`.
    """
    event = struct(
        event_date_col,
        *(name for name in events.columns if name not in (key, event_date_col)),
    )
    by_key = drop_nulls(events, key, event_date_col).groupBy(key)
    timelines = by_key.agg(sort_array(collect_list(event)).alias("_timeline"))
    indexed = lookup(df, timelines, [key], spread_by=spread_by).selectExpr(
        "*", *_binary_search(date_col, event_date_col)
    )
    # The generator blocks predicate pushdown, which would inline each search step three times into the next.
    return indexed.select(*df.columns, inline(array(get("_timeline", "_place_0"))))


def _binary_search(date_col: str, event_date_col: str) -> list[str]:
    """Build SQL expressions that binary search for the index of the latest event on or before `date_col`.

    The result is in `_place_0`, where -1 means no match. The loop is unrolled because Spark's higher-order array
    functions do not support code generation.
    """
    exprs = [f"-1 AS _place_{_SEARCH_STEPS}"]
    for step in reversed(range(_SEARCH_STEPS)):
        low = f"_place_{step + 1}"
        probe = f"_place_{step + 1} + {2**step}"
        exprs.append(
            f"if(get(_timeline, {probe}).`{event_date_col}` <= `{date_col}`, {probe}, {low}) AS _place_{step}"
        )
    return exprs

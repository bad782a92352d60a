"""String normalization and validation."""

from __future__ import annotations

import string
from functools import reduce
from operator import or_

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    lower,
    nullif,
    translate,
    trim,
)

from soundmart.functions.nulls import is_true
from soundmart.schema import Table


def normalize_label(column: str) -> Column:
    """Trim and lowercase a free-text label such as a genre, returning null if it is blank."""
    return nullif(lower(trim(column)), lit(""))


def normalize_login(column: str) -> Column:
    """Trim and ASCII-lowercase a username or email address for login comparison, returning null if it is blank."""
    return nullif(
        translate(trim(column), string.ascii_uppercase, string.ascii_lowercase), lit("")
    )


def exceeds_max_length(table: Table, *columns: str) -> Column:
    """Check whether any of the columns exceeds its maximum length in `table`, in code points. Nulls are ignored."""
    return is_true(
        reduce(or_, (length(name) > table.domains[name].max_length for name in columns))
    )


def key_text(columns: Iterable[str]) -> Column:
    """Concatenate key columns into a `|`-delimited string, rendering nulls as "null"."""
    return concat_ws(
        "|", *(coalesce(col(name).cast("string"), lit("null")) for name in columns)
    )

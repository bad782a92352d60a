"""Strict CSV parsing: split records into fields and cast the fields to typed values.

Spark's `from_csv` and plain casts are too permissive for ingestion: they accept an unclosed quote, ` 12 ` as a number
and `2023-1` as a date, and they do not report which field is invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

from soundmart.functions.durations import CLOCK_PATTERN
from soundmart.schema import BIGINT, CLOCK, DATE, INT, MONEY, Domain

# Possessive quantifiers keep matching time linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",\n]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"

# Required text format for each domain.
_DOMAIN_PATTERNS = {
    BIGINT: r"\A[+-]?[0-9]+\z",
    INT: r"\A[+-]?[0-9]+\z",
    MONEY: r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z",
    DATE: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    CLOCK: CLOCK_PATTERN,
}


def is_well_formed(record: Column) -> Column:
    """Check that every quote delimits a field or is escaped by doubling, and that all line feeds are quoted."""
    return record.rlike(_RECORD_PATTERN)


def split_fields(record: Column) -> Column:
    """Split a record into an array of strings, with null for unquoted empty fields. Return null if it is malformed."""
    fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    return transform(when(is_well_formed(record), fields), _unquote)


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).when(field != "", field)


def parse_value(text: Column, domain: Domain) -> Column:
    """Cast `text` to the domain's type, returning null if invalid. Money is rounded to cents, half away from zero."""
    if domain.max_length is not None:
        return when(length(text) <= domain.max_length, text)
    if domain in _DOMAIN_PATTERNS:
        text = when(text.rlike(_DOMAIN_PATTERNS[domain]), text)
    return text.try_cast(domain.sql_type)


def validation_error(text: Column, domain: Domain) -> Column:
    """Return the error code for `text`: 'length', 'type' or 'range'. Return null if `text` is valid or null."""
    if domain.max_length is not None:
        error_code = lit("length")
    elif domain in (BIGINT, INT, MONEY):
        error_code = when(text.rlike(_DOMAIN_PATTERNS[domain]), "range").otherwise(
            "type"
        )
    else:
        error_code = lit("type")
    return when(isnotnull(text) & isnull(parse_value(text, domain)), error_code)

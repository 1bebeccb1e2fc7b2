"""Strict parsers for fields in delimited text files. Each returns null for malformed input.

Spark's casts and CSV reader are too permissive for loading: they accept `1e3`, `2025-1-5` or a
stray quote. Each value's format is therefore validated before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    transform,
    trim,
    when,
)

_INTEGER_PATTERN = r"\A *-?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *-?[0-9]+(\.[0-9]+)? *\z"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_DATE_PATTERN = rf"\A((?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(?: {_TIME_PATTERN})?\z"
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def parse_field(field: Column, data_type: str) -> Column:
    """Parse `field` as a string, integer, decimal or date. Dates drop any time component."""
    if data_type == "string":
        return field
    if data_type == "date":
        return regexp_extract(field, _DATE_PATTERN, 1).try_cast("date")
    if data_type in ("int", "bigint"):
        return when(field.rlike(_INTEGER_PATTERN), field.try_cast(data_type))
    if data_type.startswith("decimal"):
        return when(field.rlike(_DECIMAL_PATTERN), field.try_cast(data_type))
    raise ValueError(f"Fields of type {data_type} cannot be read")


def overflows_decimal(field: Column, data_type: str) -> Column:
    """Check whether `field` is a well-formed number, of any length, that overflows `data_type`."""
    return field.rlike(_DECIMAL_PATTERN) & parse_field(field, data_type).isNull()


def extract_last_field(line: Column) -> Column:
    """Return the text after the last comma, unquoted and trimmed, even if the line is malformed."""
    field = substring_index(line, ",", -1)
    return when(
        line.contains(","), trim(regexp_replace(field, r'(?s)\A"(.*)"\z', "$1"))
    )


def plain_fields(line: Column) -> Column:
    """Split `line` on commas into trimmed fields, null where empty. Quotes are literal text."""
    return transform(split(line, ",", -1), lambda field: _null_if_empty(trim(field)))


def quoted_fields(line: Column) -> Column:
    """Split a CSV line with optional quoting into untrimmed fields, null where empty.

    The whole result is null if a quote is unclosed or appears inside an unquoted field.
    """
    terminated_line = concat(line, lit(","))
    fields = regexp_extract_all(terminated_line, lit(f"({_CSV_FIELD_PATTERN}),"), 1)
    return when(
        terminated_line.rlike(rf"\A(?:{_CSV_FIELD_PATTERN},)++\z"),
        transform(fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return _null_if_empty(when(field.startswith('"'), unescaped).otherwise(field))


def _null_if_empty(field: Column) -> Column:
    return when(field != "", field)

"""Strict parsing of individual CSV lines.

Spark's CSV reader repairs stray quotes and trims numbers. Incoming files are validated more
strictly, so that a malformed line is quarantined instead of being silently misparsed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

# A field is either fully quoted, with inner quotes doubled, or contains no quotes or commas.
# Possessive quantifiers keep the regex engine from recursing, regardless of field length.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"

_NUMBER_PATTERNS = {"bigint": r"\A-?[0-9]+\z", "double": r"\A-?[0-9]+(?:\.[0-9]+)?\z"}


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes. Return null if the line is malformed."""
    terminated_line = concat(line, lit(","))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE_PATTERN),
        regexp_extract_all(terminated_line, lit(f"({_FIELD_PATTERN}),"), 1),
    )


def field_value(field: Column) -> Column:
    """Unquote a well-formed field. Return null if it is empty."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_number(text: Column, type_name: str) -> Column:
    """Parse a plain decimal string as ``bigint`` or ``double``. Return null on other input or overflow."""
    return when(text.rlike(_NUMBER_PATTERNS[type_name]), text.try_cast(type_name))

"""Strict parsers for raw text fields. Malformed values become null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Casts alone would also accept "NaN", "1d", hexadecimal numbers, dates without a time, and time zones.
_NUMBER_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_INTEGER_PATTERN = r"^ *+[+-]?\d++ *+\z"
_ISO_TIMESTAMP_PATTERN = r"^ *+(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d *+\z"
_MONTH_FIRST_TIMESTAMP_PATTERN = (
    r"^ *+(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (\d\d:\d\d:\d\d|\d\d?:\d\d) *+\z"
)
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only spaces."""
    return F.trim(text) == ""


def to_number(text: Column) -> Column:
    """Parse a finite decimal number as a double, allowing a sign, an exponent and surrounding spaces."""
    value = text.try_cast("double")
    return F.when((F.abs(value) < float("inf")) & text.rlike(_NUMBER_PATTERN), value)


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer that fits in ``data_type``. Decimal points and exponents are rejected."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def to_time(text: Column, month_first_too: bool = False) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp as ``timestamp_ntz``.

    With ``month_first_too``, ``M/d/yyyy HH:mm:ss`` and ``M/d/yyyy H:mm`` are also accepted. The session time zone is
    ignored, so timestamps in a daylight saving gap are not shifted.
    """
    normalized = F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text)
    if month_first_too:
        reordered = F.regexp_replace(
            text, _MONTH_FIRST_TIMESTAMP_PATTERN, "$3-$1-$2 $4"
        )
        normalized = normalized.when(
            text.rlike(_MONTH_FIRST_TIMESTAMP_PATTERN), reordered
        )
    return normalized.try_cast("timestamp_ntz")


def parse_as_type(
    text: Column, data_type: str, month_first_too: bool = False
) -> Column:
    """Parse a field as ``string``, ``double``, ``int``, ``bigint`` or ``timestamp_ntz``."""
    if data_type == "string":
        return text
    if data_type == "double":
        return to_number(text)
    if data_type == "timestamp_ntz":
        return to_time(text, month_first_too)
    return parse_integer(text, data_type)


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. An unterminated quoted field extends to the end of the line.

    Spark's CSV reader returns null for both empty and missing fields, so it cannot detect truncated lines.
    """
    return F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f',((?:"{_QUOTED_TEXT_PATTERN}"?)?[^,]*+)')
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a ``split_csv_line`` field and unescape doubled quotes."""
    quote, length = F.lit('"'), F.length(field)
    unquoted = F.regexp_replace(field, f'^"({_QUOTED_TEXT_PATTERN})"?', "$1")
    return (
        F.when(~field.startswith('"'), field)
        .when(
            F.position(quote, field, F.lit(2)) == length,
            F.substr(field, F.lit(2), length - 2),
        )
        .otherwise(F.replace(unquoted, F.lit('""'), quote))
    )

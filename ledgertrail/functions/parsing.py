"""Strict parsers for transfer fields. Each returns null for invalid input."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from ledgertrail.functions.clock import ntz_to_utc, truncate_to_second

# Accepted formats. Spark's built-in casts would also accept "1.0" as an id or "2024" as a timestamp.
_ID_PATTERN = r"^[+-]?[0-9]+\z"
_TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)
_AMOUNT_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def parse_account_id(value: str, data_type: DataType) -> str:
    """Parse an integer, or a string of ASCII digits with an optional sign, as a 64-bit account id."""
    if isinstance(data_type, IntegralType):
        return f"CAST({value} AS BIGINT)"
    return f"try_cast({_null_unless_matches(value, _ID_PATTERN)} AS BIGINT)"


def parse_timestamp(value: str, data_type: DataType) -> str:
    """Parse a timestamp, or a string starting with a valid yyyy-MM-dd HH:mm:ss in UTC, truncating to seconds."""
    if isinstance(data_type, TimestampType):
        return truncate_to_second(value)
    if isinstance(data_type, TimestampNTZType):
        return truncate_to_second(ntz_to_utc(value))
    return f"try_cast(left({_null_unless_matches(value, _TIMESTAMP_PATTERN)}, 19) || 'Z' AS TIMESTAMP)"


def parse_amount(value: str, data_type: DataType) -> str:
    """Parse a number or decimal string as a finite double. Negative zero is normalized to zero."""
    double_expr = (
        value
        if isinstance(data_type, DoubleType)
        else f"try_cast({_null_unless_matches(value, _AMOUNT_PATTERN)} AS DOUBLE)"
    )
    return f"CASE WHEN {is_finite(double_expr)} THEN {double_expr} + 0D END"


def is_finite(value: str) -> str:
    """Check that `value` is neither infinite nor NaN, which Spark orders above infinity."""
    return f"(abs({value}) < double('Infinity'))"


def _null_unless_matches(value: str, pattern: str) -> str:
    string_expr = f"CAST({value} AS STRING)"
    return f"CASE WHEN {string_expr} RLIKE r'{pattern}' THEN {string_expr} END"

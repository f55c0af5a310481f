"""UTC date and time expressions that are independent of the session time zone."""

from __future__ import annotations

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def ntz_to_utc(timestamp_ntz: str) -> str:
    """Convert a TIMESTAMP_NTZ to a TIMESTAMP, interpreting it as UTC."""
    return f"timestamp_seconds(CAST({timestamp_ntz} - {_EPOCH_NTZ} AS DECIMAL(18, 6)))"


def truncate_to_second(timestamp: str) -> str:
    """Truncate `timestamp` to whole seconds."""
    return f"timestamp_seconds(unix_seconds({timestamp}))"


def add_seconds(timestamp: str, seconds: int) -> str:
    """Add `seconds` to a whole-second `timestamp`."""
    return f"timestamp_seconds(unix_seconds({timestamp}) + {seconds}L)"


def seconds_between(start: str, end: str) -> str:
    """Return the number of whole seconds from `start` to `end`."""
    return f"(unix_seconds({end}) - unix_seconds({start}))"


def period_index(timestamp: str, period_seconds: int) -> str:
    """Return the index of the fixed-length period containing `timestamp`, counted from the Unix epoch."""
    return f"floor(unix_seconds({timestamp}) / {period_seconds}L)"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of `timestamp`."""
    return f"date_from_unix_date(CAST({period_index(timestamp, 86400)} AS INT))"


def utc_date_key(timestamp: str) -> str:
    """Return the UTC date as a yyyyMMdd integer, the format used by `partition_dt`."""
    date_expr = utc_date(timestamp)
    return f"(year({date_expr}) * 10000L + month({date_expr}) * 100 + day({date_expr}))"


def format_utc_timestamp(timestamp: str) -> str:
    """Format `timestamp` as yyyy-MM-dd HH:mm:ss in UTC."""
    return f"CAST({_EPOCH_NTZ} + CAST(unix_seconds({timestamp}) AS INTERVAL SECOND) AS STRING)"

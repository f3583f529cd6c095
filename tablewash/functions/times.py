"""Time arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql.types import DataType, TimestampType

from tablewash.functions.sql import Sql


def seconds_between(start: Sql, end: Sql) -> Sql:
    """Return the seconds from ``start`` to ``end`` as a double, including fractional seconds."""
    return f"CAST(CAST({end} - {start} AS DECIMAL(20, 6)) AS DOUBLE)"


def epoch_seconds(timestamp: Sql, data_type: DataType) -> Sql:
    """Convert a date or timestamp to Unix epoch seconds. No offset is applied to values without a time zone."""
    if isinstance(data_type, TimestampType):
        return f"(unix_micros({timestamp}) / 1e6)"
    return seconds_between(
        "TIMESTAMP_NTZ'1970-01-01 00:00:00'", f"CAST({timestamp} AS TIMESTAMP_NTZ)"
    )


def truncate_to_day(timestamp: Sql) -> Sql:
    """Truncate a timestamp to its date."""
    return f"CAST({timestamp} AS DATE)"


def truncate_to_week(timestamp: Sql) -> Sql:
    """Truncate a timestamp to the start of its week (Monday)."""
    return f"trunc({truncate_to_day(timestamp)}, 'WEEK')"


def format_year_month(timestamp: Sql) -> Sql:
    """Format a date or timestamp as ``yyyy-MM``."""
    return f"substring_index(CAST({truncate_to_day(timestamp)} AS STRING), '-', 2)"

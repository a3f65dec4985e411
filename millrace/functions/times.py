"""Conversions between timestamps, epoch values and strings."""

from __future__ import annotations

from datetime import datetime, timedelta

from millrace.functions.sql import epoch_micros, literal
from millrace.functions.text import matches

DATE_TIME = "yyyy-MM-dd HH:mm:ss"
ISO_INSTANT = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?(?:Z|[-+]\d\d(?::?\d\d)?)"

# Timestamps are representable from year 1 to year 9999.
_FIRST_MICROS = epoch_micros(datetime.min)
_LAST_MICROS = epoch_micros(datetime.max)

# Epoch unit -> (Spark conversion function, microseconds per unit).
_EPOCH_UNITS = {
    "days": ("date_from_unix_date", 86_400_000_000),
    "seconds": ("timestamp_seconds", 1_000_000),
    "millis": ("timestamp_millis", 1_000),
    "micros": ("timestamp_micros", 1),
}


def millis(value: datetime | timedelta) -> int:
    """Convert a datetime to epoch milliseconds, or a duration to milliseconds."""
    if isinstance(value, timedelta):
        return value // timedelta(milliseconds=1)
    return epoch_micros(value) // 1000


def from_epoch(value: str, unit: str) -> str:
    """Convert an epoch value to a timestamp (a date for ``days``); null outside years 1 to 9999."""
    function, micros = _EPOCH_UNITS[unit]
    in_range = (
        f"{value} >= {_FIRST_MICROS // micros} AND {value} <= {_LAST_MICROS // micros}"
    )
    return f"if({in_range}, {function}({value}), NULL)"


def parse_timestamp(text: str, pattern: str = DATE_TIME) -> str:
    """Parse a timestamp using a Spark datetime pattern, assuming UTC if it has no offset."""
    return _null_if_year_zero(text, f"try_to_timestamp({text}, {literal(pattern)})")


def parse_instant(text: str) -> str:
    """Parse an ISO 8601 timestamp that includes a UTC offset."""
    parsed = f"if({matches(text, ISO_INSTANT)}, try_cast({text} AS timestamp), NULL)"
    return _null_if_year_zero(text, parsed)


def _null_if_year_zero(text: str, parsed: str) -> str:
    return f"if(startswith({text}, '0000-'), NULL, {parsed})"


def format_time(epoch_ms: str, pattern: str = DATE_TIME, zone: str = "UTC") -> str:
    """Format epoch milliseconds as local time in the given time zone."""
    local_time = (
        f"from_utc_timestamp({from_epoch(epoch_ms, 'millis')}, {literal(zone)})"
    )
    return f"date_format({local_time}, {literal(pattern)})"


def now_millis(now: datetime | None = None) -> str:
    """Return ``now`` in epoch milliseconds, defaulting to the query's current timestamp."""
    return "unix_millis(current_timestamp())" if now is None else f"{millis(now)}L"

"""SQL expressions for time arithmetic in UTC, independent of the session time zone."""

from datetime import datetime, timedelta, timezone

# Durations in microseconds, the unit of ``unix_micros``.
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def timestamp_literal(dt: datetime) -> str:
    """Convert ``dt`` to a SQL timestamp literal. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return f"timestamp_micros({(aware_dt - _EPOCH) // timedelta(microseconds=1)}L)"


def time_bucket(timestamp: str, length: int) -> str:
    """Return the index of the epoch-aligned bucket of ``length`` microseconds that contains ``timestamp``."""
    micros = f"unix_micros({timestamp})"
    return f"(({micros} - pmod({micros}, {length}L)) DIV {length}L)"


def utc_date(timestamp: str) -> str:
    """Return the UTC calendar date of ``timestamp``."""
    return f"date_from_unix_date(int({time_bucket(timestamp, MICROS_PER_DAY)}))"


def utc_month(timestamp: str) -> str:
    """Return the UTC month of ``timestamp``, formatted as yyyy-MM."""
    return f"substring_index(string({utc_date(timestamp)}), '-', 2)"

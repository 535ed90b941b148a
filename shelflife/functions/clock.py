"""Date and time helpers. Timestamps are stored as UTC ``timestamp_ntz``, so the session time zone has no effect."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, rpad, substring, translate, trunc

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def run_time(as_of: datetime | date | None = None) -> datetime:
    """Return the timestamp shared by a whole run as a naive UTC datetime: ``as_of`` if given, otherwise now."""
    if as_of is None:
        as_of = datetime.now(UTC)
    if not isinstance(as_of, datetime):
        return datetime.combine(as_of, time.min)
    return as_of.astimezone(UTC).replace(tzinfo=None) if as_of.tzinfo else as_of


def run_timestamp(as_of: datetime | date | None = None) -> Column:
    """Return :func:`run_time` as a literal. Unlike ``current_timestamp()``, it is constant across actions."""
    return lit(run_time(as_of).isoformat(" ")).cast("timestamp_ntz")


def run_date(as_of: datetime | date | None = None) -> Column:
    """Return the UTC date of :func:`run_time` as a literal."""
    return lit(run_time(as_of).date().isoformat()).cast("date")


def start_of_day(day: Column) -> Column:
    """Return the timestamp at the start of ``day``."""
    return day.cast("timestamp_ntz")


def truncate_to_seconds(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to whole seconds. Avoids ``date_trunc``, which converts through the session time zone."""
    return run_timestamp(date.min) + _interval_since_origin(timestamp).cast(
        "long"
    ).cast("interval second")


def interval_to_seconds(interval: Column) -> Column:
    """Convert the interval between two timestamps to an exact decimal number of seconds."""
    return interval.cast("decimal(18,6)")


def to_micros(timestamp: Column) -> Column:
    """Convert ``timestamp`` to microseconds since a fixed origin, for exact arithmetic."""
    return (interval_to_seconds(_interval_since_origin(timestamp)) * 1_000_000).cast(
        "long"
    )


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format ``timestamp`` as an ISO 8601 string such as ``2026-02-01T00:05:09.000000+00:00``."""
    text = timestamp.cast("string")
    date_time = substring(text, 1, 19)
    fraction = substring(text, 21, 6)
    return concat(
        translate(date_time, " ", "T"), lit("."), rpad(fraction, 6, "0"), lit("+00:00")
    )


def parse_iso_date(text: Column) -> Column:
    """Parse the date from a UTC string in :func:`format_iso_timestamp` format, with optional fractional seconds."""
    return text.try_cast("date")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse a UTC string in :func:`format_iso_timestamp` format as a timestamp."""
    return text.try_cast("timestamp_ntz")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return trunc(timestamp.cast("date"), "month")


def _interval_since_origin(timestamp: Column) -> Column:
    """Return the interval since 0001-01-01. It is never negative, so truncating it rounds down."""
    return timestamp - run_timestamp(date.min)

"""Helpers for dates and timezone-naive UTC timestamps. Results are independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockyard.functions.columns import ColumnOrName, to_column

EPOCH = datetime(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000

_MICROSECOND_INTERVAL = "INTERVAL '0.000001' SECOND"


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def day(value: date) -> Column:
    """Return a date literal."""
    return F.expr(f"DATE '{value}'")


def timestamp_literal(value: datetime) -> Column:
    """Return a `timestamp_ntz` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value}'")


def as_micros(value: timedelta | datetime) -> int:
    """Convert a timedelta to microseconds, or a datetime to microseconds since the epoch."""
    duration = value - EPOCH if isinstance(value, datetime) else value
    return duration // timedelta(microseconds=1)


def to_micros(ts: ColumnOrName) -> Column:
    return F.call_function(
        "div", to_column(ts) - timestamp_literal(EPOCH), F.expr(_MICROSECOND_INTERVAL)
    )


def from_micros(micros: ColumnOrName) -> Column:
    return timestamp_literal(EPOCH) + F.expr(_MICROSECOND_INTERVAL) * to_column(micros)


def epoch_seconds(ts: ColumnOrName) -> Column:
    return to_micros(ts) / MICROS_PER_SECOND


def floor_to(value: ColumnOrName, unit: Column | int) -> Column:
    """Round `value` down to a multiple of `unit`."""
    return to_column(value) - F.pmod(value, unit)


def ceil_to(value: ColumnOrName, unit: Column | int) -> Column:
    """Round `value` up to a multiple of `unit`."""
    return to_column(value) + F.pmod(-to_column(value), unit)


def window_end(ts: ColumnOrName, duration: timedelta) -> Column:
    """Return the end of the epoch-aligned tumbling window containing `ts` (start inclusive, end exclusive)."""
    return from_micros(
        floor_to(to_micros(ts), as_micros(duration)) + as_micros(duration)
    )

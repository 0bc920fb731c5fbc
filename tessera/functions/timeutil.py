"""Time helpers shared by the jobs (all times are UTC)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def utc(text: str) -> datetime:
    """Parse an ISO-8601 instant ('2026-02-15T00:00:00Z') as an aware UTC datetime."""
    value = datetime.fromisoformat(text.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def to_micros(instant: str | datetime) -> int:
    """Microseconds since the epoch of an instant given as text or datetime."""
    value = utc(instant) if isinstance(instant, str) else instant
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def ts_lit(instant: str | datetime) -> Column:
    """A TIMESTAMP literal for an instant."""
    return F.timestamp_micros(F.lit(to_micros(instant)))


def floor_div(col: Column, divisor: int) -> Column:
    """Integer division rounding toward negative infinity."""
    return F.floor(col / F.lit(divisor)).cast("bigint")

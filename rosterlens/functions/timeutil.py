"""Reference instants for recency and ageing, always in UTC."""

from __future__ import annotations

from datetime import date, datetime, timezone

DEFAULT_AS_OF = "2026-12-31 12:00:00"
DEFAULT_NOW = "2027-01-01 00:00:00"


def to_utc(instant) -> datetime:
    """A timezone-aware UTC datetime from a datetime or 'YYYY-MM-DD[ HH:MM:SS]' text."""
    if isinstance(instant, datetime):
        return instant if instant.tzinfo else instant.replace(tzinfo=timezone.utc)
    if isinstance(instant, date):
        return datetime(instant.year, instant.month, instant.day, tzinfo=timezone.utc)
    text = str(instant).strip().replace("T", " ")
    if text.endswith("Z"):
        text = text[:-1]
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else ("%Y-%m-%d %H:%M:%S" if " " in text else "%Y-%m-%d")
    return datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)


def epoch_seconds(instant) -> float:
    return to_utc(instant).timestamp()


def utc_date(instant) -> date:
    return to_utc(instant).date()


def naive_utc(instant) -> datetime:
    """The UTC wall-clock value without a zone."""
    return to_utc(instant).replace(tzinfo=None)


def instant(value) -> datetime:
    """A timezone-aware UTC datetime; as a Spark literal it is the same instant in any session zone."""
    return to_utc(value)

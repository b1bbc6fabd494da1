"""Time literals and period rules. Timestamps are wall-clock values without a
time zone, so literals are built from text and never pass through the
session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length of a report period in days: a week is 7 days, a year 365, anything else 30.
PERIOD_DAYS = {"week": 7, "year": 365}
DEFAULT_PERIOD_DAYS = 30


def period_days(period: str | None) -> int:
    return PERIOD_DAYS.get(period or "", DEFAULT_PERIOD_DAYS)


def as_datetime(value: datetime | date | str) -> datetime:
    if isinstance(value, datetime):
        return value
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    return datetime.fromisoformat(value)


def ntz(value: datetime | date | str) -> Column:
    """A TIMESTAMP_NTZ literal."""
    return F.lit(as_datetime(value).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def day(value: datetime | date | str) -> Column:
    """A DATE literal."""
    d = as_datetime(value).date()
    return F.lit(d.isoformat()).cast("date")


def days_before(as_of: datetime | str, days: int) -> datetime:
    return as_datetime(as_of) - timedelta(days=days)


def midnight_days_before(as_of: datetime | str, days: int) -> datetime:
    d = as_datetime(as_of).date() - timedelta(days=days)
    return datetime(d.year, d.month, d.day)

"""UTC date and time helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3600) * 3600)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the date of the Monday that starts the UTC week containing ``timestamp``."""
    return F.trunc(utc_date(timestamp), "week")


def utc_midnight(day: date, days_later: int = 0) -> Column:
    """Return midnight UTC on ``day`` plus ``days_later`` as a literal, which allows predicate pushdown."""
    return F.lit(datetime.combine(day + timedelta(days_later), time(), UTC))

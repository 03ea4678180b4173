"""Helpers for yyyyMMdd integer dates and epoch-millisecond timestamps.

Dates are UTC. All calculations use integer arithmetic, so the session time zone has no effect and
out-of-range device timestamps never raise an error.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

DAY_MS = 86_400_000
HOUR_MS = 3_600_000

# Lookback window for scores and dictionaries, including the business day.
WINDOW_DAYS = 180


def to_date(day: int) -> date:
    """Convert a yyyyMMdd integer to a date, raising ``ValueError`` if it is invalid."""
    return date(day // 10_000, day // 100 % 100, day % 100)


def add_days(day: int, days: int) -> int:
    """Add ``days`` calendar days to a yyyyMMdd date."""
    return int((to_date(day) + timedelta(days)).strftime("%Y%m%d"))


def trailing_days(day: int, days: int = WINDOW_DAYS) -> list[int]:
    """Return the ``days`` calendar days up to and including ``day``, oldest first."""
    return [add_days(day, offset) for offset in range(1 - days, 1)]


def end_of_day_ms(day: int) -> int:
    """Return the exclusive end of ``day`` (the next midnight) in epoch milliseconds."""
    return ((to_date(day) - date(1970, 1, 1)).days + 1) * DAY_MS


def is_in_partitions(days: Iterable[int]) -> Column:
    """Build a partition filter matching rows whose ``pt`` is in ``days``."""
    in_list = ", ".join(f"{day:d}" for day in sorted(days))
    return expr(f"pt IN ({in_list})" if in_list else "false")


def epoch_day(day_col: str) -> Column:
    """Convert a yyyyMMdd column to days since 1970-01-01."""
    return expr(
        f"unix_date(make_date({day_col} div 10000, {day_col} div 100 % 100, {day_col} % 100))"
    )


def time_bucket(ts_col: str, width_ms: int) -> Column:
    """Return the index of the ``width_ms`` bucket containing the timestamp in ``ts_col``."""
    return expr(f"{ts_col} div {width_ms} - if({ts_col} % {width_ms} < 0, 1, 0)")

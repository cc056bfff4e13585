"""Arithmetic on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

import time

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US


def seconds_to_us(seconds: float) -> int:
    return round(seconds * SECOND_US)


def wall_clock_us() -> int:
    return time.time_ns() // 1000


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def floor_to(value: Column | str, interval: int) -> Column:
    """Round ``value`` down to a multiple of ``interval``. Negative values round toward negative infinity."""
    return as_column(value) - F.pmod(value, F.lit(interval))


def ceil_to(value: Column | str, interval: int) -> Column:
    """Round ``value`` up to a multiple of ``interval``."""
    return floor_to(as_column(value) + (interval - 1), interval)


def explode_periods(start: Column | str, end: Column | str, interval: int) -> Column:
    """Generate a row with the start of each period of length ``interval`` that overlaps ``[start, end]``."""
    return F.explode(
        F.sequence(floor_to(start, interval), floor_to(end, interval), F.lit(interval))
    )


def explode_ticks(start: Column, end: Column, interval: int) -> Column:
    """Generate a row for each multiple of ``interval`` in ``[start, end]``. May produce no rows."""
    first_tick = ceil_to(start, interval)
    return F.explode(
        F.when(first_tick <= end, F.sequence(first_tick, end, F.lit(interval)))
    )


def seconds_between(start_us: Column | str, end_us: Column | str) -> Column:
    return (as_column(end_us) - as_column(start_us)) / float(SECOND_US)


def utc_date(time_us: Column | str) -> Column:
    return F.date_from_unix_date(
        F.call_function("div", floor_to(time_us, DAY_US), F.lit(DAY_US)).cast("int")
    )

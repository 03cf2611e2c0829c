"""Date arithmetic that never depends on the session or machine time zone.

Trade dates are calendar dates in Asia/Shanghai, which has kept UTC+8 without
daylight saving throughout the stored history, so the conversion is a fixed
offset done in integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHANGHAI_OFFSET_MS = 8 * 3600 * 1000
MS_PER_DAY = 86_400_000
# Instants whose date at UTC+8 lies in the years 1 to 9999.
FIRST_MS, LAST_MS = -62_135_625_600_000, 253_402_271_999_999
MICROS_PER_DAY = 86_400_000_000
SHANGHAI_OFFSET_MICROS = 8 * 3600 * 1_000_000


def trade_date_from_epoch_ms(epoch_ms: Column) -> Column:
    """Calendar date at UTC+8 of an instant given in epoch milliseconds; null outside the years 1 to 9999."""
    inside = epoch_ms.between(FIRST_MS, LAST_MS)
    days = F.floor((F.when(inside, epoch_ms) + F.lit(SHANGHAI_OFFSET_MS)) / F.lit(MS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def shanghai_date(ts: Column) -> Column:
    """Calendar date at UTC+8 of a timestamp instant."""
    days = F.floor((F.unix_micros(ts) + F.lit(SHANGHAI_OFFSET_MICROS)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def day_number(date: Column) -> Column:
    """Days since 1970-01-01: an integer key for calendar-day RANGE frames."""
    return F.unix_date(date)


def lit_date(value: str) -> Column:
    return F.to_date(F.lit(value))

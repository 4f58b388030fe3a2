"""Business-calendar keys in the stores' local time (Tokyo, UTC+9, no daylight saving).

All arithmetic is done on epoch microseconds, so no value depends on the Spark
session time zone: the instant is shifted by the fixed offset and cut into days
with ``date_from_unix_date``. Formatting a ``date`` (not a timestamp) is
zone-free as well.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokyo has kept UTC+9 all year since 1951.
BUSINESS_UTC_OFFSET_HOURS = 9
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def business_date(ts: Column | str, offset_hours: int = BUSINESS_UTC_OFFSET_HOURS) -> Column:
    """Calendar date of an instant in the business zone, as a ``date``."""
    shifted = F.unix_micros(_col(ts)) + F.lit(offset_hours * _MICROS_PER_HOUR)
    return F.date_from_unix_date(F.floor(shifted / F.lit(float(_MICROS_PER_DAY))).cast("int"))


def ym_of(ts: Column | str, offset_hours: int = BUSINESS_UTC_OFFSET_HOURS) -> Column:
    """``YYYYMM`` of the business date of an instant."""
    return F.date_format(business_date(ts, offset_hours), "yyyyMM")


def ymd_of(ts: Column | str, offset_hours: int = BUSINESS_UTC_OFFSET_HOURS) -> Column:
    """``YYYYMMDD`` of the business date of an instant."""
    return F.date_format(business_date(ts, offset_hours), "yyyyMMdd")


def period_keys(ts: Column | str, offset_hours: int = BUSINESS_UTC_OFFSET_HOURS) -> dict[str, Column]:
    """``{"ym": ..., "ymd": ...}`` for ``DataFrame.withColumns``."""
    return {"ym": ym_of(ts, offset_hours), "ymd": ymd_of(ts, offset_hours)}


def previous_business_date(now: Column | str, offset_hours: int = BUSINESS_UTC_OFFSET_HOURS) -> Column:
    """The default business date a load started at ``now`` should load: yesterday, locally.

    A run at 01:00 Tokyo on the 17th (16:00 UTC on the 16th) loads the 16th.
    """
    return F.date_sub(business_date(now, offset_hours), 1)

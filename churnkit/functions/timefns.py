"""Time arithmetic that does not depend on the session time zone.

Instants are handled as micro-seconds since the Unix epoch (``unix_micros``),
so a day is always 24 hours and daylight-saving changes of the session zone
never shift a horizon.  Calendar fields are read from the UTC date, derived by
integer division of the micro-seconds, which is also zone-free.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US


def days_us(days: float) -> int:
    """Length of ``days`` days of 24 hours, in micro-seconds."""
    return int(round(days * DAY_US))


def micros(ts: Column | str) -> Column:
    """Micro-seconds since the epoch of an instant (``timestamp``) column."""
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def from_micros(us: Column | str) -> Column:
    """Instant (``timestamp``) from micro-seconds since the epoch."""
    return F.timestamp_micros(F.col(us) if isinstance(us, str) else us)


def _floor_div(x: Column, d: int) -> Column:
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("long")


def utc_date(us: Column | str) -> Column:
    """UTC calendar date of micro-seconds since the epoch."""
    c = F.col(us) if isinstance(us, str) else us
    return F.date_from_unix_date(_floor_div(c, DAY_US).cast("int"))


def utc_month(us: Column | str) -> Column:
    """UTC calendar month, 1-12, as ``bigint``."""
    return F.month(utc_date(us)).cast("long")


def utc_year_month(us: Column | str) -> Column:
    """UTC calendar month as the string 'YYYY-MM'."""
    return F.date_format(utc_date(us), "yyyy-MM")


def month_diff(later_us: Column | str, earlier_us: Column | str) -> Column:
    """Month boundaries crossed between two UTC dates (31 Jan to 1 Feb is 1)."""
    a, b = utc_date(later_us), utc_date(earlier_us)
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("long")


def to_utc_ntz(ts: Column | str) -> Column:
    """UTC wall-clock time of an instant, as a zone-less ``timestamp_ntz``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))

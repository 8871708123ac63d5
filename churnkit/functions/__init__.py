"""Column functions (time arithmetic in UTC micro-seconds, calendar fields)."""

from churnkit.functions.timefns import (
    DAY_US,
    HOUR_US,
    days_us,
    from_micros,
    micros,
    month_diff,
    to_utc_ntz,
    utc_date,
    utc_month,
    utc_year_month,
)

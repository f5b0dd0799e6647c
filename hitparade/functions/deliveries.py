"""Delivery schedule for hourly counts: expected arrival time and late-arrival threshold."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offsets from hour_ts, in minutes, of the scheduled run and of its last retry.
SCHEDULE_DELAY_MINUTES = 90
LAST_RETRY_MINUTES = 120


def arrived_within(minutes: Column | int, arrival_col: str = "arrived_at") -> Column:
    """Return whether ``arrival_col`` is at most ``minutes`` minutes after ``hour_ts``."""
    return F.col(arrival_col) <= F.col("hour_ts") + F.make_dt_interval(
        mins=F.lit(minutes)
    )


def is_late() -> Column:
    """Return whether a row arrived after the last retry for its hour."""
    return ~arrived_within(LAST_RETRY_MINUTES)

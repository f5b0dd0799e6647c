"""Date and time arithmetic on timezone-naive timestamps (``timestamp_ntz``).

``date_trunc``, ``date_format`` and ``timestampdiff`` convert their input through the session time
zone, which shifts hours that fall in a daylight saving gap. These expressions avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitparade.layout import Grain

EPOCH = datetime(1970, 1, 1)


def timestamp_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def hours(num_hours: Column | int) -> Column:
    """Return an interval of ``num_hours`` hours."""
    return F.make_dt_interval(hours=F.lit(num_hours))


def view_date(hour_col: Column | str = "hour_ts") -> Column:
    """Return the date of an hourly timestamp, aliased as ``view_date``."""
    return F.to_date(hour_col).alias("view_date")


def timestamp_at_hour(date_col: Column | str, hour_of_day: Column | int) -> Column:
    """Build a timestamp from a date and an hour of the day (0 to 23)."""
    return F.to_date(date_col).cast("timestamp_ntz") + hours(hour_of_day)


def to_epoch_hour(hour_col: Column | str = "hour_ts") -> Column:
    """Return whole hours since the Unix epoch, so that consecutive hours differ by one."""
    return F.unix_date(F.to_date(hour_col)) * 24 + F.hour(hour_col)


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Convert hours since the Unix epoch to a timestamp. Inverse of ``to_epoch_hour``."""
    return timestamp_literal(EPOCH) + hours(epoch_hour)


def period_start(grain: Grain, hour_col: str = "hour_ts") -> Column:
    """Truncate an hour-aligned timestamp to the start of its period, aliased as ``period_start``."""
    start = (
        F.col(hour_col)
        if grain is Grain.HOUR
        else F.to_date(hour_col).cast("timestamp_ntz")
    )
    return start.alias("period_start")


def period_hours() -> Column:
    """Return an array of all hours in the period given by the ``grain`` and ``period_start`` columns."""
    first_hour = F.col("period_start")
    last_hour = F.when(
        F.col("grain") == Grain.DAY.value, first_hour + hours(23)
    ).otherwise(first_hour)
    return F.sequence(first_hour, last_hour, hours(1))


def calendar_periods(date_col: str, *grains: str) -> Column:
    """Explode a date into one (``grain``, ``period_start``) row per grain: day, month or year."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            (F.col(date_col) if grain == "day" else F.trunc(date_col, grain)).alias(
                "period_start"
            ),
        )
        for grain in grains
    ]
    return F.inline(F.array(*periods))

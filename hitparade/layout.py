"""Reporting periods and the storage layout of their input files and reports.

Timestamps are timezone-naive: the hour in a file name is never converted between time zones.
``hitparade.functions.paths`` provides the same paths as column expressions.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from datetime import datetime, timedelta
from enum import Enum
from itertools import groupby

SUCCESS_MARKER = "_SUCCESS"
# A provisional report has no success marker, so its rank cutoff is stored in this file.
CUTOFF_FILE = "_CUT"

# Hourly file paths are YYYY/YYYY-MM/pageviews-YYYYMMDD-HH0000.gz. Group 3 captures YYYYMMDD-HH.
SOURCE_PATTERN = (
    r"(?!0000)([0-9]{4})/\1-([0-9]{2})/pageviews-(\1\2[0-9]{2}-[0-9]{2})0000\.gz"
)
SOURCE_GLOB = "????/????-??/pageviews-????????-??0000.gz"


class Grain(Enum):
    """The granularity of a reporting period.

    Each grain has its own root directory, so publishing a daily report never affects hourly reports.
    """

    HOUR = "hour"
    DAY = "day"

    @property
    def hour_count(self) -> int:
        return 1 if self is Grain.HOUR else 24

    @property
    def root(self) -> str:
        return "hourly/format=csv" if self is Grain.HOUR else "daily/format=csv"

    @property
    def folder_levels(self) -> tuple[str, ...]:
        return (
            ("year", "month", "day", "hour")
            if self is Grain.HOUR
            else ("year", "month", "day")
        )

    def start_of(self, timestamp: datetime) -> datetime:
        """Truncate ``timestamp`` to the start of its period."""
        hour = timestamp.hour if self is Grain.HOUR else 0
        return datetime(timestamp.year, timestamp.month, timestamp.day, hour)

    def periods(self, start: datetime, end: datetime) -> list[datetime]:
        """Return the periods overlapping ``[start, end)``. An empty or reversed range has none."""
        if start >= end:
            return []
        first_period = self.start_of(start)
        duration = timedelta(hours=self.hour_count)
        num_full_periods, remainder = divmod(end - first_period, duration)
        return [
            first_period + duration * index
            for index in range(num_full_periods + bool(remainder))
        ]

    def periods_spanning(self, hours: Collection[datetime]) -> list[datetime]:
        """Return the periods from the earliest to the latest of ``hours``, inclusive."""
        return (
            self.periods(min(hours), max(hours) + timedelta(seconds=1)) if hours else []
        )

    def hours_of(self, period: datetime) -> list[datetime]:
        return [period + timedelta(hours=offset) for offset in range(self.hour_count)]

    def report_folder(self, period: datetime) -> str:
        """Return the period's report directory, relative to the output root."""
        values = (f"{period.year:04d}", f"{period:%m}", f"{period:%d}", f"{period:%H}")
        partition_dirs = (
            f"{key}={value}" for key, value in zip(self.folder_levels, values)
        )
        return "/".join([self.root, *partition_dirs])


def source_name(hour: datetime) -> str:
    """Return the path of an hourly count file, relative to the source root."""
    year = f"{hour.year:04d}"
    return f"{year}/{year}-{hour:%m}/pageviews-{year}{hour:%m%d-%H}0000.gz"


def source_hour(path: str) -> datetime | None:
    """Parse the hour from a relative path. Return None if it is not a valid hourly file path."""
    match = re.fullmatch(SOURCE_PATTERN, path)
    try:
        return datetime.strptime(match[3], "%Y%m%d-%H") if match else None
    except ValueError:
        return None


def format_hour_ranges(hours: Collection[datetime]) -> str:
    """Format hours for display, collapsing consecutive hours into ``first to last`` ranges."""
    groups = groupby(
        enumerate(sorted(hours)), lambda pair: pair[1] - timedelta(hours=pair[0])
    )
    label_groups = [
        [hour.isoformat(timespec="hours") for _, hour in group] for _, group in groups
    ]
    return ", ".join(
        labels[0] if len(labels) == 1 else f"{labels[0]} to {labels[-1]}"
        for labels in label_groups
    )

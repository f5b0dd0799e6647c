"""Read hourly count files from an archive table with one row per line."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.layout import source_name
from hitparade.sinks.landing import restore_landing
from hitparade.sources.landing import Landing, select_hourly_files


class ArchivedLanding:
    """Archive-backed ``Landing.hours`` and ``Landing.read``. Files are restored only when read."""

    def __init__(self, file_lines_df: DataFrame, literal_quotes: bool = False):
        self._file_lines = file_lines_df
        self.literal_quotes = literal_quotes

    def hours(
        self, candidate_hours: Iterable[datetime] | None = None
    ) -> list[datetime]:
        lines_df = (
            self._file_lines
            if candidate_hours is None
            else self._lines_of(candidate_hours)
        )
        return sorted(row.hour_ts for row in select_hourly_files(lines_df).collect())

    def read(self, hours: Iterable[datetime]) -> DataFrame:
        hours = list(hours)
        root = restore_landing(self._lines_of(hours))
        return Landing(self._file_lines.sparkSession, root, self.literal_quotes).read(
            hours
        )

    def _lines_of(self, hours: Iterable[datetime]) -> DataFrame:
        return self._file_lines.filter(
            F.col("file_path").isin([source_name(h) for h in hours])
        )

"""Recurring jobs defined by a single analyst-supplied SQL query."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade import schemas, settings
from hitparade.functions import clock
from hitparade.layout import SUCCESS_MARKER, Grain, format_hour_ranges
from hitparade.operators.calendar import list_distinct_hours, in_hours, split_by_period
from hitparade.operators.joins import fits_broadcast
from hitparade.operators.pages import (
    exclude_blocklisted,
    exclude_blocklisted_totals,
    sum_unblocked_views,
)
from hitparade.plans.publish import RunSummary, TimeLike
from hitparade.storage import StorageDirectory, parallel_map, materialize

log = logging.getLogger(__name__)


class SqlJob:
    """Runs a SQL query per hour or day and publishes each result as Parquet.

    The query needs no date filter. It can reference ``blocked_pages`` and the period-scoped views
    ``raw_counts``, ``cleaned_counts`` and ``page_totals``. The constructor raises
    ``InvalidSetting`` if the statement is not a valid query or its result cannot be written.

    Each period is written to ``<out_root>/<name>/<grain>/YYYY-MM-DD[THH]``. Periods with a
    success marker are considered complete and are skipped unless ``force`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        statement: str,
        out_root: str,
        grain: Grain | str = Grain.DAY,
        force: bool | str = False,
    ):
        if not re.fullmatch("[A-Za-z0-9][A-Za-z0-9_-]*", name):
            raise settings.InvalidSetting(
                f"not a job name of letters, digits, _ and -: {name!r}"
            )
        self.spark = spark
        self.statement = statement.strip().rstrip(";")
        self.grain = settings.parse_grain(grain)
        self.force = settings.parse_flag(force)
        self._out = StorageDirectory(spark, f"{out_root}/{name}/{self.grain.value}")
        counts, blocklist = (
            spark.createDataFrame([], schema).limit(0)
            for schema in (schemas.DELIVERED_COUNTS_SCHEMA, schemas.BLOCKLIST_SCHEMA)
        )
        self._count_columns = counts.columns
        try:
            self._schema = materialize(
                self._query(counts, counts, blocklist), "dry-run"
            ).schema
        except AnalysisException as error:
            raise settings.InvalidSetting(f"not a usable query: {error}") from error

    def run(
        self,
        counts: DataFrame,
        blocklist: DataFrame,
        time_range: Sequence[TimeLike] | None = None,
    ) -> RunSummary:
        """Publish each period in ``time_range`` (end exclusive), or in the full range of ``counts``.

        Periods with a missing input hour are reported as incomplete and are not published.
        """
        if time_range:
            periods = self.grain.periods(*map(settings.parse_time, time_range))
        else:
            periods = self.grain.periods_spanning(list_distinct_hours(counts))
        marker_paths = [
            f"{self._folder(period)}/{SUCCESS_MARKER}" for period in periods
        ]
        marker_exists = (
            [] if self.force else parallel_map(self._out.exists, marker_paths)
        )
        skipped = [
            period for period, is_complete in zip(periods, marker_exists) if is_complete
        ]
        required_hours = {
            hour for p in set(periods) - set(skipped) for hour in self.grain.hours_of(p)
        }
        missing_hours = sorted(
            required_hours.difference(
                list_distinct_hours(in_hours(counts, required_hours))
            )
        )
        incomplete = set(map(self.grain.start_of, missing_hours))
        ready = sorted(set(periods) - incomplete.union(skipped))
        if missing_hours:
            log.warning("no input for %s", format_hour_ranges(missing_hours))

        input_df = in_hours(
            counts, [hour for period in ready for hour in self.grain.hours_of(period)]
        )
        input_df = input_df.select(self._count_columns)
        broadcast_df = (
            F.broadcast(blocklist) if ready and fits_broadcast(blocklist) else None
        )
        results = {}
        for period, df in split_by_period(
            input_df, clock.period_start(self.grain), ready
        ).items():
            cleaned = (
                exclude_blocklisted_totals(df, broadcast_df)
                if broadcast_df
                else exclude_blocklisted(df, blocklist)
            )
            results[period] = self._query(df, cleaned, blocklist)

        def publish_period(period: datetime) -> None:
            results[period].write.parquet(
                self._out.path(self._folder(period)), mode="overwrite"
            )
            self._out.write_text(f"{self._folder(period)}/{SUCCESS_MARKER}")

        parallel_map(publish_period, ready)
        return RunSummary(ready, skipped, sorted(incomplete), missing_hours)

    def read(self, periods: Iterable[datetime]) -> DataFrame:
        """Read the published results for ``periods``, with a leading ``period_start`` column."""
        paths = [self._out.path(self._folder(period)) for period in periods]
        dir_name = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2))
        period_start = dir_name.cast("timestamp_ntz").alias("period_start")
        return (
            self.spark.read.schema(self._schema)
            .parquet(*paths)
            .select(period_start, "*")
        )

    def _folder(self, period: datetime) -> str:
        return (
            f"{period.date()}T{period:%H}"
            if self.grain is Grain.HOUR
            else str(period.date())
        )

    def _query(
        self, counts: DataFrame, cleaned: DataFrame, blocklist: DataFrame
    ) -> DataFrame:
        """Register the temp views and build the query.

        The views are resolved eagerly, so replacing them later does not affect the result.
        """
        views = {
            "blocked_pages": blocklist,
            "raw_counts": counts,
            "cleaned_counts": cleaned,
            "page_totals": sum_unblocked_views(counts, blocklist),
        }
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        # Parentheses restrict the statement to a query. Commands such as DROP would run eagerly.
        return self.spark.sql(f"(\n{self.statement}\n)")

"""Keep stored hourly, daily, monthly and yearly rankings in sync with the lake."""

from __future__ import annotations

import calendar
from collections.abc import Collection, Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade import schemas
from hitparade.functions import clock
from hitparade.operators.calendar import (
    list_distinct_hours,
    in_hours,
    expand_to_hour_and_day,
)
from hitparade.operators.pages import (
    InputStats,
    preaggregate_if_skewed,
    sum_views,
    collect_input_stats,
    repartition_unblocked_by_page,
)
from hitparade.operators.ranking import top_k_with_ties
from hitparade.plans.lake import CountLake
from hitparade.settings import DEFAULT_TOP_RANK
from hitparade.sinks.tables import PartitionedTable
from hitparade.sources.landing import Landing
from hitparade.storage import StorageDirectory

PERIOD_KEYS = ["grain", "period_start"]


class RankedLake:
    """A ``CountLake`` with each domain's top pages for every hour, day, month and year in it.

    When an hour changes, only that hour and its day, month and year are reranked. Months and years
    are computed from stored untruncated monthly totals, so only the affected month of the lake is
    scanned.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        blocklist: DataFrame,
        k: int = DEFAULT_TOP_RANK,
    ):
        self._blocklist = blocklist
        self._k = k
        self._folder = StorageDirectory(spark, root)
        self._lake = CountLake(spark, root)
        totals_schema = f"{schemas.BLOCKLIST_SCHEMA}, count_views BIGINT, month DATE"
        self._months = PartitionedTable(
            spark, f"{root}/monthly_totals", totals_schema, ["month"]
        )
        ranking_schema = f"period_start TIMESTAMP_NTZ, {schemas.REPORT_SCHEMA}, grain STRING, day DATE, hour INT"
        partition_cols = ["grain", "day", "hour"]
        self._rankings = PartitionedTable(
            spark, f"{root}/rankings", ranking_schema, partition_cols
        )

    def store_archive(self, counts: DataFrame) -> None:
        """Initialize the lake and all its rankings from a typed archive."""
        stats = collect_input_stats(counts)
        self._lake.store_archive(counts, stats)
        self._rank(list_distinct_hours(stats.hours), counts, stats)
        self._folder.write_text("_PENDING")

    def restate(
        self, landing: Landing, hours: Iterable[datetime] | None = None
    ) -> list[datetime]:
        """Load the files for ``hours`` (default: all), rerank affected periods and return the hours.

        The hours are recorded as pending before the lake is modified, so the next run ranks them
        if this one is interrupted. The first run on a lake without rankings ranks the entire lake.
        """
        hours = landing.hours() if hours is None else sorted(hours)
        if self._folder.exists("_PENDING"):
            unranked = map(
                datetime.fromisoformat, self._folder.read_text("_PENDING").split()
            )
        else:
            unranked = list_distinct_hours(self._lake.read())
        pending = sorted({*hours, *unranked})
        self._folder.write_text("_PENDING", "\n".join(map(datetime.isoformat, pending)))
        self._lake.load(landing, hours)
        days = [
            month.replace(day=day + 1)
            for month in {hour.date().replace(day=1) for hour in pending}
            for day in range(calendar.monthrange(month.year, month.month)[1])
        ]
        self._rank(pending, self._lake.read_days(days))
        self._folder.write_text("_PENDING")
        return hours

    def rankings(self, hours: Iterable[datetime] | None = None) -> DataFrame:
        """Read the stored rankings for the periods containing ``hours`` (default: all periods)."""
        stored = (
            self._rankings.read()
            if hours is None
            else self._rankings.read(_get_affected_periods(hours))
        )
        return stored.select(*PERIOD_KEYS, *schemas.REPORT_FIELDS)

    def _rank(
        self,
        hours: Collection[datetime],
        counts: DataFrame,
        stats: InputStats | None = None,
    ) -> None:
        """Overwrite the rankings affected by ``hours``, given ``counts`` for exactly their months.

        ``stats`` holds precomputed input statistics for the affected days, if available.
        """
        periods = _get_affected_periods(hours)
        month = F.trunc(clock.view_date(), "month").alias("month")
        months = [(day,) for grain, day, _ in periods if grain == "month"]
        self._months.replace(sum_views(counts, month), months)

        all_months = [
            (day.replace(month=n),) for (day,) in months for n in range(1, 13)
        ]
        monthly_totals = self._months.read(all_months)
        month_and_year_counts = (
            self._unblocked(monthly_totals, monthly_totals.count())
            .select("*", clock.calendar_periods("month", "month", "year"))
            .filter(
                (F.col("grain") == "year")
                | F.col("month").isin([day for (day,) in months])
            )
            .withColumn("period_start", F.col("period_start").cast("timestamp_ntz"))
        )
        day_hours = {hour.replace(hour=n) for hour in hours for n in range(24)}
        is_affected = F.col("hour_ts").isin(
            [clock.timestamp_literal(hour) for hour in hours]
        )
        affected_day_counts = in_hours(counts, day_hours)
        stats = stats or collect_input_stats(affected_day_counts)
        hourly_counts = preaggregate_if_skewed(
            affected_day_counts, lambda df: sum_views(df, "hour_ts"), stats
        )
        hour_and_day_counts = expand_to_hour_and_day(
            self._unblocked(hourly_counts, stats.row_count)
        )
        hour_and_day_counts = hour_and_day_counts.filter(
            (F.col("grain") == "day") | is_affected
        )

        ranked = self._top_pages(hour_and_day_counts).unionByName(
            self._top_pages(month_and_year_counts)
        )
        partition_cols = {
            "day": F.to_date("period_start"),
            "hour": F.hour("period_start"),
        }
        self._rankings.replace(ranked.withColumns(partition_cols), periods)

    def _unblocked(self, df: DataFrame, row_count: int) -> DataFrame:
        """Exclude blocklisted pages and repartition by page.

        This runs before rows are replicated per grain, so the aggregation needs no further shuffle.
        """
        return repartition_unblocked_by_page(df, self._blocklist, row_count)

    def _top_pages(self, df: DataFrame) -> DataFrame:
        return top_k_with_ties(
            sum_views(df, *PERIOD_KEYS), [*PERIOD_KEYS, "domain_code"], self._k
        )


def _get_affected_periods(hours: Iterable[datetime]) -> set[tuple]:
    """Return (grain, start date, start hour) for each period containing any of ``hours``."""
    return {
        period
        for hour in hours
        for period in (
            ("hour", hour.date(), hour.hour),
            ("day", hour.date(), 0),
            ("month", hour.date().replace(day=1), 0),
            ("year", hour.date().replace(month=1, day=1), 0),
        )
    }

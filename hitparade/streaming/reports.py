"""Streaming page rankings: hourly reports, running daily leaderboards and final daily reports."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade import schemas
from hitparade.functions.clock import period_start, view_date
from hitparade.layout import Grain
from hitparade.operators.calendar import list_distinct_dates
from hitparade.operators.pages import sum_views_range_partitioned, collect_input_stats
from hitparade.plans.publish import Publisher
from hitparade.plans.top_pages import top_pages
from hitparade.settings import DEFAULT_TOP_RANK, Cut
from hitparade.sinks.reports import mark_finished, write_reports
from hitparade.sinks.tables import PartitionedTable, UpsertTable
from hitparade.sources.landing import Landing
from hitparade.sources.reports import list_completed_periods, read_reports
from hitparade.streaming.batch_log import BatchLog
from hitparade.streaming.job import StreamJob

_PAGE_TOTALS_SCHEMA = "domain_code STRING, page_title STRING, count_views BIGINT"


class HourlyReportJob(StreamJob):
    """Publishes each hourly report when its source file arrives. Consumes ``landing.stream``.

    The stream only identifies the hours to read, so each file is decompressed once and an empty
    file still produces an empty report. The only state per hour is its success marker.
    """

    def __init__(self, publisher: Publisher, landing: Landing):
        if publisher.grain is not Grain.HOUR:
            raise ValueError(
                "a file holds an hour, so only hourly reports can follow it"
            )
        super().__init__(publisher.spark, publisher.out_root)
        self._publisher = publisher
        self._landing = landing

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        hours = [file.hour_ts for file in batch_df.collect()]
        self._publisher.publish(
            hours, lambda requested_hours: hours, self._landing.read
        )

    def result(self) -> DataFrame:
        return self._publisher.read()


class DailyLeaderboard(StreamJob):
    """Maintains the top pages per day, updating past days when late rows arrive.

    Totals are stored for all pages, so an unranked page can re-enter with its full view count.
    They are merged to one row per day and page, so state does not grow with the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        blocklist: DataFrame,
        k: int = DEFAULT_TOP_RANK,
    ):
        super().__init__(spark, root)
        self._blocklist = blocklist
        self._k = k
        self._sums = UpsertTable(
            spark,
            f"{root}/page_sums",
            f"view_date DATE, {_PAGE_TOTALS_SCHEMA}",
            lambda df: sum_views_range_partitioned(df, "view_date"),
            in_ranges=True,
        )
        self._board = PartitionedTable(
            spark,
            f"{root}/leaderboard",
            f"view_date DATE, {schemas.REPORT_SCHEMA}",
            ["view_date"],
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_dates = list_distinct_dates(batch_df)
        self._sums.upsert(
            batch_df.select(view_date(), *schemas.PAGE_KEYS, "count_views"),
            batch_dates,
            batch_id,
        )
        ranking_df = top_pages(
            self._sums.read(batch_dates), self._blocklist, "view_date", k=self._k
        )
        self._board.replace(ranking_df, [(day,) for day in batch_dates])

    def result(self) -> DataFrame:
        return self._board.read()


class DayClose(StreamJob):
    """Publishes each daily report once, from the rows received by the time the day closes.

    A day closes when its last missing hour arrives. Later rows for that day are written to
    ``after_close``. The stream must be ordered by ``arrived_at``, with equal timestamps in the
    same batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        blocklist: DataFrame,
        k: int = DEFAULT_TOP_RANK,
    ):
        super().__init__(spark, root)
        self._blocklist = blocklist
        self._k = k
        self._arrivals = PartitionedTable(
            spark,
            f"{root}/first_arrivals",
            "hour_ts TIMESTAMP_NTZ, arrived_at TIMESTAMP_NTZ, month DATE",
            ["month"],
        )
        self._sums = BatchLog(spark, f"{root}/page_sums", _PAGE_TOTALS_SCHEMA)
        self._after_close = BatchLog(
            spark, f"{root}/after_close", schemas.DELIVERED_COUNTS_SCHEMA
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        input_stats = collect_input_stats(
            batch_df, F.min("arrived_at").alias("arrived_at")
        )
        batch_dates = list_distinct_dates(input_stats.hours)
        # Only the earliest arrival per hour is used, so appending a replayed batch is safe.
        arrivals_df = self._first_arrivals(input_stats.hours)
        self._arrivals.append(
            arrivals_df.withColumn("month", F.trunc(view_date(), "month"))
        )
        stored_arrivals_df = self._arrivals.read(
            (day.replace(day=1),) for day in batch_dates
        )
        close_times_df = self._closings(stored_arrivals_df).filter(
            F.col("view_date").isin(batch_dates)
        )

        close_times_arrow = close_times_df.toArrow()
        closed_dates = close_times_arrow["view_date"].to_pylist()
        close_lookup_df = F.broadcast(
            self.spark.createDataFrame(close_times_arrow, close_times_df.schema)
        )
        joined_df = batch_df.withColumn("view_date", view_date()).join(
            close_lookup_df, "view_date", "left"
        )
        on_time_df = joined_df.filter("closed_at IS NULL OR arrived_at <= closed_at")
        self._sums.record(
            sum_views_range_partitioned(on_time_df, "view_date", input_stats),
            batch_id,
            in_ranges=True,
        )
        if closed_dates:
            self._after_close.record(
                joined_df.filter("arrived_at > closed_at"), batch_id
            )
            self._publish(closed_dates)

    def result(self) -> DataFrame:
        """Return the published reports with each day's close time."""
        reports_df = read_reports(self.spark, self.root, Grain.DAY)
        return (
            reports_df.withColumn("view_date", view_date("period_start"))
            .join(F.broadcast(self._closings(self._arrivals.read())), "view_date")
            .select("view_date", "closed_at", *schemas.REPORT_FIELDS)
        )

    def rows_after_close(self) -> DataFrame:
        return self._after_close.read().drop("view_date", "batch_id")

    def _publish(self, closed_dates: list[date]) -> None:
        periods = {datetime(day.year, day.month, day.day) for day in closed_dates}
        periods -= set(
            list_completed_periods(self.spark, self.root, Grain.DAY, periods)
        )
        page_sums_df = self._sums.read(period.date() for period in periods)
        ranking_df = top_pages(
            page_sums_df,
            self._blocklist,
            period_start(Grain.DAY, "view_date"),
            k=self._k,
        )
        write_reports(ranking_df, self.root, Grain.DAY, periods)
        mark_finished(
            self.spark, self.root, Grain.DAY, dict.fromkeys(periods, Cut(self._k))
        )

    @staticmethod
    def _first_arrivals(df: DataFrame) -> DataFrame:
        return df.groupBy("hour_ts").agg(F.min("arrived_at").alias("arrived_at"))

    def _closings(self, arrivals_df: DataFrame) -> DataFrame:
        """Return one row with ``closed_at`` for each day whose hours have all arrived."""
        return (
            self._first_arrivals(arrivals_df)
            .groupBy(view_date())
            .agg(F.max("arrived_at").alias("closed_at"), F.count("*").alias("hours"))
            .filter(F.col("hours") == Grain.DAY.hour_count)
            .drop("hours")
        )

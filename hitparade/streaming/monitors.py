"""Streaming monitors for per-domain traffic, arrival lag and per-page traffic spikes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitparade import schemas
from hitparade.analytics.trends import HIGH_TRAFFIC_VIEWS, busy_hours
from hitparade.functions.clock import timestamp_at_hour, view_date
from hitparade.functions.deliveries import is_late
from hitparade.operators.calendar import list_distinct_dates
from hitparade.operators.joins import key_hash
from hitparade.operators.pages import (
    drop_null_page_keys,
    sum_views_range_partitioned,
    sum_views,
    collect_input_stats,
    repartition_unblocked_by_page,
    filter_positive_views,
)
from hitparade.sinks.tables import UpsertTable
from hitparade.streaming.batch_log import BatchLog
from hitparade.streaming.job import StreamJob

_DAY = timedelta(days=1)


class DomainTraffic(StreamJob):
    """Maintains on-time and late row and view counts per hour and domain.

    A row is late if it arrives after the last retry. Late rows are available from ``late_rows``.
    """

    _KEY = ("view_date", "hour_ts", "domain_code")
    _FIGURES = {
        "on_time_rows": "if(is_late, 0L, 1L)",
        "on_time_views": "if(is_late, 0L, zeroifnull(count_views))",
        "late_rows": "if(is_late, 1L, 0L)",
        "late_views": "if(is_late, zeroifnull(count_views), 0L)",
    }

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        metrics_ddl = ", ".join(f"{name} BIGINT" for name in self._FIGURES)
        schema = (
            f"view_date DATE, hour_ts TIMESTAMP_NTZ, domain_code STRING, {metrics_ddl}"
        )
        self._totals = UpsertTable(spark, f"{root}/totals", schema, self._add_up)
        self._late = BatchLog(
            spark, f"{root}/late_rows", schemas.DELIVERED_COUNTS_SCHEMA
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = batch_df.withColumns(
            {"view_date": view_date(), "is_late": is_late()}
        )
        self._late.record(flagged_df.filter("is_late"), batch_id)
        metric_exprs = (f"{expr} AS {name}" for name, expr in self._FIGURES.items())
        self._totals.upsert(
            flagged_df.selectExpr(*self._KEY, *metric_exprs),
            list_distinct_dates(batch_df),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._totals.read().drop("view_date")

    def late_rows(self) -> DataFrame:
        return self._late.read().drop("view_date", "batch_id")

    def _add_up(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._KEY).agg(
            *(F.sum(name).alias(name) for name in self._FIGURES)
        )


class ArrivalLag(StreamJob):
    """Maintains row counts and maximum arrival lag per arrival hour and domain.

    Metrics are stored per batch, so deliveries are counted even when read far out of order.
    """

    _COLUMNS = (
        "arrival_hour TIMESTAMP_NTZ, domain_code STRING, "
        "row_count BIGINT, late_rows BIGINT, max_lag_minutes BIGINT"
    )

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._figures = BatchLog(spark, f"{root}/figures", self._COLUMNS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        arrival_hour = timestamp_at_hour("arrived_at", F.hour("arrived_at")).alias(
            "arrival_hour"
        )
        metrics_df = batch_df.groupBy(
            view_date("arrived_at"), arrival_hour, "domain_code"
        ).agg(
            F.count("*").alias("row_count"),
            F.count_if(is_late()).alias("late_rows"),
            F.expr(
                "max((arrived_at - hour_ts) DIV INTERVAL 1 MINUTE) AS max_lag_minutes"
            ),
        )
        self._figures.record(metrics_df, batch_id)

    def result(self) -> DataFrame:
        by_hour_and_domain = self._figures.read().groupBy("arrival_hour", "domain_code")
        return by_hour_and_domain.agg(
            F.sum("row_count").alias("row_count"),
            F.sum("late_rows").alias("late_rows"),
            F.max("max_lag_minutes").alias("max_lag_minutes"),
        )


class SpikeAlerts(StreamJob):
    """Maintains alerts for hours when an unblocked page's views spike against its prior 24 hours.

    A row affects only its own page, on its own date and the next, so a batch recomputes only those
    alerts. This can add, update or retract an alert. A retracted alert stays in the table with
    its ``is_spike`` flag cleared.
    """

    _HOURLY = "hour_ts TIMESTAMP_NTZ, domain_code STRING, page_title STRING, count_views BIGINT"

    def __init__(self, spark: SparkSession, root: str, blocklist: DataFrame):
        super().__init__(spark, root)
        self._blocklist = blocklist
        self._sums = BatchLog(spark, f"{root}/hourly_sums", self._HOURLY)
        schema = f"{self._HOURLY}, prior_views BIGINT, is_spike BOOLEAN, view_date DATE"
        self._alerts = UpsertTable(spark, f"{root}/alerts", schema, self._latest)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = drop_null_page_keys(filter_positive_views(batch_df))
        input_stats = collect_input_stats(valid_df)
        hourly_sums_df = sum_views_range_partitioned(valid_df, "hour_ts", input_stats)
        self._sums.record(
            hourly_sums_df.withColumn("view_date", view_date()),
            batch_id,
            in_ranges=True,
        )
        batch_dates = list_distinct_dates(input_stats.hours)
        affected_dates = {
            day + offset * _DAY for day in batch_dates for offset in (0, 1)
        }
        history_df = self._sums.read(
            affected_dates | {day - _DAY for day in batch_dates}
        )
        row_count = (
            input_stats.row_count
            + history_df.filter(F.col("batch_id") != batch_id).count()
        )
        history_df = self._contenders(
            repartition_unblocked_by_page(history_df, self._blocklist, row_count),
            batch_id,
        )
        high_traffic_df = busy_hours(sum_views(history_df, "hour_ts")).withColumn(
            "view_date", view_date()
        )
        self._alerts.upsert(
            high_traffic_df.filter(F.col("view_date").isin(affected_dates)),
            affected_dates,
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._alerts.read().filter("is_spike").drop("is_spike", "view_date")

    @staticmethod
    def _contenders(history_df: DataFrame, batch_id: int) -> DataFrame:
        """Filter the history to pages in this batch that could have a high-traffic hour.

        A batch has one sum per page and hour, so a page's largest sum in this batch plus all its
        sums in other batches is an upper bound on any hourly total. The bound is null for pages
        that are not in this batch.
        """
        in_current_batch = F.col("batch_id") == batch_id
        # Cap views at the threshold: larger values don't affect the filter and could overflow the bound.
        capped_views = F.least("count_views", F.lit(HIGH_TRAFFIC_VIEWS))
        # Lead with the key hash so the sort compares numbers instead of titles.
        page_window = Window.partitionBy(
            key_hash(*schemas.PAGE_KEYS), *schemas.PAGE_KEYS
        )
        current_batch_max = F.max(F.when(in_current_batch, capped_views)).over(
            page_window
        )
        other_batches_sum = F.sum(
            F.when(in_current_batch, 0).otherwise(capped_views)
        ).over(page_window)
        return history_df.withColumn(
            "bound", current_batch_max + other_batches_sum
        ).filter(F.col("bound") >= HIGH_TRAFFIC_VIEWS)

    @staticmethod
    def _latest(hours: DataFrame) -> DataFrame:
        """Return the latest metrics per page and hour.

        View counts never decrease, so the maximum is the latest value.
        """
        latest_metrics = F.max(
            F.struct("count_views", "prior_views", "is_spike")
        ).alias("figures")
        merged_df = hours.groupBy("view_date", "hour_ts", *schemas.PAGE_KEYS).agg(
            latest_metrics
        )
        return merged_df.select("view_date", "hour_ts", *schemas.PAGE_KEYS, "figures.*")

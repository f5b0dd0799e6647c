"""Parquet storage for hourly raw counts, daily totals and series, and per-period rankings."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade import schemas
from hitparade.functions import clock
from hitparade.functions.aggregates import sum_or_zero, sums_by_slot
from hitparade.operators.calendar import create_periods_df, list_distinct_dates
from hitparade.operators.pages import (
    InputStats,
    preaggregate_if_skewed,
    aggregate_range_partitioned,
    sum_views,
    repartition_unblocked_by_page,
)
from hitparade.operators.ranking import top_k_with_ties
from hitparade.schemas import COUNT_FIELDS, PAGE_KEYS
from hitparade.settings import DEFAULT_TOP_RANK
from hitparade.sinks.tables import PartitionedTable, UpsertTable
from hitparade.sources.landing import Landing
from hitparade.storage import parallel_map


class CountLake:
    """Raw counts partitioned by day and hour. Unlike gzip, Parquet allows splitting and pruning."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._rows = PartitionedTable(
            spark,
            f"{root}/counts",
            f"{schemas.DELIVERED_COUNTS_SCHEMA}, from_file BOOLEAN, view_date DATE, hour INT",
            ["view_date", "hour"],
        )
        self._archived = PartitionedTable(
            spark, f"{root}/archived", "hour_ts TIMESTAMP_NTZ", []
        )

    def store_archive(self, counts: DataFrame, stats: InputStats | None = None) -> None:
        """Initialize the lake from a typed archive and record which hours it contains.

        Passing precomputed ``stats`` avoids a second scan of the archive to find those hours.
        """
        self._rows.replace(self._with_folders(counts, from_file=False))
        hours = counts.select("hour_ts").distinct() if stats is None else stats.hours
        self._archived.append(hours)

    def load(
        self, landing: Landing, hours: Iterable[datetime] | None = None
    ) -> list[datetime]:
        """Load the landing files for ``hours`` (default: all) and return the hours loaded.

        Only those partitions are overwritten, and an empty file clears its partition. The load is
        idempotent, so it is safe to retry. ``arrived_at`` is set to the file's modification time.
        """
        hours = landing.hours() if hours is None else sorted(hours)
        df = landing.read(hours)
        arrivals = pa.table(
            {"hour_ts": hours, "arrived_at": parallel_map(landing.arrived_at, hours)}
        )
        schema = "hour_ts TIMESTAMP_NTZ, arrived_at TIMESTAMP_NTZ"
        df = df.join(
            F.broadcast(self._spark.createDataFrame(arrivals, schema)), "hour_ts"
        )
        self._rows.replace(
            self._with_folders(df, from_file=True), self._partitions(hours)
        )
        return hours

    def read(self, hours: Iterable[datetime] | None = None) -> DataFrame:
        """Read ``hours`` (default: all). Filters on ``view_date`` and ``hour`` prune partitions."""
        return (
            self._rows.read()
            if hours is None
            else self._rows.read(self._partitions(hours))
        )

    def read_days(self, days: Iterable[date]) -> DataFrame:
        return self._rows.read((day,) for day in days)

    def manifest(self, hours: list[datetime]) -> DataFrame:
        """Return summary statistics for each of ``hours``, with zeros for empty hours."""
        has_null = " OR ".join(f"{name} IS NULL" for name in COUNT_FIELDS)
        hourly_stats = (
            self.read(hours)
            .groupBy("hour_ts")
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("domain_code").alias("domain_count"),
                F.count_if(F.expr(has_null)).alias("incomplete_rows"),
                F.sum("count_views").alias("total_views"),
                F.sum("total_response_size").alias("total_bytes"),
            )
        )
        hours_df = create_periods_df(self._spark, hours).toDF("hour_ts")
        return hours_df.join(hourly_stats, "hour_ts", "left").fillna(0)

    def origins(self) -> DataFrame:
        """Return row and view counts per hour and domain, with the hour's ``origin``.

        The origin is ``kept`` (from the archive), ``replaced`` (by a file) or ``added`` (by a file).
        """
        domain_stats = self.read().groupBy("hour_ts", "domain_code")
        domain_stats = domain_stats.agg(
            F.expr("NOT bool_or(from_file) AS is_kept"),
            F.count("*").alias("row_count"),
            F.sum("count_views").alias("count_views"),
        )
        archived = (
            self._archived.read().distinct().withColumn("was_archived", F.lit(True))
        )
        return domain_stats.join(archived, "hour_ts", "left").selectExpr(
            "hour_ts",
            "domain_code",
            """CASE WHEN is_kept THEN 'kept'
                    WHEN was_archived THEN 'replaced'
                    ELSE 'added' END AS origin""",
            "row_count",
            "count_views",
        )

    @staticmethod
    def _with_folders(counts: DataFrame, from_file: bool) -> DataFrame:
        partition_cols = {"view_date": clock.view_date(), "hour": F.hour("hour_ts")}
        return counts.withColumns({"from_file": F.lit(from_file), **partition_cols})

    @staticmethod
    def _partitions(hours: Iterable[datetime]) -> list[tuple]:
        return [(hour.date(), hour.hour) for hour in hours]


class DailyTotalsTable:
    """Daily totals for all pages, updated incrementally with no limit on late-arriving data."""

    SCHEMA = (
        "view_date DATE, domain_code STRING, page_title STRING, "
        "count_views BIGINT, source_rows BIGINT, last_arrived_at TIMESTAMP_NTZ"
    )

    def __init__(self, spark: SparkSession, root: str):
        self._table = UpsertTable(spark, root, self.SCHEMA, self._merge, in_ranges=True)

    def apply(self, counts: DataFrame, batch_id: int) -> None:
        """Upsert a batch of counts, rewriting only its days. A repeated ``batch_id`` is ignored."""
        updates = counts.select(
            clock.view_date(),
            *PAGE_KEYS,
            "count_views",
            F.expr("1L AS source_rows"),
            F.col("arrived_at").alias("last_arrived_at"),
        )
        self._table.upsert(updates, list_distinct_dates(counts), batch_id)

    def read(self) -> DataFrame:
        return self._table.read()

    def _merge(self, df: DataFrame) -> DataFrame:
        return aggregate_range_partitioned(df, "view_date", self._add_up)

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return df.groupBy("view_date", *PAGE_KEYS).agg(
            F.sum("count_views").alias("count_views"),
            F.sum("source_rows").alias("source_rows"),
            F.max("last_arrived_at").alias("last_arrived_at"),
        )


def build_page_series(counts: DataFrame) -> DataFrame:
    """Return one row per day and page, with a 24-element ``hourly_views`` array and its sum.

    An element is null if the hour has no data at all, and 0 if the page had no views in that hour.
    """
    hourly_counts = counts.select(
        "*", clock.view_date(), F.hour("hour_ts").alias("clock_hour")
    )
    series = hourly_counts.groupBy("view_date", *PAGE_KEYS).agg(
        sums_by_slot("count_views", "clock_hour", 24).alias("sums"),
        sum_or_zero("count_views").alias("total_views"),
    )
    hour_bitmasks = hourly_counts.groupBy("view_date").agg(
        F.expr("bit_or(shiftleft(1, clock_hour)) AS delivered")
    )
    elements = (
        f"if(getbit(delivered, {hour}) = 1, sums[{hour}], NULL)" for hour in range(24)
    )
    return series.join(F.broadcast(hour_bitmasks), "view_date").selectExpr(
        "view_date",
        *PAGE_KEYS,
        f"array({', '.join(elements)}) AS hourly_views",
        "total_views",
    )


def export_page_series(counts: DataFrame, path: str) -> DataFrame:
    """Write ``build_page_series`` output, overwriting its day partitions, and return the table."""
    series = build_page_series(counts)
    table = PartitionedTable(
        counts.sparkSession, path, series.schema.toDDL(), ["view_date"]
    )
    table.replace(series)
    return table.read()


def rank_months_and_years(
    counts: DataFrame, blocklist: DataFrame, k: int = DEFAULT_TOP_RANK
) -> DataFrame:
    """Return each domain's top pages per month and year. Years sum the untruncated monthly totals."""
    df = counts.select(
        F.trunc(clock.view_date(), "month").alias("day"), *PAGE_KEYS, "count_views"
    )
    df = preaggregate_if_skewed(df, lambda input_df: sum_views(input_df, "day"))
    monthly_totals = sum_views(
        repartition_unblocked_by_page(df, blocklist, df.count()), "day"
    )
    periods = monthly_totals.select("*", clock.calendar_periods("day", "month", "year"))
    totals = sum_views(periods, "grain", "period_start")
    ranked = top_k_with_ties(totals, ["grain", "period_start", "domain_code"], k)
    return ranked.select("grain", "period_start", *schemas.REPORT_FIELDS)


def write_rollups(
    counts: DataFrame, blocklist: DataFrame, path: str, k: int = DEFAULT_TOP_RANK
) -> DataFrame:
    """Overwrite the rankings for the months and years in ``counts``, and return the table.

    ``counts`` must contain all available data for those years.
    """
    table = PartitionedTable(
        counts.sparkSession,
        path,
        f"grain STRING, period_start DATE, {schemas.REPORT_SCHEMA}",
        ["grain", "period_start"],
    )
    months = {day.replace(day=1) for day in list_distinct_dates(counts)}
    partitions = {("month", m) for m in months} | {
        ("year", m.replace(month=1)) for m in months
    }
    table.replace(rank_months_and_years(counts, blocklist, k), partitions)
    return table.read()

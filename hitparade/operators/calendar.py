"""Hour and period tables, whose size depends on the time range rather than the data volume."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.functions import clock
from hitparade.layout import Grain
from hitparade.storage import materialize


def create_periods_df(spark: SparkSession, periods: Iterable[datetime]) -> DataFrame:
    """Create a DataFrame with the given timestamps in a ``period_start`` column."""
    period_starts = pa.table(
        {"period_start": pa.array(list(periods), pa.timestamp("us"))}
    )
    return spark.createDataFrame(period_starts, "period_start TIMESTAMP_NTZ")


def in_hours(rows: DataFrame, hours: Collection[datetime]) -> DataFrame:
    """Filter rows to the given hours.

    The enclosing time range is pushed down to the scan, and a table partitioned by ``view_date``
    is pruned to the matching dates.
    """
    if not hours:
        return rows.filter(F.lit(False))
    if "view_date" in rows.columns:
        rows = rows.filter(F.col("view_date").isin({hour.date() for hour in hours}))
    rows = rows.filter(
        F.col("hour_ts").between(
            clock.timestamp_literal(min(hours)), clock.timestamp_literal(max(hours))
        )
    )
    if len(set(hours)) == (max(hours) - min(hours)) // timedelta(hours=1) + 1:
        return rows
    hours_df = create_periods_df(rows.sparkSession, hours).toDF("hour_ts")
    return rows.join(F.broadcast(hours_df), "hour_ts", "left_semi").select(rows.columns)


def split_by_period(
    rows: DataFrame, period_start: Column, periods: Collection[datetime]
) -> dict[datetime, DataFrame]:
    """Split rows into one DataFrame per period. Every ``period_start`` must be in ``periods``.

    The input is materialized once, partitioned by period, so each result reads only its partition.
    """
    if len(periods) <= 1:
        return dict.fromkeys(periods, rows)
    numbered = rows.withColumn("period_number", clock.to_epoch_hour(period_start))
    materialized = materialize(
        numbered.hint("rebalance", "period_number"), "periods", "period_number"
    )
    epoch_hours = ((period - clock.EPOCH) // timedelta(hours=1) for period in periods)
    period_dfs = (
        materialized.filter(f"period_number = {hour}").select(rows.columns)
        for hour in epoch_hours
    )
    return dict(zip(periods, period_dfs))


def hour_range(rows: DataFrame) -> DataFrame:
    """Generate every hour from the first to the last ``hour_ts``, including hours with no rows."""
    return (
        rows.agg(
            F.min("hour_ts").alias("first_hour"), F.max("hour_ts").alias("last_hour")
        )
        .withColumn(
            "day",
            F.explode(F.sequence(F.to_date("first_hour"), F.to_date("last_hour"))),
        )
        .withColumn("clock_hour", F.expr("explode(sequence(0, 23))"))
        .withColumn("hour_ts", clock.timestamp_at_hour("day", F.col("clock_hour")))
        .filter("hour_ts BETWEEN first_hour AND last_hour")
        .select("hour_ts")
    )


def expand_to_hour_and_day(hours: DataFrame) -> DataFrame:
    """Emit each row at hour and day grain, with ``grain``, ``period_start`` and ``hour_count``."""
    periods = [
        F.struct(
            F.lit(grain.value).alias("grain"),
            clock.period_start(grain),
            F.lit(grain.hour_count).alias("hour_count"),
        )
        for grain in Grain
    ]
    return hours.select("*", F.inline(F.array(*periods)))


def get_time_bounds(rows: DataFrame) -> tuple[Column, Column]:
    """Return the min and max ``hour_ts`` as literals for predicate pushdown, or nulls if empty."""
    bounds = rows.agg(F.min("hour_ts"), F.max("hour_ts")).first()
    first, last = (
        clock.timestamp_literal(h) if h else F.lit(None).cast("timestamp_ntz")
        for h in bounds
    )
    return first, last


def list_distinct_hours(rows: DataFrame) -> list[datetime]:
    """Return the sorted distinct hours. For the lake, only partition columns are needed."""
    if {"view_date", "hour"}.issubset(rows.columns):
        partitions = rows.select("view_date", "hour").distinct()
        rows = partitions.select(
            clock.timestamp_at_hour("view_date", F.col("hour")).alias("hour_ts")
        )
    return sorted(row.hour_ts for row in rows.select("hour_ts").distinct().collect())


def list_distinct_dates(rows: DataFrame) -> list[date]:
    """Return the sorted distinct dates in the input."""
    return sorted({hour.date() for hour in list_distinct_hours(rows)})


def arrival_batch_id(counts: DataFrame, num_batches: int) -> Column:
    """Return a zero-based batch ID from approximate quantiles of the distinct arrival times."""
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    arrival_times = counts.select("arrived_at").distinct()
    upper_bounds = (
        arrival_times.agg(F.percentile_approx("arrived_at", quantiles)).first()[0] or []
    )
    return sum(
        (
            (F.col("arrived_at") > clock.timestamp_literal(bound)).cast("int")
            for bound in upper_bounds
        ),
        F.lit(0),
    )

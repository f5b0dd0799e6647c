"""Find the periods that a backfill has yet to process."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.functions import paths
from hitparade.functions.aggregates import sum_or_zero
from hitparade.layout import Grain
from hitparade.operators.calendar import hour_range, expand_to_hour_and_day
from hitparade.sources.reports import parse_success_markers


def find_pending_periods(
    counts: DataFrame, listing: DataFrame, force: bool = False
) -> DataFrame:
    """Return the hours and days spanned by ``counts`` that have no success marker in ``listing``.

    Each row has the period's report directory, first source file, input row count and whether
    all its hours are available. With ``force``, completed periods are included too.
    """
    hourly_row_counts = counts.groupBy("hour_ts").agg(F.count("*").alias("row_count"))
    periods = (
        expand_to_hour_and_day(
            hour_range(counts).join(hourly_row_counts, "hour_ts", "left")
        )
        .groupBy("grain", "period_start")
        .agg(
            sum_or_zero("row_count").alias("input_rows"),
            F.expr("count(row_count) = max(hour_count) AS is_ready"),
        )
    )
    if not force:
        periods = periods.join(
            parse_success_markers(listing), ["grain", "period_start"], "left_anti"
        )
    report_dir = F.when(
        F.col("grain") == Grain.HOUR.value, paths.report_folder(Grain.HOUR)
    )
    return periods.select(
        "grain",
        "period_start",
        report_dir.otherwise(paths.report_folder(Grain.DAY)).alias("report_folder"),
        paths.source_path("period_start").alias("first_source"),
        "input_rows",
        "is_ready",
    )

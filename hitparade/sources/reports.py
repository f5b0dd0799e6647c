"""Read published reports and their completion status."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade import csv_dialect, schemas
from hitparade.functions import clock, paths
from hitparade.layout import CUTOFF_FILE, SUCCESS_MARKER, Grain
from hitparade.settings import Cut
from hitparade.storage import StorageDirectory, parallel_map


def list_completed_periods(
    spark: SparkSession,
    out_root: str,
    grain: Grain,
    candidate_periods: Iterable[datetime] | None = None,
) -> list[datetime]:
    """Return sorted periods with a success marker, optionally limited to ``candidate_periods``."""
    output_dir = StorageDirectory(spark, out_root)
    if candidate_periods is None:
        return _list_periods_matching(SUCCESS_MARKER, output_dir, grain)
    periods = sorted(candidate_periods)
    exists_flags = parallel_map(
        output_dir.exists,
        [f"{grain.report_folder(p)}/{SUCCESS_MARKER}" for p in periods],
    )
    return [period for period, exists in zip(periods, exists_flags) if exists]


def list_published_periods(
    spark: SparkSession, out_root: str, grain: Grain
) -> list[datetime]:
    """Return sorted periods with a report file, including provisional ones without a marker."""
    return _list_periods_matching("part-*", StorageDirectory(spark, out_root), grain)


def read_cutoffs(
    spark: SparkSession, out_root: str, grain: Grain, periods: Iterable[datetime]
) -> dict[datetime, Cut]:
    """Return rank cutoffs by period. Reports from other tools or interrupted runs have no entry."""
    output_dir, periods = StorageDirectory(spark, out_root), list(periods)

    def read_cutoff(period: datetime) -> Cut | None:
        for name in (SUCCESS_MARKER, CUTOFF_FILE):
            with suppress(KeyError, json.JSONDecodeError):
                metadata = json.loads(
                    output_dir.read_text(f"{grain.report_folder(period)}/{name}")
                )
                return Cut(metadata["top_rank"], metadata["ties"])
        return None

    return {
        period: cutoff
        for period, cutoff in zip(periods, parallel_map(read_cutoff, periods))
        if cutoff
    }


def parse_success_markers(listing_df: DataFrame) -> DataFrame:
    """Extract ``grain``, ``period_start`` and ``finished_at`` from markers in an object listing."""
    hour = paths.parse_marker_period(Grain.HOUR)
    day = paths.parse_marker_period(Grain.DAY)
    return listing_df.select(
        F.when(hour.isNotNull(), Grain.HOUR.value)
        .otherwise(Grain.DAY.value)
        .alias("grain"),
        F.coalesce(hour, day).alias("period_start"),
        F.col("modified_at").alias("finished_at"),
    ).filter("period_start IS NOT NULL")


def read_reports(
    spark: SparkSession,
    out_root: str,
    grain: Grain,
    periods: Iterable[datetime] | None = None,
) -> DataFrame:
    """Read the reports for ``periods`` (default: all completed periods).

    ``period_start`` is derived from the partition columns.
    """
    if periods is None:
        periods = list_completed_periods(spark, out_root, grain)
    partition_schema = ", ".join(f"{column} INT" for column in grain.folder_levels)
    report_dirs = [f"{out_root}/{grain.report_folder(period)}" for period in periods]
    reader = spark.read.schema(f"{schemas.REPORT_SCHEMA}, {partition_schema}").options(
        **csv_dialect.READ_OPTIONS
    )
    if report_dirs:
        reader = reader.option("basePath", f"{out_root}/{grain.root}")
    reports_df = reader.csv(report_dirs)
    hour_of_day = F.col("hour") if grain is Grain.HOUR else 0
    period_start = clock.timestamp_at_hour(
        F.make_date("year", "month", "day"), hour_of_day
    )
    return reports_df.select(period_start.alias("period_start"), *schemas.REPORT_FIELDS)


def _list_periods_matching(
    pattern: str, output_dir: StorageDirectory, grain: Grain
) -> list[datetime]:
    """Return sorted periods with a file matching ``pattern``, ignoring invalid partition paths."""
    periods = set()
    for file_path in output_dir.files(
        "/".join([grain.root, *("*" for _ in grain.folder_levels), pattern])
    ):
        report_dir = file_path.rsplit("/", 1)[0]
        with suppress(TypeError, ValueError):
            period = datetime(*map(int, re.findall("=([0-9]{2,4})", report_dir)))
            if grain.report_folder(period) == report_dir:
                periods.add(period)
    return sorted(periods)

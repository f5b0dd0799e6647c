"""Execute scheduled hourly runs and summarize each run's effect on the output root."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.functions.paths import report_folder
from hitparade.plans.publish import Publisher, Source
from hitparade.settings import get_scheduled_target_time

_FIGURES = ("report_rows", "report_views", "removed_objects")


def run_scheduled(
    publisher: Publisher,
    source_root: Source,
    run_times: Sequence[datetime],
    listing: DataFrame,
) -> DataFrame:
    """Execute runs at ``run_times`` with no explicit target time and return one row per run.

    ``outcome`` is ``skipped`` if the period was already complete, ``failed`` if input is missing,
    and ``written`` otherwise. Written runs also include the report's row count and total views,
    and the number of objects it replaced in ``listing``, a pre-run snapshot of the output root.
    """
    grain = publisher.grain
    summary = publisher.make_up_runs(source_root, run_times)
    outcomes = dict.fromkeys(summary.skipped, "skipped") | dict.fromkeys(
        summary.written, "written"
    )
    periods = [
        grain.start_of(get_scheduled_target_time(run_time)) for run_time in run_times
    ]
    columns = [
        run_times,
        periods,
        [outcomes.get(period, "failed") for period in periods],
    ]
    runs = publisher.spark.createDataFrame(
        pa.table(columns, ["run_at", "period_start", "outcome"]),
        "run_at TIMESTAMP_NTZ, period_start TIMESTAMP_NTZ, outcome STRING",
    )
    report_stats = (
        publisher.read(summary.written)
        .groupBy("period_start")
        .agg(
            F.count("*").alias("report_rows"),
            F.sum("count_views").alias("report_views"),
        )
    )
    folder = F.substring_index(
        "object_path", "/", grain.report_folder(datetime.min).count("/") + 1
    )
    objects_by_folder = listing.filter(folder != F.col("object_path")).groupBy(
        folder.alias("folder")
    )
    object_counts = objects_by_folder.agg(F.count("*").alias("removed_objects"))
    metrics = (
        F.when(F.col("outcome") == "written", F.zeroifnull(c)).alias(c)
        for c in _FIGURES
    )
    return (
        runs.join(report_stats, "period_start", "left")
        .join(object_counts, report_folder(grain) == F.col("folder"), "left")
        .select(*runs.columns, *metrics)
    )

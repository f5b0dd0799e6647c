"""Publish rankings as one sorted CSV file per period, followed by the period's success marker."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from hitparade import csv_dialect
from hitparade.functions.clock import to_epoch_hour
from hitparade.functions.paths import partition_values
from hitparade.layout import CUTOFF_FILE, SUCCESS_MARKER, Grain
from hitparade.operators.calendar import create_periods_df, split_by_period
from hitparade.schemas import REPORT_FIELDS
from hitparade.settings import Cut
from hitparade.storage import StorageDirectory, parallel_map


def report_sort_order() -> list[Column]:
    """Return the report sort keys: domain, views descending, then title, all with nulls last."""
    return [
        F.asc_nulls_last("domain_code"),
        F.desc_nulls_last("count_views"),
        F.asc_nulls_last("page_title"),
    ]


def write_reports(
    ranking_df: DataFrame,
    out_root: str,
    grain: Grain,
    periods: Collection[datetime],
    compression: str = "gzip",
    in_place: bool = False,
) -> None:
    """Overwrite the reports for ``periods``, leaving other periods unchanged.

    ``ranking_df`` must contain ``period_start`` and the report columns, for those periods only.
    Each directory is fully overwritten, including its success marker and any files left by an
    interrupted run, so the period is incomplete until ``mark_finished`` is called.

    Multiple periods are written in one Spark job using dynamic partition overwrite, which renames
    directories on commit. With a single period or ``in_place``, each report is written directly
    to its own directory, as object stores require.
    """
    if not periods:
        return
    spark = ranking_df.sparkSession
    # Write the header as a data row so the same job also creates files for empty periods.
    headers_df = create_periods_df(spark, periods).withColumn("is_header", F.lit(True))
    report_df = ranking_df.select(
        "period_start", *REPORT_FIELDS, F.lit(False).alias("is_header")
    )
    report_df = report_df.unionByName(headers_df, allowMissingColumns=True)
    if in_place or len(periods) == 1:
        period_dfs = split_by_period(report_df, F.col("period_start"), periods)

        def write_period(period: datetime) -> None:
            writer = _build_csv_writer(period_dfs[period].repartition(1), compression)
            writer.save(f"{out_root}/{grain.report_folder(period)}")

        parallel_map(write_period, periods)
        return
    num_partitions = min(len(periods), spark.sparkContext.defaultParallelism)
    period_index = (to_epoch_hour("period_start") / grain.hour_count).cast("int")
    partitioned_df = report_df.repartitionById(
        num_partitions, period_index
    ).withColumns(partition_values("period_start"))
    writer = _build_csv_writer(
        partitioned_df, compression, *grain.folder_levels
    ).partitionBy(*grain.folder_levels)
    writer.save(f"{out_root}/{grain.root}", partitionOverwriteMode="dynamic")


def mark_finished(
    spark: SparkSession, out_root: str, grain: Grain, cutoffs: Mapping[datetime, Cut]
) -> None:
    """Write a success marker containing the rank cutoff for each completed report."""
    _write_cutoffs(StorageDirectory(spark, out_root), grain, cutoffs, SUCCESS_MARKER)


def mark_provisional(
    spark: SparkSession, out_root: str, grain: Grain, cutoffs: Mapping[datetime, Cut]
) -> None:
    """Record the rank cutoffs of provisional reports without marking them complete."""
    _write_cutoffs(StorageDirectory(spark, out_root), grain, cutoffs, CUTOFF_FILE)


def _write_cutoffs(
    output_dir: StorageDirectory,
    grain: Grain,
    cutoffs: Mapping[datetime, Cut],
    file_name: str,
) -> None:
    def write_cutoff(period: datetime) -> None:
        output_dir.write_text(
            f"{grain.report_folder(period)}/{file_name}",
            json.dumps(cutoffs[period]._asdict()),
        )

    parallel_map(write_cutoff, cutoffs)


def _build_csv_writer(
    df: DataFrame, compression: str, *partition_cols: str
) -> DataFrameWriter:
    field_exprs = [
        f"if(is_header, '{name}', string({name})) AS {name}" for name in REPORT_FIELDS
    ]
    return (
        df.sortWithinPartitions(
            *partition_cols, F.desc("is_header"), *report_sort_order()
        )
        .selectExpr(*partition_cols, *field_exprs)
        .write.format("csv")
        .mode("overwrite")
        .options(**csv_dialect.WRITE_OPTIONS)
        .options(header=False, compression=compression, maxRecordsPerFile=0)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    )

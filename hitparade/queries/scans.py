"""Queries that read raw text files into typed DataFrames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.functions import paths
from hitparade.layout import Grain
from hitparade.sinks.landing import restore_landing, restore_text
from hitparade.sources.blocklist import read_blocklist
from hitparade.sources.landing import Landing
from hitparade.sources.warehouse import Warehouse


def scan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all hourly files into one typed DataFrame, with nulls for malformed fields."""
    return Landing(spark, restore_landing(Warehouse(spark, data_dir).dump_lines)).read()


def scan_counts_literal_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all hourly files with literal quotes, so counts are never parsed as part of a title."""
    source_root = restore_landing(Warehouse(spark, data_dir).dump_lines)
    return Landing(spark, source_root, literal_quotes=True).read()


def scan_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the blocklist text file as (domain, title) pairs."""
    return read_blocklist(
        spark, restore_text(Warehouse(spark, data_dir).blocklist_lines)
    )


def period_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived hour's row count, partition values, source path and report paths."""
    counts_by_hour = Warehouse(spark, data_dir).view_counts.groupBy("hour_ts")
    return counts_by_hour.agg(F.count("*").alias("row_count")).withColumns(
        {
            **paths.partition_values("hour_ts"),
            "source_name": paths.source_path("hour_ts"),
            "hourly_folder": paths.report_folder(Grain.HOUR, "hour_ts"),
            "daily_folder": paths.report_folder(Grain.DAY, "hour_ts"),
        }
    )

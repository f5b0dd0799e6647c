"""Queries that load, merge and export view counts and totals."""

from pyspark.sql import DataFrame, SparkSession

from hitparade.operators.calendar import arrival_batch_id
from hitparade.operators.pages import sum_unblocked_views
from hitparade.plans import quarantine
from hitparade.plans.lake import (
    CountLake,
    DailyTotalsTable,
    export_page_series,
    write_rollups,
)
from hitparade.plans.restate import RankedLake
from hitparade.sinks.exports import export_sorted_files
from hitparade.sinks.landing import restore_landing
from hitparade.sources.landing import Landing
from hitparade.sources.warehouse import Warehouse
from hitparade.storage import new_scratch_path


def lake_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all hourly files into a Parquet lake and return its manifest."""
    landing = Landing(spark, restore_landing(Warehouse(spark, data_dir).dump_lines))
    lake = CountLake(spark, new_scratch_path(spark, "lake"))
    return lake.manifest(lake.load(landing))


def lake_merge_republished(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the hourly files into the stored archive and return each hour's source."""
    warehouse = Warehouse(spark, data_dir)
    lake = CountLake(spark, new_scratch_path(spark, "lake"))
    lake.store_archive(warehouse.view_counts)
    lake.load(Landing(spark, restore_landing(warehouse.dump_lines)))
    return lake.origins()


def restate_after_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the hourly files into a ranked lake and return the affected rankings."""
    warehouse = Warehouse(spark, data_dir)
    lake = RankedLake(spark, new_scratch_path(spark, "lake"), warehouse.blocklist)
    lake.store_archive(warehouse.view_counts)
    return lake.rankings(
        lake.restate(Landing(spark, restore_landing(warehouse.dump_lines)))
    )


def daily_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily page totals table by upserting three batches in arrival order."""
    totals = DailyTotalsTable(spark, new_scratch_path(spark, "daily-totals"))
    counts = Warehouse(spark, data_dir).view_counts
    batch_id_col = arrival_batch_id(counts, 3)
    for batch_id in range(3):
        totals.apply(counts.filter(batch_id_col == batch_id), batch_id)
    return totals.read()


def top_pages_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each domain's monthly and yearly top 25 as Parquet."""
    warehouse = Warehouse(spark, data_dir)
    return write_rollups(
        warehouse.view_counts, warehouse.blocklist, new_scratch_path(spark, "rollups")
    )


def page_series_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one row per page and day with its 24 hourly counts."""
    counts = Warehouse(spark, data_dir).view_counts
    return export_page_series(counts, new_scratch_path(spark, "series"))


def sorted_totals_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all non-blocklisted page totals as globally sorted gzip CSV with row numbers."""
    warehouse = Warehouse(spark, data_dir)
    totals = sum_unblocked_views(warehouse.view_counts, warehouse.blocklist)
    columns = ["domain_code", "count_views", "page_title"]
    return export_sorted_files(
        totals.select(columns), new_scratch_path(spark, "totals")
    )


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid lines as typed rows and return quarantined lines with their rejection reasons."""
    lines = Warehouse(spark, data_dir).dump_lines
    _, quarantined = quarantine.quarantine_bad_lines(
        lines, new_scratch_path(spark, "validated")
    )
    return quarantined

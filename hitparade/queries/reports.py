"""Queries that publish, backfill, reprocess and read periodic reports."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from hitparade.analytics.trends import summarize_ranking_history
from hitparade.functions.clock import view_date
from hitparade.layout import Grain
from hitparade.plans import pending, refresh
from hitparade.plans.publish import Publisher
from hitparade.plans.requests import process_requests
from hitparade.plans.sql_job import SqlJob
from hitparade.plans.top_pages import top_pages
from hitparade.plans.unattended import run_scheduled
from hitparade.plans.views import VIEW_BUCKETS_SQL
from hitparade.settings import DEFAULT_TIME, SCHEDULED_RUN_LAG
from hitparade.sinks.exports import export_single_file
from hitparade.sinks.landing import restore_landing, restore_listing, restore_text
from hitparade.sources.archived import ArchivedLanding
from hitparade.sources.blocklist import read_blocklist
from hitparade.sources.landing import Landing
from hitparade.sources.reports import list_published_periods
from hitparade.sources.warehouse import Warehouse
from hitparade.storage import new_scratch_path

# Start (inclusive) and end (exclusive) of the hours that forced_reprocess overwrites.
FORCED_RANGE = ("2020-01-22T08:00", "2020-01-22T10:00")


def hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the default hour's top 25 per domain from its source file."""
    return _publish_single_report(Warehouse(spark, data_dir), Grain.HOUR)


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the default day's top 25 per domain from its 24 source files."""
    return _publish_single_report(Warehouse(spark, data_dir), Grain.DAY)


def hourly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill hourly reports from the first source file through the last."""
    source_root, blocklist_path = _restore_input_files(Warehouse(spark, data_dir))
    publisher = _create_publisher(spark, blocklist_path)
    if hours := Landing(spark, source_root).hours():
        publisher.backfill(source_root, hours[0], hours[-1] + timedelta(hours=1))
    return _period_to_hour_ts(publisher.read())


def daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily reports from the archive, leaving incomplete days unpublished."""
    warehouse = Warehouse(spark, data_dir)
    publisher = _create_publisher(spark, warehouse.blocklist, grain=Grain.DAY)
    return _period_to_view_date(
        publisher.read(publisher.backfill_archive(warehouse.view_counts).written)
    )


def resume_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted backfill by publishing hours with no success marker in its listing."""
    warehouse = Warehouse(spark, data_dir)
    publisher = _create_publisher(spark, restore_text(warehouse.blocklist_lines))
    summary = publisher.catch_up(warehouse.dump_lines, warehouse.report_objects)
    return _period_to_hour_ts(publisher.read(summary.written))


def forced_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all hours, then force-reprocess two of them with the updated blocklist and k=3."""
    warehouse = Warehouse(spark, data_dir)
    source_root, new_blocklist_path = _restore_input_files(warehouse)
    initial_publisher = _create_publisher(spark, warehouse.blocklist)
    initial_publisher.catch_up(source_root)
    Publisher(spark, new_blocklist_path, initial_publisher.out_root, k=3).catch_up(
        source_root
    )
    forced_publisher = Publisher(
        spark, new_blocklist_path, initial_publisher.out_root, k=3, force=True
    )
    forced_publisher.backfill(source_root, *FORCED_RANGE)
    return _period_to_hour_ts(forced_publisher.read())


def scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all run requests and return a log of their outcomes."""
    warehouse = Warehouse(spark, data_dir)
    out_root = new_scratch_path(spark, "reports")
    return process_requests(
        warehouse.run_requests, warehouse.view_counts, warehouse.blocklist, out_root
    )


def unattended_store_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate hourly runs at HH:30 against the restored output root and return the run log."""
    warehouse = Warehouse(spark, data_dir)
    out_root = restore_listing(warehouse.report_objects)
    publisher = Publisher(
        spark, restore_text(warehouse.blocklist_lines), out_root, in_place=True
    )
    hours = Grain.HOUR.periods_spanning(ArchivedLanding(warehouse.dump_lines).hours())
    run_times = [hour + SCHEDULED_RUN_LAG + timedelta(minutes=30) for hour in hours]
    return _period_to_hour_ts(
        run_scheduled(
            publisher, warehouse.dump_lines, run_times, warehouse.report_objects
        )
    )


def analyst_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a SQL job that publishes page counts by view magnitude for each complete day."""
    warehouse = Warehouse(spark, data_dir)
    job = SqlJob(spark, "view_bands", VIEW_BUCKETS_SQL, new_scratch_path(spark, "jobs"))
    return _period_to_view_date(
        job.read(job.run(warehouse.view_counts, warehouse.blocklist).written)
    )


def pending_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pending hours and days with their output directory, first source file and input volume."""
    warehouse = Warehouse(spark, data_dir)
    return pending.find_pending_periods(warehouse.view_counts, warehouse.report_objects)


def stale_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published reports missing late-arriving rows and show what reprocessing would change."""
    warehouse = Warehouse(spark, data_dir)
    return refresh.find_stale_reports(
        warehouse.view_counts, warehouse.blocklist, warehouse.report_objects
    )


def refresh_after_blocklist_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily reports, refresh them with the updated blocklist and return the changes."""
    warehouse = Warehouse(spark, data_dir)
    out_root = _publish_daily_reports(warehouse).out_root
    new_blocklist = read_blocklist(spark, restore_text(warehouse.blocklist_lines))
    return _period_to_view_date(
        refresh.refresh_reports(warehouse.view_counts, new_blocklist, out_root)
    )


def report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily reports and summarize each page's ranking history from the output files."""
    publisher = _publish_daily_reports(Warehouse(spark, data_dir))
    return summarize_ranking_history(
        publisher.read(list_published_periods(spark, publisher.out_root, Grain.DAY))
    )


def top_three_plain_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each domain's top three pages across all hourly files as one uncompressed CSV file."""
    source_root, blocklist_path = _restore_input_files(Warehouse(spark, data_dir))
    counts = Landing(spark, source_root).read()
    ranking = top_pages(
        counts, read_blocklist(spark, blocklist_path), k=3, ties="break"
    )
    return export_single_file(ranking, new_scratch_path(spark, "top-three"))


def _restore_input_files(warehouse: Warehouse) -> tuple[str, str]:
    """Restore the landing directory and the updated blocklist file, and return their paths."""
    return restore_landing(warehouse.dump_lines), restore_text(
        warehouse.blocklist_lines
    )


def _create_publisher(
    spark: SparkSession, blocklist: str | DataFrame, **kwargs
) -> Publisher:
    return Publisher(spark, blocklist, new_scratch_path(spark, "reports"), **kwargs)


def _publish_single_report(warehouse: Warehouse, grain: Grain) -> DataFrame:
    publisher = _create_publisher(
        warehouse.spark, restore_text(warehouse.blocklist_lines), grain=grain
    )
    summary = publisher.report(warehouse.dump_lines, DEFAULT_TIME)
    return publisher.read(summary.written).drop("period_start")


def _publish_daily_reports(warehouse: Warehouse) -> Publisher:
    publisher = _create_publisher(
        warehouse.spark, warehouse.blocklist, grain="day", allow_incomplete=True
    )
    publisher.backfill_archive(warehouse.view_counts)
    return publisher


def _period_to_hour_ts(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("period_start", "hour_ts")


def _period_to_view_date(df: DataFrame) -> DataFrame:
    return df.select(view_date("period_start"), "*").drop("period_start")

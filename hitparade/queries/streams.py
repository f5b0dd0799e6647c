"""Queries that run the streaming jobs over the full warehouse in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from hitparade.plans.publish import Publisher
from hitparade.sinks.landing import restore_landing, restore_text
from hitparade.sources.landing import Landing
from hitparade.sources.warehouse import Warehouse
from hitparade.storage import new_scratch_path
from hitparade.streaming.ingest import DropReplays
from hitparade.streaming.job import replay_archive
from hitparade.streaming.monitors import ArrivalLag, DomainTraffic, SpikeAlerts
from hitparade.streaming.reports import DailyLeaderboard, DayClose, HourlyReportJob


def stream_reports_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each hourly report when its source file arrives in the landing directory."""
    warehouse = Warehouse(spark, data_dir)
    landing = Landing(spark, restore_landing(warehouse.dump_lines))
    blocklist_path = restore_text(warehouse.blocklist_lines)
    job = HourlyReportJob(
        Publisher(spark, blocklist_path, new_scratch_path(spark, "reports")), landing
    )
    files_per_batch = max(1, (len(landing.hours()) + 1) // 2)
    job.catch_up(landing.stream(files_per_batch=files_per_batch))
    return job.result().withColumnRenamed("period_start", "hour_ts")


def stream_daily_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each day's top 25 as view counts arrive."""
    warehouse = Warehouse(spark, data_dir)
    job = DailyLeaderboard(
        spark, new_scratch_path(spark, "leaderboard"), warehouse.blocklist
    )
    return replay_archive(job, warehouse.view_counts)


def stream_day_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each day's top 25 as of the arrival of its last missing hour."""
    warehouse = Warehouse(spark, data_dir)
    job = DayClose(spark, new_scratch_path(spark, "day-close"), warehouse.blocklist)
    return replay_archive(job, warehouse.view_counts)


def stream_domain_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly traffic per domain, separately counting rows that missed the last retry."""
    warehouse = Warehouse(spark, data_dir)
    job = DomainTraffic(spark, new_scratch_path(spark, "domain-traffic"))
    return replay_archive(job, warehouse.view_counts)


def stream_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts and arrival lag per arrival hour and domain."""
    job = ArrivalLag(spark, new_scratch_path(spark, "arrival-lag"))
    return replay_archive(job, Warehouse(spark, data_dir).view_counts)


def stream_drop_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed records, keeping the earliest arrival of each."""
    warehouse = Warehouse(spark, data_dir)
    job = DropReplays(spark, new_scratch_path(spark, "records"))
    return replay_archive(job, warehouse.view_counts)


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a page's views spike relative to the previous 24 hours."""
    warehouse = Warehouse(spark, data_dir)
    job = SpikeAlerts(spark, new_scratch_path(spark, "alerts"), warehouse.blocklist)
    return replay_archive(job, warehouse.view_counts)

"""Audits of source data quality, the blocklist and ranking coverage."""

from pyspark.sql import DataFrame, SparkSession

from hitparade.analytics import blocklist, coverage, domains, quality, sensitivity
from hitparade.sources.blocklist import parse_blocklist
from hitparade.sources.landing import select_hourly_lines, parse_counts
from hitparade.sources.warehouse import Warehouse


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct domains before and after blocklist filtering."""
    warehouse = Warehouse(spark, data_dir)
    return quality.cleaning_audit(warehouse.view_counts, warehouse.blocklist)


def source_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each source hour as on time, requiring retries, late or missing."""
    return quality.source_completeness(Warehouse(spark, data_dir).view_counts)


def wait_time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours and rows available to a scheduled run after each candidate wait time."""
    return quality.wait_time_coverage(Warehouse(spark, data_dir).view_counts)


def domain_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of delivered hours in which a normally active domain has no data."""
    return quality.find_domain_outages(Warehouse(spark, data_dir).view_counts)


def republished_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile republished files against the archived data for the same hours."""
    warehouse = Warehouse(spark, data_dir)
    return quality.reconcile_republished(
        warehouse.view_counts, select_hourly_lines(warehouse.dump_lines)
    )


def replay_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top 25 rows that change when redelivered records are deduplicated."""
    warehouse = Warehouse(spark, data_dir)
    return sensitivity.duplicate_record_impact(
        warehouse.view_counts, warehouse.blocklist
    )


def quote_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top 25 rows that change when quotes are parsed as literal characters."""
    warehouse = Warehouse(spark, data_dir)
    return sensitivity.quote_rule_impact(
        select_hourly_lines(warehouse.dump_lines), warehouse.blocklist_lines
    )


def blocklist_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the traffic and top 25 entries removed by the blocklist, per domain."""
    warehouse = Warehouse(spark, data_dir)
    return blocklist.impact(warehouse.view_counts, warehouse.blocklist)


def blocklist_entry_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize matches per blocklist entry to identify unused, duplicate and invalid entries."""
    warehouse = Warehouse(spark, data_dir)
    return blocklist.entry_hits(warehouse.view_counts, warehouse.blocklist)


def blocklist_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that differ from a blocklist entry only by spelling variant or one character."""
    warehouse = Warehouse(spark, data_dir)
    return blocklist.near_misses(warehouse.view_counts, warehouse.blocklist)


def blocklist_sibling_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find top 25 pages whose title is blocklisted in other domains."""
    warehouse = Warehouse(spark, data_dir)
    return blocklist.sibling_leaks(warehouse.view_counts, warehouse.blocklist)


def tie_noise_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much ties inflate each daily top 25 under each tie rule."""
    warehouse = Warehouse(spark, data_dir)
    return coverage.compare_tie_rules(warehouse.view_counts, warehouse.blocklist)


def traffic_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each domain's traffic that goes to its top pages."""
    warehouse = Warehouse(spark, data_dir)
    return coverage.compute_view_concentration(
        warehouse.view_counts, warehouse.blocklist
    )


def hourly_list_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each daily top page's traffic the hourly reports cover."""
    warehouse = Warehouse(spark, data_dir)
    counts = parse_counts(select_hourly_lines(warehouse.dump_lines))
    return coverage.compute_hourly_list_coverage(
        counts, parse_blocklist(warehouse.blocklist_lines)
    )


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily views, bytes and pages by language, site and platform, with subtotals."""
    return domains.traffic_rollup(Warehouse(spark, data_dir).view_counts)


def domain_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster domains linked directly or transitively by shared top titles."""
    warehouse = Warehouse(spark, data_dir)
    return domains.cluster_domains(warehouse.view_counts, warehouse.blocklist)

"""Ranking pipeline stages and ranking variants over the archive."""

from pyspark.sql import DataFrame, SparkSession

from hitparade.analytics import rankings, rolling, trends
from hitparade.functions.clock import view_date
from hitparade.operators import pages, ranking
from hitparade.plans import views
from hitparade.plans.top_pages import top_pages as rank_pages
from hitparade.schemas import REPORT_FIELDS
from hitparade.sources.warehouse import Warehouse


def exclude_blocklisted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter blocklisted pages out of the view counts, leaving other rows unchanged."""
    warehouse = Warehouse(spark, data_dir)
    return pages.exclude_blocklisted(warehouse.view_counts, warehouse.blocklist)


def sum_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each page's views across all hours."""
    return pages.sum_views(Warehouse(spark, data_dir).view_counts)


def rank_in_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all pages by total views within their domain, with no rank cutoff."""
    totals = pages.sum_views(Warehouse(spark, data_dir).view_counts)
    return ranking.rank_in_group(totals, ["domain_code"]).select(*REPORT_FIELDS)


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each domain's top 25 non-blocklisted pages over the full archive, including ties."""
    warehouse = Warehouse(spark, data_dir)
    return rank_pages(warehouse.view_counts, warehouse.blocklist)


def top_k_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 pages per day and domain, including all ties at the cutoff."""
    warehouse = Warehouse(spark, data_dir)
    return rank_pages(warehouse.view_counts, warehouse.blocklist, view_date())


def top_k_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages in the top 25 dense ranks per day and domain."""
    warehouse = Warehouse(spark, data_dir)
    return rank_pages(
        warehouse.view_counts, warehouse.blocklist, view_date(), ties="dense"
    )


def top_k_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return at most three top pages per day and domain, breaking ties by title."""
    warehouse = Warehouse(spark, data_dir)
    return rank_pages(
        warehouse.view_counts, warehouse.blocklist, view_date(), k=3, ties="break"
    )


def top_pages_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each domain's top 25 for every archived hour in a single job."""
    warehouse = Warehouse(spark, data_dir)
    return rank_pages(warehouse.view_counts, warehouse.blocklist, "hour_ts")


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each domain's rows at every pipeline stage using SQL over the stage views."""
    warehouse = Warehouse(spark, data_dir)
    return views.run_sql(
        views.STAGE_FUNNEL_SQL, warehouse.view_counts, warehouse.blocklist
    )


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that entered, left or changed rank in each daily top 25."""
    warehouse = Warehouse(spark, data_dir)
    return trends.rank_movers(warehouse.view_counts, warehouse.blocklist)


def top_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each page's streaks of consecutive hours in the hourly top 25."""
    warehouse = Warehouse(spark, data_dir)
    return trends.top_streaks(warehouse.view_counts, warehouse.blocklist)


def rolling_24h_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 pages per hour and domain over a trailing 24-hour window."""
    warehouse = Warehouse(spark, data_dir)
    return rolling.rolling_top_pages(warehouse.view_counts, warehouse.blocklist)


def trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 25 pages by growth over their previous week's baseline."""
    warehouse = Warehouse(spark, data_dir)
    return trends.trending_pages(warehouse.view_counts, warehouse.blocklist)


def new_and_returning_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained and returning pages per day and domain."""
    warehouse = Warehouse(spark, data_dir)
    return trends.count_new_and_returning_pages(
        warehouse.view_counts, warehouse.blocklist
    )


def top_pages_all_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's top 25 titles by combined desktop and mobile views."""
    warehouse = Warehouse(spark, data_dir)
    return rankings.rank_across_platforms(warehouse.view_counts, warehouse.blocklist)


def top_pages_by_namespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 pages per domain and namespace (title prefix)."""
    warehouse = Warehouse(spark, data_dir)
    return rankings.rank_by_namespace(warehouse.view_counts, warehouse.blocklist)


def global_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 25 titles across all domains."""
    warehouse = Warehouse(spark, data_dir)
    return rankings.rank_global_titles(warehouse.view_counts, warehouse.blocklist)


def canonical_title_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each domain's top 25 after merging spelling variants by canonical title."""
    warehouse = Warehouse(spark, data_dir)
    return rankings.rank_by_canonical_title(warehouse.view_counts, warehouse.blocklist)


def burst_trimmed_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each domain's top 25, excluding each page's burst hours."""
    warehouse = Warehouse(spark, data_dir)
    return rankings.rank_without_bursts(warehouse.view_counts, warehouse.blocklist)

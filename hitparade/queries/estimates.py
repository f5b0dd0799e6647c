"""Estimates based on data sketches and machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from hitparade.analytics import confidence, summaries
from hitparade.models import retention, robots, suggestions, topics, traffic
from hitparade.sources.warehouse import Warehouse
from hitparade.storage import new_scratch_path


def approx_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each domain's top 25 pages using bounded memory per domain."""
    warehouse = Warehouse(spark, data_dir)
    return summaries.estimate_top_pages(warehouse.view_counts, warehouse.blocklist)


def approx_distinct_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct pages per domain by day, month and year from stored daily sketches."""
    sketches = summaries.DistinctPageSketches(
        spark, new_scratch_path(spark, "sketches")
    )
    sketches.store(Warehouse(spark, data_dir).view_counts)
    return sketches.estimates()


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each domain's hourly view counts."""
    warehouse = Warehouse(spark, data_dir)
    return summaries.view_quantiles(warehouse.view_counts, warehouse.blocklist)


def approx_domain_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find domain pairs with high estimated title overlap."""
    return summaries.estimate_domain_overlap(Warehouse(spark, data_dir).view_counts)


def top_list_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each page's probability of staying in the daily top 25 when views are resampled."""
    warehouse = Warehouse(spark, data_dir)
    return confidence.estimate_hold_probabilities(
        warehouse.view_counts, warehouse.blocklist
    )


def estimate_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each domain's views for hours with no source file."""
    return traffic.estimate_missing_hours(Warehouse(spark, data_dir).view_counts)


def forecast_domain_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each domain's forecast on the held-out last week, returning forecasts and actuals."""
    return traffic.backtest_forecast(Warehouse(spark, data_dir).view_counts)


def forecast_next_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each domain's views for the 168 hours after the archive ends."""
    return traffic.forecast(Warehouse(spark, data_dir).view_counts)


def cluster_domain_rhythms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group domains into four clusters by hour-of-day traffic profile."""
    return traffic.cluster_hourly_profiles(Warehouse(spark, data_dir).view_counts)


def predict_top_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a page in the daily top 25 remains there the next day."""
    warehouse = Warehouse(spark, data_dir)
    return retention.predict_retention(warehouse.view_counts, warehouse.blocklist)


def suggest_blocklist_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each page as a blocklist candidate."""
    warehouse = Warehouse(spark, data_dir)
    return suggestions.suggest_entries(warehouse.view_counts, warehouse.blocklist)


def detect_automated_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages whose hourly profile, bursts or platform split suggest bot traffic."""
    return robots.find_automated_pages(Warehouse(spark, data_dir).view_counts)


def co_trending_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each day's trending top entries into topics with similar traffic over time."""
    warehouse = Warehouse(spark, data_dir)
    return topics.co_trending_topics(warehouse.view_counts, warehouse.blocklist)

"""Ranking trends. Windows are partitioned by page, so the time range bounds partition size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitparade.functions.aggregates import sum_or_zero
from hitparade.functions.clock import to_epoch_hour, view_date
from hitparade.operators.calendar import get_time_bounds
from hitparade.operators.changes import align_rankings
from hitparade.operators.pages import sum_unblocked_views, filter_positive_views
from hitparade.operators.ranking import top_k_with_ties
from hitparade.plans.top_pages import top_pages
from hitparade.schemas import PAGE_KEYS, REPORT_FIELDS
from hitparade.settings import DEFAULT_TOP_RANK
from hitparade.storage import materialize

WEEK = 7
HIGH_TRAFFIC_VIEWS = 100


def rank_movers(
    counts: DataFrame, blocklist: DataFrame, k: int = DEFAULT_TOP_RANK
) -> DataFrame:
    """Classify each page's day-over-day top-k movement as entered, left, up, down or same."""
    first_date, last_date = map(F.to_date, get_time_bounds(counts))
    stacked_rankings = top_pages(
        counts, blocklist, view_date().alias("day"), k=k
    ).selectExpr(
        *REPORT_FIELDS, "stack(2, day, true, day + 1, false) AS (view_date, is_new)"
    )
    in_range = stacked_rankings.filter(
        (F.col("view_date") > first_date) & (F.col("view_date") <= last_date)
    )
    return align_rankings(in_range, "view_date").selectExpr(
        "view_date",
        *PAGE_KEYS,
        "new_rank AS domain_rank",
        "old_rank AS previous_rank",
        """CASE WHEN old_rank IS NULL THEN 'entered'
                WHEN new_rank IS NULL THEN 'left'
                WHEN new_rank < old_rank THEN 'up'
                WHEN new_rank > old_rank THEN 'down'
                ELSE 'same' END AS movement""",
    )


def top_streaks(
    counts: DataFrame,
    blocklist: DataFrame,
    k: int = DEFAULT_TOP_RANK,
    min_hours: int = 2,
) -> DataFrame:
    """Find streaks of consecutive clock hours in which a page is in its domain's top ``k``."""
    hourly_top = top_pages(counts, blocklist, "hour_ts", k=k)
    row_num = F.row_number().over(Window.partitionBy(*PAGE_KEYS).orderBy("hour_ts"))
    return (
        hourly_top.withColumn("streak", to_epoch_hour() - row_num)
        .groupBy(*PAGE_KEYS, "streak")
        .agg(
            F.min("hour_ts").alias("first_hour"),
            F.max("hour_ts").alias("last_hour"),
            F.count("*").alias("streak_hours"),
            F.min("domain_rank").alias("best_rank"),
            sum_or_zero("count_views").alias("streak_views"),
        )
        .filter(F.col("streak_hours") >= min_hours)
        .drop("streak")
    )


def trending_pages(
    counts: DataFrame, blocklist: DataFrame, k: int = DEFAULT_TOP_RANK
) -> DataFrame:
    """Return the pages with the largest gain over their prior 7-day mean, per day and domain.

    Days with less than a week of history are excluded.
    """
    first_hour, _ = get_time_bounds(counts)
    page_window = Window.partitionBy(*PAGE_KEYS).orderBy(F.unix_date("view_date"))
    prior_week_window = page_window.rangeBetween(-WEEK, -1)
    trending = (
        sum_unblocked_views(filter_positive_views(counts), blocklist, view_date())
        .withColumn(
            "prior_views", F.zeroifnull(F.sum("count_views").over(prior_week_window))
        )
        .withColumn(
            "gain", F.expr(f"CAST(count_views AS DECIMAL(19)) * {WEEK} - prior_views")
        )
        .filter(
            (F.col("gain") > 0)
            & (F.col("view_date") >= F.date_add(F.to_date(first_hour), WEEK))
        )
    )
    group_keys = ["view_date", "domain_code"]
    return top_k_with_ties(trending, group_keys, k, "gain", "trend_rank").drop("gain")


def count_new_and_returning_pages(counts: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Count new, retained (also viewed the previous day) and returning pages per day and domain."""
    daily_totals = sum_unblocked_views(
        filter_positive_views(counts).filter("page_title IS NOT NULL"),
        blocklist,
        view_date(),
    )
    previous_date = F.lag("view_date").over(
        Window.partitionBy(*PAGE_KEYS).orderBy("view_date")
    )
    return (
        daily_totals.withColumn("days_since", F.date_diff("view_date", previous_date))
        .groupBy("view_date", "domain_code")
        .agg(
            F.expr("count(*) AS active_pages"),
            F.expr("count_if(days_since IS NULL) AS new_pages"),
            F.expr("count_if(days_since = 1) AS retained_pages"),
            F.expr("count_if(days_since > 1) AS returning_pages"),
            sum_or_zero("count_views", F.isnull("days_since")).alias("new_views"),
        )
    )


def get_top_page_history(daily_totals: DataFrame, k: int) -> DataFrame:
    """Return all daily totals for pages that ever reach the daily top ``k``. Keys must be non-null.

    ``domain_rank`` is null on days when the page is outside the top ``k``. Long-tail pages are
    excluded to keep lookbacks over each page's history cheap.
    """
    daily_totals = materialize(daily_totals, "daily-totals")
    daily_top = top_k_with_ties(daily_totals, ["view_date", "domain_code"], k)
    ranks = materialize(
        daily_top.select("view_date", *PAGE_KEYS, "domain_rank"), "daily-ranks"
    )
    top_page_totals = daily_totals.join(
        ranks.select(*PAGE_KEYS), list(PAGE_KEYS), "left_semi"
    )
    return top_page_totals.join(ranks, ["view_date", *PAGE_KEYS], "left")


def busy_hours(
    hourly_totals: DataFrame, min_views: int = HIGH_TRAFFIC_VIEWS, factor: int = 10
) -> DataFrame:
    """Return each page's hours with at least ``min_views`` views and flag traffic spikes.

    A spike is at least ``factor`` times the mean of the previous 24 hours. ``hourly_totals`` must
    have one row per hour and page, and is evaluated and sorted once. The rolling sum is computed
    only for pages that ever reach ``min_views``.
    """
    page_window = Window.partitionBy(*PAGE_KEYS).orderBy("hour_number")
    unbounded_window = page_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prior_24h_window = page_window.rangeBetween(-24, -1)
    return (
        hourly_totals.withColumn("hour_number", to_epoch_hour())
        .withColumn("peak_views", F.max("count_views").over(unbounded_window))
        .filter(F.col("peak_views") >= min_views)
        .withColumn(
            "prior_views", F.zeroifnull(F.sum("count_views").over(prior_24h_window))
        )
        .filter(F.col("count_views") >= min_views)
        .withColumn(
            "is_spike", F.expr(f"count_views * 24BD >= prior_views * {factor:d}BD")
        )
        .select("hour_ts", *PAGE_KEYS, "count_views", "prior_views", "is_spike")
    )


def summarize_ranking_history(reports: DataFrame) -> DataFrame:
    """Summarize each page's appearances, ranks, date range and views across daily reports."""
    return reports.groupBy(*PAGE_KEYS).agg(
        F.expr("count(*) AS days_listed"),
        F.expr("min(domain_rank) AS best_rank"),
        F.expr("count_if(domain_rank = 1) AS days_first"),
        F.expr("date(min(period_start)) AS first_date"),
        F.expr("date(max(period_start)) AS last_date"),
        F.expr("sum(count_views) AS listed_views"),
    )

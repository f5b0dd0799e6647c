"""Alternative rankings: cross-platform, global, by namespace or canonical title, burst-filtered."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitparade.functions import domains
from hitparade.functions.aggregates import sum_or_zero
from hitparade.functions.clock import view_date
from hitparade.functions.titles import folded_title, title_prefix
from hitparade.operators.pages import (
    drop_null_page_keys,
    sum_views,
    sum_unblocked_views,
    filter_positive_views,
)
from hitparade.operators.ranking import top_k_with_ties
from hitparade.schemas import PAGE_KEYS
from hitparade.settings import DEFAULT_TOP_RANK


def rank_across_platforms(
    counts: DataFrame, blocklist: DataFrame, k: int = DEFAULT_TOP_RANK
) -> DataFrame:
    """Return each site's top titles by combined desktop and mobile views, with platform totals."""
    title_totals = (
        sum_unblocked_views(counts.filter("domain_code IS NOT NULL"), blocklist)
        .groupBy(
            domains.language_code().alias("language_code"),
            domains.site().alias("site"),
            "page_title",
        )
        .agg(
            sum_or_zero("count_views", ~domains.is_mobile()).alias("desktop_views"),
            sum_or_zero("count_views", domains.is_mobile()).alias("mobile_views"),
        )
        .withColumn("count_views", F.expr("desktop_views + mobile_views"))
    )
    return top_k_with_ties(title_totals, ["language_code", "site"], k, name="site_rank")


def rank_by_namespace(
    counts: DataFrame, blocklist: DataFrame, k: int = DEFAULT_TOP_RANK
) -> DataFrame:
    """Return top pages per domain and title prefix, ranking articles separately from tool pages."""
    page_totals = sum_unblocked_views(
        counts.filter("page_title IS NOT NULL"), blocklist
    ).select(
        "domain_code", title_prefix().alias("title_prefix"), "page_title", "count_views"
    )
    return top_k_with_ties(
        page_totals, ["domain_code", "title_prefix"], k, name="prefix_rank"
    )


def rank_global_titles(
    counts: DataFrame, blocklist: DataFrame, k: int = DEFAULT_TOP_RANK
) -> DataFrame:
    """Return the daily top titles across all domains, each with its domain count and top domain."""
    title_totals = (
        sum_unblocked_views(
            drop_null_page_keys(filter_positive_views(counts)), blocklist, view_date()
        )
        .groupBy("view_date", "page_title")
        .agg(
            F.expr("sum(count_views) AS count_views"),
            F.expr("count(*) AS domain_count"),
            F.expr("min(struct(-count_views, domain_code)).domain_code AS top_domain"),
        )
    )
    return top_k_with_ties(title_totals, ["view_date"], k, name="global_rank")


def rank_by_canonical_title(
    counts: DataFrame, blocklist: DataFrame, k: int = DEFAULT_TOP_RANK
) -> DataFrame:
    """Return each domain's top normalized titles. Blocking one spelling blocks all its variants.

    Views are aggregated first, so a title is normalized once per domain rather than once per row.
    Blocklist entries are unioned into the same grouping because Spark would push an anti join, and
    the normalization with it, below the aggregation.
    """
    page_totals = sum_views(counts).withColumn("is_entry", F.lit(False))
    blocklist_entries = blocklist.select(*PAGE_KEYS, F.lit(True).alias("is_entry"))
    title_totals = (
        drop_null_page_keys(
            page_totals.unionByName(blocklist_entries, allowMissingColumns=True)
        )
        .withColumn("folded_title", folded_title())
        .groupBy("domain_code", "folded_title")
        .agg(
            F.sum("count_views").alias("count_views"),
            F.count("*").alias("spellings"),
            F.bool_or("is_entry").alias("is_blocked"),
        )
        .filter("NOT is_blocked")
        .drop("is_blocked")
    )
    return top_k_with_ties(title_totals, ["domain_code"], k)


def rank_without_bursts(
    counts: DataFrame,
    blocklist: DataFrame,
    k: int = DEFAULT_TOP_RANK,
    margin: int = 100,
    factor: int = 5,
) -> DataFrame:
    """Return each domain's top pages after iteratively removing burst hours until none remain.

    A burst is an hourly total above ``margin`` plus ``factor`` times the mean of the page's other
    remaining hours. Removing a larger total only lowers that mean, so trimming stops at the largest
    total that is not a burst relative to those below it. A single pass over the page's hourly
    totals in ascending order finds this cutoff.
    """
    hourly_totals = sum_unblocked_views(
        drop_null_page_keys(filter_positive_views(counts)), blocklist, "hour_ts"
    )
    ascending_window = Window.partitionBy(*PAGE_KEYS).orderBy("count_views")
    preceding_window = ascending_window.rowsBetween(Window.unboundedPreceding, -1)
    within_threshold = f"""
        count_views <= {margin} OR
        CAST(count_views - {margin} AS DECIMAL(19)) * hours_below
            <= CAST(views_below AS DECIMAL(19)) * {factor}
    """
    trimmed_totals = (
        hourly_totals.withColumns(
            {
                "hours_below": F.count("*").over(preceding_window),
                "views_below": F.sum("count_views").over(preceding_window),
            }
        )
        .withColumn("is_calm", F.expr(within_threshold))
        .groupBy(*PAGE_KEYS)
        .agg(
            F.expr("count(*) AS all_hours"),
            F.expr("sum(count_views) AS all_views"),
            F.expr("max(if(is_calm, hours_below + 1, 0)) AS calm_hours"),
            F.expr(
                "max(if(is_calm, zeroifnull(views_below) + count_views, 0)) AS trimmed_views"
            ),
        )
        .selectExpr(
            *PAGE_KEYS,
            "trimmed_views",
            "all_hours - calm_hours AS burst_hours",
            "all_views - trimmed_views AS burst_views",
        )
    )
    return top_k_with_ties(trimmed_totals, ["domain_code"], k, "trimmed_views")

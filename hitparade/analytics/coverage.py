"""Top-k coverage metrics: tie handling, long-tail traffic and hourly ranking coverage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitparade.functions.clock import view_date
from hitparade.operators.joins import join_null_safe
from hitparade.operators.pages import (
    sum_views,
    sum_unblocked_views,
    filter_positive_views,
)
from hitparade.operators.ranking import (
    cumulative_desc_window,
    top_k_with_ties,
    aggregate_value_levels,
)
from hitparade.schemas import PAGE_KEYS, REPORT_FIELDS
from hitparade.settings import DEFAULT_TOP_RANK
from hitparade.storage import materialize


def compare_tie_rules(
    counts: DataFrame, blocklist: DataFrame, k: int = DEFAULT_TOP_RANK
) -> DataFrame:
    """Return each tie rule's top-k row count and the ties at the cutoff, per day and domain."""
    group_keys = ["view_date", "domain_code"]
    levels = aggregate_value_levels(
        sum_unblocked_views(counts, blocklist, view_date()), group_keys
    )
    top_k_filter = f"FILTER (WHERE level_rank <= {k:d})"
    return levels.groupBy(*group_keys).agg(
        F.expr("sum(tied) AS page_count"),
        F.expr(f"least(sum(tied), {k:d}) AS exact_rows"),
        F.expr(f"sum(tied) {top_k_filter} AS rank_rows"),
        F.expr(f"sum(tied) FILTER (WHERE level_number <= {k:d}) AS dense_rows"),
        F.expr(f"max_by(count_views, level_rank) {top_k_filter} AS cut_views"),
        F.expr(f"max_by(tied, level_rank) {top_k_filter} AS tied_at_cut"),
    )


def compute_view_concentration(
    counts: DataFrame, blocklist: DataFrame, k: int = DEFAULT_TOP_RANK
) -> DataFrame:
    """Compute each domain's top-``k`` view share, the number of pages accounting for 50% and 90%
    of its views, and the exact median views per page.

    All metrics are derived from a histogram of page totals, which avoids sorting individual pages.
    """
    group_keys = ["domain_code"]
    views = F.expr("tied * count_views")
    levels = aggregate_value_levels(
        sum_unblocked_views(filter_positive_views(counts), blocklist), group_keys
    ).withColumns(
        {
            "views_above": F.sum(views).over(cumulative_desc_window(group_keys))
            - views,
            "page_count": F.sum("tied").over(Window.partitionBy(*group_keys)),
            "total_views": F.sum(views).over(Window.partitionBy(*group_keys)),
        }
    )

    def count_pages_to_reach(target: str) -> Column:
        remaining_views = f"({target} - views_above)"
        pages_needed = f"least(tied, ({remaining_views} - 1) DIV count_views + 1)"
        return F.expr(f"sum(if({remaining_views} > 0, {pages_needed}, 0))")

    def get_views_at(position: str) -> Column:
        return F.expr(
            f"double(min(count_views) FILTER (WHERE level_rank <= {position}))"
        )

    top_views = F.expr(
        f"sum(count_views * greatest(0, least(tied, {k:d} - level_rank + 1)))"
    )
    middle_pair_sum = get_views_at("(page_count + 1) DIV 2") + get_views_at(
        "page_count DIV 2 + 1"
    )
    return levels.groupBy(*group_keys, "page_count", "total_views").agg(
        (top_views / F.col("total_views")).alias("top_share"),
        count_pages_to_reach("total_views - total_views DIV 2").alias("pages_for_half"),
        count_pages_to_reach("total_views - total_views DIV 10").alias("pages_for_90"),
        (middle_pair_sum / 2).alias("median_views"),
    )


def compute_hourly_list_coverage(
    counts: DataFrame, blocklist: DataFrame, k: int = DEFAULT_TOP_RANK
) -> DataFrame:
    """Return daily top pages with their number of hours in the hourly top k and those hours' views.

    ``count_views`` minus ``listed_views`` is the undercount from summing hourly reports.
    """
    hourly_totals = materialize(
        sum_unblocked_views(counts, blocklist, "hour_ts"), "hourly-totals"
    )
    daily_top = top_k_with_ties(
        sum_views(hourly_totals, view_date()), ["view_date", "domain_code"], k
    )
    hourly_coverage = (
        top_k_with_ties(hourly_totals, ["hour_ts", "domain_code"], k)
        .groupBy(view_date(), *PAGE_KEYS)
        .agg(
            F.count("*").alias("hours_listed"),
            F.sum("count_views").alias("listed_views"),
        )
    )
    metric_cols = ["hours_listed", "listed_views"]
    joined = join_null_safe(
        daily_top, hourly_coverage, ["view_date", *PAGE_KEYS], "left"
    ).fillna(0, metric_cols)
    return joined.select("view_date", *REPORT_FIELDS, *metric_cols)

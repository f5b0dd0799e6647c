"""Sensitivity of the daily reports to quote parsing and duplicate records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.functions.clock import view_date
from hitparade.operators.changes import diff_rankings
from hitparade.operators.pages import (
    preaggregate_if_skewed,
    deduplicate_counts,
    repartition_unblocked_by_page,
)
from hitparade.operators.ranking import top_k_with_ties
from hitparade.plans.top_pages import top_pages
from hitparade.schemas import PAGE_KEYS
from hitparade.settings import DEFAULT_TOP_RANK
from hitparade.sources.blocklist import parse_blocklist
from hitparade.sources.landing import parse_counts
from hitparade.storage import materialize


def quote_rule_impact(
    hour_lines: DataFrame, blocklist_lines: DataFrame, k: int = DEFAULT_TOP_RANK
) -> DataFrame:
    """Return the daily top-k rows that change when quotes are treated as literal characters.

    With quote parsing (``old``), a quoted title merges with its unquoted form, and a title with an
    unclosed quote loses its count. With literal quotes (``new``), neither happens.
    """

    def build_ranking(literal_quotes: bool) -> DataFrame:
        blocklist = parse_blocklist(blocklist_lines, literal_quotes)
        return top_pages(
            parse_counts(hour_lines, literal_quotes), blocklist, view_date(), k=k
        )

    return diff_rankings(build_ranking(False), build_ranking(True), "view_date")


def duplicate_record_impact(
    counts: DataFrame, blocklist: DataFrame, k: int = DEFAULT_TOP_RANK
) -> DataFrame:
    """Return the daily top-k rows that change when records are deduplicated (``new``).

    Duplicates share a page key, so one shuffle by page yields both raw and deduplicated totals.
    """

    def merge_duplicates(df: DataFrame) -> DataFrame:
        return deduplicate_counts(df, F.sum("delivered").alias("delivered"))

    rows = preaggregate_if_skewed(
        counts.withColumn("delivered", F.col("count_views")), merge_duplicates
    )
    deduplicated = merge_duplicates(
        repartition_unblocked_by_page(rows, blocklist, counts.count())
    )
    totals = deduplicated.groupBy(view_date(), *PAGE_KEYS).agg(
        F.sum("delivered").alias("as_delivered"),
        F.sum("count_views").alias("once_only"),
    )
    totals = materialize(totals, "daily-totals")

    def build_ranking(views_col: str) -> DataFrame:
        page_totals = totals.select(
            "view_date", *PAGE_KEYS, F.col(views_col).alias("count_views")
        )
        return top_k_with_ties(page_totals, ["view_date", "domain_code"], k)

    return diff_rankings(
        build_ranking("as_delivered"), build_ranking("once_only"), "view_date"
    )

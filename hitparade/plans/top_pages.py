"""Core transformation: exclude blocklisted pages, sum views and select the top k per domain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from hitparade.operators import ranking
from hitparade.operators.pages import (
    sum_views,
    exclude_blocklisted_totals,
    sum_unblocked_views,
)
from hitparade.schemas import REPORT_FIELDS
from hitparade.settings import DEFAULT_TOP_RANK

TIE_RULES = {
    "keep": ranking.top_k_with_ties,
    "dense": ranking.top_k_dense,
    "break": ranking.top_k_exact,
}


def top_pages(
    counts: DataFrame,
    blocklist: DataFrame,
    *group_cols: Column | str,
    k: int = DEFAULT_TOP_RANK,
    ties: str = "keep",
) -> DataFrame:
    """Return the most viewed non-blocklisted pages per domain and ``group_cols``.

    Include a period column in ``group_cols`` to rank multiple periods in one job. ``ties`` is
    ``keep`` (1, 2, 2, 4), ``dense`` (1, 2, 2, 3) or ``break`` (1, 2, 3, 4, with ties broken by
    title). The output contains ``group_cols`` followed by the report columns.
    """
    if ties == "break":
        # Exact top-k scans the totals once with no broadcast. A Bloom filter would lose both benefits.
        totals = exclude_blocklisted_totals(sum_views(counts, *group_cols), blocklist)
    else:
        totals = sum_unblocked_views(counts, blocklist, *group_cols)
    group_names = totals.columns[: len(group_cols)]
    return TIE_RULES[ties](totals, [*group_names, "domain_code"], k).select(
        *group_names, *REPORT_FIELDS
    )

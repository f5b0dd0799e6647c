"""Page-level comparison of two rankings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.schemas import PAGE_KEYS


def align_rankings(rankings: DataFrame, *group_cols: str) -> DataFrame:
    """Pivot two rankings, distinguished by ``is_new``, into one row per group and page.

    The result has ``old_rank``, ``new_rank``, ``old_views`` and ``new_views``, which are null where
    the page is absent from that ranking. Null keys match.
    """
    return rankings.groupBy(*group_cols, *PAGE_KEYS).agg(
        F.expr("max(domain_rank) FILTER (WHERE NOT is_new) AS old_rank"),
        F.expr("max(domain_rank) FILTER (WHERE is_new) AS new_rank"),
        F.expr("max(count_views) FILTER (WHERE NOT is_new) AS old_views"),
        F.expr("max(count_views) FILTER (WHERE is_new) AS new_views"),
    )


def diff_rankings(old: DataFrame, new: DataFrame, *group_cols: str) -> DataFrame:
    """Return the ``align_rankings`` rows whose rank or view count differs between the rankings."""
    combined = old.withColumn("is_new", F.lit(False)).unionByName(
        new.withColumn("is_new", F.lit(True))
    )
    return align_rankings(combined, *group_cols).filter(
        "NOT (old_rank <=> new_rank AND old_views <=> new_views)"
    )

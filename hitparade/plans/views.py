"""Expose the ranking pipeline's stages as temp views for SQL analysis."""

from pyspark.sql import DataFrame

from hitparade.operators.pages import exclude_blocklisted, sum_unblocked_views
from hitparade.plans.top_pages import top_pages
from hitparade.settings import DEFAULT_TOP_RANK

STAGE_FUNNEL_SQL = """
SELECT domain_code,
       count_if(stage = 'raw') AS raw_rows,
       count_if(stage = 'cleaned') AS cleaned_rows,
       count_if(stage = 'totals') AS total_rows,
       count_if(stage = 'ranked') AS ranked_rows,
       coalesce(sum(ranked_views), 0) AS ranked_views
FROM (
    SELECT domain_code, 'raw' AS stage, NULL AS ranked_views FROM raw_counts
    UNION ALL SELECT domain_code, 'cleaned', NULL FROM cleaned_counts
    UNION ALL SELECT domain_code, 'totals', NULL FROM page_totals
    UNION ALL SELECT domain_code, 'ranked', count_views FROM ranked_pages WHERE domain_rank <= :k
)
GROUP BY domain_code
"""

# Bucket pages by order of magnitude of views and compute each bucket's share of total views.
VIEW_BUCKETS_SQL = """
WITH bands AS (
    SELECT domain_code, bigint(rpad('1', length(count_views), '0')) AS band_floor,
           count(*) AS page_count, sum(count_views) AS band_views
    FROM page_totals WHERE count_views > 0
    GROUP BY ALL
)
SELECT *, band_views / (SELECT sum(band_views) FROM bands) AS day_share FROM bands
"""


def register_views(
    counts: DataFrame, blocklist: DataFrame, k: int = DEFAULT_TOP_RANK, prefix: str = ""
) -> list[str]:
    """Create or replace temp views for the blocklist and the four stages, and return their names.

    Use ``prefix`` to register multiple datasets in one session without name collisions.
    """
    stages = {
        "blocked_pages": blocklist,
        "raw_counts": counts,
        "cleaned_counts": exclude_blocklisted(counts, blocklist),
        "page_totals": sum_unblocked_views(counts, blocklist),
        "ranked_pages": top_pages(counts, blocklist, k=k),
    }
    for name, df in stages.items():
        df.createOrReplaceTempView(prefix + name)
    return [prefix + name for name in stages]


def run_sql(
    statement: str, counts: DataFrame, blocklist: DataFrame, k: int = DEFAULT_TOP_RANK
) -> DataFrame:
    """Run SQL on the stage views. ``k`` is the ``ranked_pages`` cutoff and is bound to ``:k``."""
    register_views(counts, blocklist, k)
    return counts.sparkSession.sql(statement, args={"k": k})

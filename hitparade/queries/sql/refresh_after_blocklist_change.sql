WITH renewed AS (
    SELECT hour_ts::DATE AS view_date, domain_code, page_title,
           sum(count_views)::BIGINT AS count_views,
           rank() OVER (PARTITION BY hour_ts::DATE, domain_code
                        ORDER BY sum(count_views) DESC NULLS LAST)::INT AS domain_rank
    FROM view_counts ANTI JOIN next_blocklist USING (domain_code, page_title)
    GROUP BY hour_ts::DATE, domain_code, page_title
    QUALIFY domain_rank <= 25
)
SELECT coalesce(a.view_date, b.view_date) AS view_date,
       coalesce(a.domain_code, b.domain_code) AS domain_code,
       coalesce(a.page_title, b.page_title) AS page_title,
       coalesce(a.count_views, b.count_views) AS count_views,
       a.domain_rank AS old_rank, b.domain_rank AS new_rank,
       CASE WHEN old_rank IS NULL THEN 'entered'
            WHEN new_rank IS NULL THEN 'left'
            ELSE 'moved' END AS change_kind
FROM (SELECT * FROM daily_ranks WHERE domain_rank <= 25) AS a
FULL JOIN renewed AS b
    ON a.view_date = b.view_date
    AND a.domain_code IS NOT DISTINCT FROM b.domain_code
    AND a.page_title IS NOT DISTINCT FROM b.page_title
WHERE a.domain_rank IS DISTINCT FROM b.domain_rank

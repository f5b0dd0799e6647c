WITH grains(grain) AS (VALUES ('hour'), ('day'), ('month'), ('year')),
merged AS (
    SELECT hour_ts, domain_code, page_title, count_views
    FROM unblocked ANTI JOIN hourly_files USING (hour_ts)
    UNION ALL
    SELECT hour_ts, domain_code, page_title, count_views
    FROM file_counts ANTI JOIN blocklist USING (domain_code, page_title)
)
SELECT grain, period_start, domain_code, sum(count_views)::BIGINT AS count_views, page_title,
       rank() OVER (PARTITION BY grain, period_start, domain_code
                    ORDER BY sum(count_views) DESC NULLS LAST)::INT AS domain_rank
FROM (SELECT *, date_trunc(grain, hour_ts) AS period_start FROM merged, grains)
SEMI JOIN (SELECT grain, date_trunc(grain, hour_ts) AS period_start FROM hourly_files, grains)
    USING (grain, period_start)
GROUP BY grain, period_start, domain_code, page_title
QUALIFY domain_rank <= 25

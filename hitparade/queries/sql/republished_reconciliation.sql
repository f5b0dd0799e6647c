WITH archived AS (
    SELECT hour_ts, domain_code, page_title, coalesce(sum(count_views), 0) AS views
    FROM view_counts SEMI JOIN hourly_files USING (hour_ts) GROUP BY ALL
),
republished AS (
    SELECT hour_ts, domain_code, page_title, coalesce(sum(count_views), 0) AS views
    FROM file_counts SEMI JOIN delivered_hours USING (hour_ts) GROUP BY ALL
)
SELECT coalesce(a.hour_ts, r.hour_ts) AS hour_ts,
       coalesce(a.domain_code, r.domain_code) AS domain_code,
       count(*) FILTER (a.views = r.views) AS same_pages,
       count(*) FILTER (a.views <> r.views) AS changed_pages,
       count(*) FILTER (r.views IS NULL) AS archive_only,
       count(*) FILTER (a.views IS NULL) AS file_only,
       sum(coalesce(r.views, 0) - coalesce(a.views, 0))::BIGINT AS view_difference
FROM archived AS a
FULL JOIN republished AS r
    ON a.hour_ts = r.hour_ts
    AND a.domain_code IS NOT DISTINCT FROM r.domain_code
    AND a.page_title IS NOT DISTINCT FROM r.page_title
GROUP BY 1, 2

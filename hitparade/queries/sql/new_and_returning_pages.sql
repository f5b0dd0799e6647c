WITH daily AS (
    SELECT hour_ts::DATE AS view_date, domain_code, page_title, sum(count_views) AS views
    FROM unblocked WHERE count_views > 0 AND page_title IS NOT NULL GROUP BY ALL
)
SELECT view_date, domain_code, count(*) AS active_pages,
       count(*) FILTER (previous IS NULL) AS new_pages,
       count(*) FILTER (previous = view_date - 1) AS retained_pages,
       count(*) FILTER (previous < view_date - 1) AS returning_pages,
       coalesce(sum(views) FILTER (previous IS NULL), 0)::BIGINT AS new_views
FROM (
    SELECT *, lag(view_date) OVER (PARTITION BY domain_code, page_title
                                   ORDER BY view_date) AS previous
    FROM daily
)
GROUP BY view_date, domain_code

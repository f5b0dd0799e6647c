WITH pages AS (
    SELECT domain_code, page_title, sum(count_views) AS views,
           rank() OVER (PARTITION BY domain_code ORDER BY sum(count_views) DESC NULLS LAST) AS place
    FROM view_counts GROUP BY domain_code, page_title
)
SELECT domain_code, count(*) AS page_count, coalesce(sum(views), 0)::BIGINT AS total_views,
       count(is_blocked) AS blocked_pages,
       coalesce(sum(views) FILTER (is_blocked), 0)::BIGINT AS blocked_views,
       blocked_views / nullif(total_views, 0) AS blocked_share,
       count(is_blocked) FILTER (place <= 25) AS blocked_in_top
FROM pages
LEFT JOIN (SELECT DISTINCT *, true AS is_blocked FROM blocklist) USING (domain_code, page_title)
GROUP BY domain_code

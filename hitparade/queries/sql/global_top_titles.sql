SELECT view_date, page_title, sum(views)::BIGINT AS count_views, count(*) AS domain_count,
       first(domain_code ORDER BY views DESC, domain_code) AS top_domain,
       rank() OVER (PARTITION BY view_date ORDER BY sum(views) DESC)::INT AS global_rank
FROM (
    SELECT hour_ts::DATE AS view_date, domain_code, page_title, sum(count_views) AS views
    FROM viewed_pages GROUP BY ALL
)
GROUP BY view_date, page_title
QUALIFY global_rank <= 25

SELECT *, coalesce(sum(count_views) OVER (
    PARTITION BY domain_code, page_title ORDER BY hour_ts
    RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
), 0)::BIGINT AS prior_views
FROM (
    SELECT hour_ts, domain_code, page_title, sum(count_views)::BIGINT AS count_views
    FROM viewed_pages GROUP BY ALL
)
QUALIFY count_views >= 100 AND 24::HUGEINT * count_views >= 10::HUGEINT * prior_views

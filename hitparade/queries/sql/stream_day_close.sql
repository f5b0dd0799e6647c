WITH closings AS (
    SELECT hour_ts::DATE AS view_date, max(first_arrival) AS closed_at
    FROM (SELECT hour_ts, min(arrived_at) AS first_arrival FROM view_counts GROUP BY ALL)
    GROUP BY ALL HAVING count(*) = 24
)
SELECT view_date, closed_at, domain_code, sum(count_views)::BIGINT AS count_views, page_title,
       rank() OVER (PARTITION BY view_date, domain_code
                    ORDER BY sum(count_views) DESC NULLS LAST)::INT AS domain_rank
FROM unblocked JOIN closings ON hour_ts::DATE = view_date AND arrived_at <= closed_at
GROUP BY view_date, closed_at, domain_code, page_title
QUALIFY domain_rank <= 25

SELECT domain_code, page_title, min(hour_ts) AS first_hour, max(hour_ts) AS last_hour,
       count(*) AS streak_hours, min(domain_rank) AS best_rank,
       coalesce(sum(count_views), 0)::BIGINT AS streak_views
FROM (
    SELECT *, hour_ts - to_hours(row_number() OVER (PARTITION BY domain_code, page_title
                                                    ORDER BY hour_ts)) AS streak
    FROM hourly_ranks WHERE domain_rank <= 25
)
GROUP BY domain_code, page_title, streak
HAVING count(*) >= 2

WITH daily AS (
    SELECT hour_ts::DATE AS view_date, domain_code, page_title,
           sum(count_views)::BIGINT AS count_views
    FROM unblocked WHERE count_views > 0 GROUP BY ALL
),
with_week AS (
    SELECT *, coalesce(sum(count_views) OVER (
        PARTITION BY domain_code, page_title ORDER BY view_date
        RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    ), 0)::BIGINT AS prior_views
    FROM daily
)
SELECT *, rank() OVER (PARTITION BY view_date, domain_code
                       ORDER BY 7::HUGEINT * count_views - prior_views DESC)::INT AS trend_rank
FROM with_week
WHERE 7::HUGEINT * count_views > prior_views
  AND view_date >= (SELECT min(hour_ts)::DATE + 7 FROM view_counts)
QUALIFY trend_rank <= 25

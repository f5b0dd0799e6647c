WITH listed AS (SELECT * FROM daily_ranks WHERE domain_rank <= 25),
compared AS (
    SELECT coalesce(today.view_date, earlier.view_date + 1) AS view_date,
           coalesce(today.domain_code, earlier.domain_code) AS domain_code,
           coalesce(today.page_title, earlier.page_title) AS page_title,
           today.domain_rank, earlier.domain_rank AS previous_rank
    FROM listed AS today
    FULL JOIN listed AS earlier
        ON today.view_date = earlier.view_date + 1
        AND today.domain_code IS NOT DISTINCT FROM earlier.domain_code
        AND today.page_title IS NOT DISTINCT FROM earlier.page_title
)
SELECT *, CASE WHEN previous_rank IS NULL THEN 'entered'
               WHEN domain_rank IS NULL THEN 'left'
               WHEN domain_rank < previous_rank THEN 'up'
               WHEN domain_rank > previous_rank THEN 'down'
               ELSE 'same' END AS movement
FROM compared
WHERE view_date > (SELECT min(hour_ts)::DATE FROM view_counts)
  AND view_date <= (SELECT max(hour_ts)::DATE FROM view_counts)

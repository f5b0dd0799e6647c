WITH RECURSIVE pages AS (
    SELECT domain_code, page_title, list(views) AS hours
    FROM (
        SELECT domain_code, page_title, hour_ts, sum(count_views) AS views
        FROM viewed_pages GROUP BY ALL
    )
    GROUP BY ALL
),
passes AS (
    SELECT domain_code, page_title, hours FROM pages
    UNION ALL
    SELECT domain_code, page_title, calm
    FROM (
        SELECT *, [views FOR views IN hours
                   IF (views - 100) * greatest(others, 1) <= 5 * (total - views)] AS calm
        FROM (SELECT *, len(hours) - 1 AS others, list_sum(hours) AS total FROM passes)
    )
    WHERE len(calm) < len(hours)
),
trimmed AS (
    SELECT domain_code, page_title,
           min(coalesce(list_sum(hours), 0))::BIGINT AS trimmed_views,
           max(len(hours)) - min(len(hours)) AS burst_hours,
           max(list_sum(hours))::BIGINT - trimmed_views AS burst_views
    FROM passes GROUP BY domain_code, page_title
)
SELECT *, rank() OVER (PARTITION BY domain_code ORDER BY trimmed_views DESC)::INT AS domain_rank
FROM trimmed
QUALIFY domain_rank <= 25

WITH RECURSIVE hourly AS (
    SELECT domain_code, hour_ts, sum(count_views)::DOUBLE AS views
    FROM view_counts WHERE domain_code IS NOT NULL AND count_views > 0 GROUP BY ALL
),
grid AS (
    SELECT domain_code, hour_ts, coalesce(views, 0) AS views,
           (hour_ts IN (SELECT hour_ts FROM delivered_hours))::INT AS delivered
    FROM (
        SELECT domain_code, unnest((SELECT list(hour_ts) FROM all_hours)) AS hour_ts
        FROM (SELECT DISTINCT domain_code FROM hourly)
    )
    LEFT JOIN hourly USING (domain_code, hour_ts)
),
fitted AS (
    SELECT *, 0 AS pass, 0::DOUBLE AS date_factor, 1::DOUBLE AS clock_factor FROM grid
    UNION ALL
    SELECT *,
           coalesce(sum(views) OVER clock / nullif(sum(delivered * date_factor) OVER clock, 0), 0)
    FROM (
        SELECT domain_code, hour_ts, views, delivered, pass + 1 AS pass,
               coalesce(sum(views) OVER dated / nullif(sum(delivered * clock_factor) OVER dated, 0),
                        0) AS date_factor
        FROM fitted WHERE pass < 20
        WINDOW dated AS (PARTITION BY domain_code, hour_ts::DATE)
    )
    WINDOW clock AS (PARTITION BY domain_code, hour(hour_ts))
)
SELECT hour_ts, domain_code, date_factor * clock_factor AS estimated_views
FROM fitted WHERE pass = 20 AND delivered = 0

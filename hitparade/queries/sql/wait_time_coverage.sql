SELECT wait_minutes, count(DISTINCT hour_ts) AS delivered_hours,
       count(DISTINCT hour_ts) FILTER (has_arrived) AS started_hours,
       delivered_hours - count(DISTINCT hour_ts) FILTER (NOT has_arrived) AS final_hours,
       avg(has_arrived::INT) AS row_share
FROM (
    SELECT *, arrived_at <= hour_ts + to_minutes(wait_minutes) AS has_arrived
    FROM (
        SELECT *, unnest([90, 120, 180, 360, 720, 1440, 2880, 10080]) AS wait_minutes
        FROM view_counts
    )
)
GROUP BY wait_minutes

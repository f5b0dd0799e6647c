WITH numbered AS (
    SELECT hour_ts, row_number() OVER (ORDER BY hour_ts) AS place FROM delivered_hours
),
expected AS (
    SELECT domain_code, unnest((SELECT list(hour_ts) FROM delivered_hours)) AS hour_ts
    FROM view_counts WHERE domain_code IS NOT NULL
    GROUP BY domain_code
    HAVING 2 * count(DISTINCT view_counts.hour_ts) >= (SELECT count(*) FROM delivered_hours)
),
silent AS (
    SELECT *, place - row_number() OVER (PARTITION BY domain_code ORDER BY hour_ts) AS run
    FROM (SELECT * FROM expected ANTI JOIN view_counts USING (domain_code, hour_ts))
    JOIN numbered USING (hour_ts)
)
SELECT domain_code, min(hour_ts) AS first_hour, max(hour_ts) AS last_hour, count(*) AS silent_hours
FROM silent GROUP BY domain_code, run HAVING count(*) >= 3

WITH runs AS (
    SELECT hour_ts, strftime(hour_ts, 'hourly/format=csv/year=%Y/month=%m/day=%d/hour=%H/') AS folder,
           CASE WHEN folder || '_SUCCESS' IN (SELECT object_path FROM report_objects) THEN 'skipped'
                WHEN hour_ts IN (SELECT hour_ts FROM hourly_files) THEN 'written'
                ELSE 'failed' END AS outcome
    FROM (SELECT unnest(generate_series(min(hour_ts), max(hour_ts), INTERVAL 1 HOUR)) AS hour_ts
          FROM hourly_files)
),
written AS (
    SELECT hour_ts, count(domain_rank) AS report_rows,
           coalesce(sum(count_views), 0)::BIGINT AS report_views,
           (SELECT count(*) FROM report_objects WHERE starts_with(object_path, folder)) AS removed
    FROM runs LEFT JOIN (FROM hourly_file_ranks WHERE domain_rank <= 25) USING (hour_ts)
    WHERE outcome = 'written'
    GROUP BY hour_ts, folder
)
SELECT hour_ts + INTERVAL '24 hours 30 minutes' AS run_at, hour_ts, outcome,
       report_rows, report_views, removed AS removed_objects
FROM runs LEFT JOIN written USING (hour_ts)

WITH flags AS (
    SELECT unnest(['y', 'yes', 't', 'true', 'on', '1']) AS word, true AS is_set
    UNION ALL
    SELECT unnest(['n', 'no', 'f', 'false', 'off', '0']), false
),
typed AS (
    SELECT request_id, submitted_at, forced.is_set AS is_forced,
           coalesce(execution_datetime, '2020-01-21T11:00:00') AS time_text,
           try_cast(coalesce(top_rank, '25') AS BIGINT) AS k,
           if(by_hour.is_set, 'hour', 'day') AS grain,
           if(by_hour.is_set, 1, 24) AS hour_count,
           try_strptime(left(time_text, 10), '%Y-%m-%d') + to_hours(
               if(by_hour.is_set, coalesce(try_cast(substr(time_text, 12, 2) AS INT), 0), 0)
           ) AS period_start
    FROM run_requests
    JOIN flags AS by_hour ON by_hour.word = lower(coalesce(hourly, 'true'))
    JOIN flags AS forced ON forced.word = lower(coalesce(force_reprocess, 'false'))
    WHERE regexp_full_match(coalesce(top_rank, '25'), '[+-]?[0-9]+') AND k IS NOT NULL
      AND regexp_full_match(time_text, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3])(:[0-5]\d){0,2}'
                                       || '([+-]([01]\d|2[0-3]):[0-5]\d)?)?')
      AND period_start IS NOT NULL
),
seen AS (
    SELECT * FROM (
        SELECT request_id, submitted_at, k,
               period_start + to_hours(unnest(range(hour_count))) AS hour_ts
        FROM typed
    )
    JOIN view_counts USING (hour_ts)
    WHERE arrived_at <= submitted_at
),
decided AS (
    SELECT request_id, grain, period_start,
           CASE WHEN NOT is_forced AND bool_or(hours_seen = hour_count) OVER earlier THEN 'skipped'
                WHEN hours_seen = hour_count THEN 'written'
                ELSE 'failed' END AS outcome
    FROM typed
    LEFT JOIN (SELECT request_id, count(DISTINCT hour_ts) AS hours_seen FROM seen GROUP BY ALL)
        USING (request_id)
    WINDOW earlier AS (PARTITION BY grain, period_start ORDER BY request_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
kept AS (
    SELECT request_id, sum(count_views) AS views
    FROM seen ANTI JOIN blocklist USING (domain_code, page_title)
    GROUP BY request_id, k, domain_code, page_title
    QUALIFY rank() OVER (PARTITION BY request_id, domain_code
                         ORDER BY sum(count_views) DESC NULLS LAST) <= k
)
SELECT request_id, grain, period_start, coalesce(outcome, 'invalid') AS outcome,
       if(outcome = 'written', coalesce(pages, 0), NULL) AS report_rows,
       if(outcome = 'written', coalesce(views, 0), NULL)::BIGINT AS report_views
FROM run_requests
LEFT JOIN decided USING (request_id)
LEFT JOIN (SELECT request_id, count(*) AS pages, sum(views) AS views FROM kept GROUP BY ALL)
    USING (request_id)
